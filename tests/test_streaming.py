from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crewledger.jobs import JOBS
from crewledger.session import BATCH_BYTES_KEY, temporary_settings
from crewledger.sources.extracts import SCHEMAS
from crewledger.sources.store import Store
from crewledger.streaming.keyed_table import KeyedTable
from crewledger.streaming.salaries import start_department_statistics
from tests.datasets import HEADER, make_edge_case_company, make_statement_line
from tests.support import (
    Stopped,
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    stop_at_commit,
    write_extracts,
)
from tests.test_jobs_match_sql import STREAM_SQL_NAMES

# Maps each streaming job to the table whose commit completes a micro-batch.
LAST_COMMITTED_TABLES = {
    "stream_daily_change_volume": "change_volumes",
    "stream_latest_salary": "stream_latest_salary",
    "stream_pay_change_alerts": "stream_pay_change_alerts",
    "stream_salary_by_department": "department_member_salaries",
    "stream_salary_change_upsert": "stream_salary_change_upsert",
    "stream_statement_ingest": "statement_staging",
}


@pytest.mark.parametrize("job", LAST_COMMITTED_TABLES)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, awkward, tmp_path, job
):
    for commit_number, after in ((2, False), (1, True)):
        with stop_at_commit(
            LAST_COMMITTED_TABLES[job], commit_number, after
        ), pytest.raises(StreamingQueryException) as exc_info:
            JOBS[job](spark, awkward, tmp_path)
        assert Stopped.__name__ in str(exc_info.value)
    assert_matches_sql(
        JOBS[job](spark, awkward, tmp_path), awkward, STREAM_SQL_NAMES[job]
    )
    assert len(Store(spark, tmp_path)[LAST_COMMITTED_TABLES[job]].paths()) == 3


def test_employee_is_deleted_and_reinserted_across_micro_batches(spark, tmp_path):
    store = Store(spark, tmp_path)
    input_path = str(tmp_path / "inbox")
    latest_table = KeyedTable(store["latest"], ["emp_no"])
    members_df = create_df(
        spark, [(1, "d001"), (2, "d001")], "emp_no bigint, dept_no string"
    )
    batches = [
        (
            [(1, 100, "2020-01-01", "open"), (2, 300, "2020-01-01", "open")],
            {1: 100, 2: 300},
            200,
        ),
        ([(1, 150, "2021-01-01", "2021-02-01")], {2: 300}, 300),
        (
            [(1, 120, "2021-01-01", "open"), (2, 999, "2010-01-01", "2020-01-01")],
            {1: 120, 2: 300},
            210,
        ),
    ]
    for rows, expected_salaries, expected_median in batches:
        create_df(spark, rows, SCHEMAS["salaries"]).write.mode("append").parquet(
            input_path
        )
        stream_df = spark.readStream.schema(SCHEMAS["salaries"]).parquet(input_path)
        start_department_statistics(
            stream_df, members_df, latest_table, store["report"]
        ).awaitTermination()
        assert_same_rows(
            latest_table.read().select("emp_no", "salary"), expected_salaries.items()
        )
        assert_same_rows(
            store["report"].read().select("salary_count", "median_salary"),
            [(len(expected_salaries), expected_median)],
        )


def test_compaction_preserves_rows(spark, tmp_path):
    keyed_table = KeyedTable(Store(spark, tmp_path)["keyed"], ["id"], compact_after=2)
    expected = {}
    for batch_id in range(6):
        rows = [
            (key, batch_id, (key + batch_id) % 3 > 0)
            for key in range(batch_id, batch_id + 4)
        ]
        keyed_table.upsert(
            create_df(spark, rows, "id int, version int, alive boolean"),
            batch_id,
            keep="alive",
        )
        expected |= {
            key: version if is_active else None for key, version, is_active in rows
        }
        assert_same_rows(
            keyed_table.read(),
            [
                (key, version)
                for key, version in expected.items()
                if version is not None
            ],
        )
        assert len(keyed_table.table.paths()) <= 2


def test_alert_compaction_does_not_drop_or_duplicate_rows(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr("crewledger.streaming.change_feed._MERGE_ALERTS_AFTER", 2)
    assert_matches_sql(
        JOBS["stream_pay_change_alerts"](spark, awkward, tmp_path),
        awkward,
        "pay_change_alerts",
    )
    assert len(Store(spark, tmp_path)["stream_pay_change_alerts"].paths()) == 2


def test_staging_compaction_recovers_from_crashes_before_and_after_commit(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr("crewledger.streaming.statements._MERGE_STAGING_AFTER", 2)
    for commit_number, after in ((3, False), (1, True)):
        with stop_at_commit("statement_staging", commit_number, after), pytest.raises(
            StreamingQueryException
        ):
            JOBS["stream_statement_ingest"](spark, awkward, tmp_path)
    assert_matches_sql(
        JOBS["stream_statement_ingest"](spark, awkward, tmp_path),
        awkward,
        "statement_line_counts",
    )
    assert len(Store(spark, tmp_path)["statement_staging"].paths()) == 2


def test_ingest_processes_only_new_files(spark, empty, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    # The malformed line is synthetic test data.
    for file_name, lines in (
        ("b.txt", [make_statement_line(1, 1)] * 2),
        ("a.txt", ["broken"]),
    ):
        (exports_dir / file_name).write_text("\n".join([HEADER, *lines]))
        counts_df = JOBS["stream_statement_ingest"](
            spark, empty, tmp_path / "out", exports_dir
        )
    assert_same_rows(counts_df.drop("latest_entry"), [("a.txt", 0, 1), ("b.txt", 2, 0)])


@pytest.mark.parametrize(
    ("job", "source"),
    [
        ("stream_daily_change_volume", "salary_changes"),
        ("stream_latest_salary", "salaries"),
        ("stream_pay_change_alerts", "salary_changes"),
        ("stream_salary_by_department", "salaries"),
        ("stream_salary_by_department", "dept_emp"),
        ("stream_salary_change_upsert", "salary_changes"),
        ("stream_statement_ingest", "statement_lines"),
    ],
)
def test_rerun_processes_new_source_rows(spark, tmp_path, job, source):
    tables = make_edge_case_company()
    JOBS[job](
        spark,
        write_extracts(tmp_path / "in", tables | {source: tables[source][::2]}),
        tmp_path / "out",
    )
    full_source = write_extracts(tmp_path / "in", tables)
    assert_matches_sql(
        JOBS[job](spark, full_source, tmp_path / "out"),
        full_source,
        STREAM_SQL_NAMES[job],
    )


def test_folder_source_is_read_in_place_in_bounded_micro_batches(spark, tmp_path):
    def write_salary_file(emp_no, salary):
        arrow_table = create_arrow_table(
            [(emp_no, salary, "2020-01-01", "open")], SCHEMAS["salaries"]
        )
        pq.write_table(arrow_table, tmp_path / "salaries.parquet" / f"{emp_no}.parquet")

    def run_job():
        return JOBS["stream_latest_salary"](spark, tmp_path, tmp_path / "out").select(
            "emp_no", "salary"
        )

    (tmp_path / "salaries.parquet").mkdir()
    for emp_no in range(5):
        write_salary_file(emp_no, 100)
    with temporary_settings(spark, {BATCH_BYTES_KEY: "1"}):
        run_job()
    assert len(Store(spark, tmp_path / "out")["stream_latest_salary"].paths()) == 5
    write_salary_file(5, 100)
    assert_same_rows(run_job(), [(emp_no, 100) for emp_no in range(6)])
    assert not list(tmp_path.glob("out/*inbox"))
    write_salary_file(5, 200)
    with pytest.raises(RuntimeError, match="5.parquet has changed"):
        run_job()
