"""Tests that batch jobs produce the same tables when rerun or restarted after a crash."""

from __future__ import annotations

import random

import pytest

from crewledger.plans import records, reports, upkeep
from crewledger.plans.batch import workforce_batch_run
from crewledger.plans.quality import table_census
from crewledger.plans.quality.histories import audit_periods
from crewledger.plans.records.latest import latest_salary_rows
from crewledger.plans.records.snapshot import build_snapshot
from crewledger.plans.upkeep.repair import repair_salaries
from crewledger.sources.extracts import SCHEMAS, Extracts
from crewledger.sources.store import Store
from tests.datasets import make_edge_case_company
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    stop_at_commit,
    write_extracts,
)


def test_batch_run_overwrites_output_of_crashed_run_on_different_data(
    spark, small, awkward, tmp_path
):
    with stop_at_commit("salary_by_department"), pytest.raises(Stopped):
        workforce_batch_run(spark, small, tmp_path)
    inventory_df = workforce_batch_run(spark, awkward, tmp_path, publish_to="workforce")
    assert_matches_sql(inventory_df, awkward, "workforce_batch_run")
    for row in inventory_df.collect():
        assert_matches_sql(
            Store(spark, tmp_path)[row.table_name].read(), awkward, row.table_name
        )
    published_df = table_census(spark, "catalog:spark_catalog.workforce")
    assert_same_rows(
        published_df.drop("namespace_name"),
        collect_rows(inventory_df.drop("bad_key_rows")),
    )


def test_merge_is_atomic_and_idempotent(spark, awkward, tmp_path):
    with stop_at_commit("salary_history", number=2), pytest.raises(Stopped):
        upkeep.salary_changes_merge(spark, awkward, tmp_path)
    assert_same_rows(
        Store(spark, tmp_path)["salary_history"].read(),
        collect_rows(Extracts(spark, awkward)["salaries"]),
    )
    for _ in range(2):
        assert_matches_sql(
            upkeep.salary_changes_merge(spark, awkward, tmp_path),
            awkward,
            "salary_changes_merge",
        )


def test_incremental_refresh_is_idempotent_and_matches_full_rebuild(
    spark, awkward, tmp_path
):
    records.employee_snapshot(spark, awkward, tmp_path)
    with stop_at_commit("employee_snapshot"), pytest.raises(Stopped):
        upkeep.snapshot_incremental_refresh(spark, awkward, tmp_path)
    for _ in range(2):
        refreshed_df = upkeep.snapshot_incremental_refresh(spark, awkward, tmp_path)
        assert_matches_sql(refreshed_df, awkward, "snapshot_incremental_refresh")
    tables = {name: Extracts(spark, awkward)[name] for name in SCHEMAS}
    rebuilt_df = build_snapshot(
        tables | {"salaries": upkeep.salary_changes_merge(spark, awkward)}
    )
    assert_same_rows(
        Store(spark, tmp_path)["employee_snapshot"].read(), collect_rows(rebuilt_df)
    )


def test_history_repair_is_idempotent(spark, awkward):
    repaired_df = upkeep.salary_history_repair(spark, awkward).drop("repaired")
    assert repair_salaries(repaired_df).filter("repaired").isEmpty()
    assert (
        audit_periods(repaired_df)
        .filter("repeats + undated + reversed + `overlaps` > 0")
        .isEmpty()
    )
    assert (
        latest_salary_rows(repaired_df).count()
        == repaired_df.select("emp_no").distinct().count()
    )


@pytest.mark.parametrize(
    "job", ["salary_changes_merge", "snapshot_incremental_refresh"]
)
def test_change_feed_applied_in_random_batches_matches_full_feed(
    spark, awkward, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("crewledger.sources.store._MOST_UPSERTS", 2)
    tables = make_edge_case_company()
    changes = random.Random(1).sample(
        tables["salary_changes"], len(tables["salary_changes"])
    )
    for batch in range(4):
        source = write_extracts(
            tmp_path / str(batch), tables | {"salary_changes": changes[batch::4]}
        )
        result = getattr(upkeep, job)(spark, source, tmp_path / "out")
    assert_matches_sql(result, awkward, job)


def test_small_change_feed_writes_only_changed_rows(spark, tmp_path):
    tables = make_edge_case_company()
    change = next(change for change in tables["salary_changes"] if not change[5])
    upkeep.salary_changes_merge(
        spark,
        write_extracts(tmp_path / "in", tables | {"salary_changes": [change]}),
        tmp_path,
    )
    row_counts = [
        spark.read.parquet(path).count()
        for path in Store(spark, tmp_path)["salary_history"].paths()
    ]
    assert row_counts == [len(tables["salaries"]), 1]


def test_summary_keeps_all_rows_after_crash_before_or_after_commit(
    spark, small, tmp_path
):
    reports.summary_report(spark, small, tmp_path)
    for after in (False, True):
        with stop_at_commit("summary_report", after=after), pytest.raises(Stopped):
            reports.summary_report(spark, small, tmp_path)
        assert Store(spark, tmp_path)["summary_report"].read().count() == 5
