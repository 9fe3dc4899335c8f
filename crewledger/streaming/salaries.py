"""Incrementally maintain latest salaries and department statistics from salary rows that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from crewledger.operators.reshape import union_by_name
from crewledger.operators.statistics import compute_grouped_stats
from crewledger.plans.records.latest import EMPLOYEE_KEY, get_latest_salary_candidates
from crewledger.plans.records.snapshot import join_latest_records
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage
from crewledger.sources.store import Store, Table
from crewledger.streaming.keyed_table import KeyedTable
from crewledger.streaming.runner import process_available_data, start_stream

_SALARY_COUNTS = "salary_counts"


def start_latest_salaries(
    salaries: DataFrame, latest: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each employee's latest salary into ``latest``.

    State is bounded to one candidate row and one date per employee. An employee is deleted from the table when their
    maximum start and end dates fall on different rows, and reinserted once a single row has both again.
    """
    candidates_df = get_latest_salary_candidates(salaries)
    return start_stream(
        candidates_df, latest.table, partial(latest.upsert, keep="is_latest"), interval
    )


def start_department_statistics(
    salaries: DataFrame,
    members: DataFrame,
    latest: KeyedTable,
    report: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains latest salaries in ``latest`` and department statistics in ``report``.

    ``members`` is a static mapping of employees to departments. The report is derived from headcounts per department
    and salary. Each batch retracts its employees' previous salaries from these counts and adds the new ones, so rows
    for unaffected employees are not shuffled.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = stage(batch_df, members.sparkSession)
        # The report needs the pre-batch salaries, so commit it before the upsert and skip it on replay.
        if not report.holds_batch(batch_id):
            delta_dfs = [
                candidates_df.filter("is_latest").selectExpr(
                    "emp_no", "salary", "1L AS people"
                )
            ]
            if latest.table.exists():
                delta_dfs.append(
                    latest.read(only=candidates_df).selectExpr(
                        "emp_no", "salary", "-1L AS people"
                    )
                )
            dept_deltas_df = (
                union_by_name(delta_dfs)
                .filter("salary IS NOT NULL")
                .join(members, "emp_no")
            )
            _write_report_batch(
                report,
                (
                    union_by_name([dept_deltas_df, report.read(_SALARY_COUNTS)])
                    if report.exists()
                    else dept_deltas_df
                ),
                batch_id,
            )
        latest.upsert(candidates_df, batch_id, keep="is_latest")

    return start_stream(
        get_latest_salary_candidates(salaries), latest.table, write_batch, interval
    )


def stream_latest_salary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the salary history into a table of latest salaries. The final table matches the batch result."""
    store = Store(spark, output_dir)
    latest = KeyedTable(store["stream_latest_salary"], EMPLOYEE_KEY)
    process_available_data(
        Extracts(spark, source_dir),
        "salaries",
        store,
        partial(start_latest_salaries, latest=latest),
    )
    return latest.read()


def stream_salary_by_department(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the salary history into department statistics over each employee's latest salary.

    If department membership has changed since the last run into ``output_dir``, the report is recomputed at the end.
    """
    tables = Extracts(spark, source_dir)
    store = Store(spark, output_dir)
    members_table = store["department_members"]
    report = store["stream_salary_by_department"]
    current_members_df = join_latest_records(tables, "dept_emp").select(
        "emp_no", "dept_no"
    )
    is_first_run = not members_table.exists()
    stored_members_df = (
        members_table.replace(current_members_df)
        if is_first_run
        else members_table.read()
    )
    latest = KeyedTable(store["department_member_salaries"], EMPLOYEE_KEY)
    start_query = partial(
        start_department_statistics,
        members=stored_members_df,
        latest=latest,
        report=report,
    )
    process_available_data(tables, "salaries", store, start_query)
    if (
        not is_first_run
        and not stored_members_df.union(current_members_df)
        .groupBy(*stored_members_df.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    ):
        salaries_df = (
            latest.read().filter("salary IS NOT NULL").withColumn("people", lit(1))
        )
        _write_report_batch(report, salaries_df.join(current_members_df, "emp_no"))
        members_table.replace(current_members_df)
    return report.read()


def _write_report_batch(
    report: Table, deltas_df: DataFrame, batch_id: int | None = None
) -> None:
    counts_df = (
        deltas_df.groupBy("dept_no", "salary")
        .agg(F.sum("people").alias("people"))
        .filter("people > 0")
    )
    with report.writing(replace=True, batch_id=batch_id) as writer:
        stats_df = compute_grouped_stats(
            writer.put(counts_df, _SALARY_COUNTS),
            "salary",
            ["dept_no"],
            weight="people",
        )
        writer.put(
            stats_df.selectExpr(
                "dept_no",
                "value_count AS salary_count",
                "mean AS mean_salary",
                "median AS median_salary",
                "stddev AS stddev_salary",
            )
        )
