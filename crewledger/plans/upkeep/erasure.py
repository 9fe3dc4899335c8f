"""Erase former employees' records once their retention period has expired."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, count, lit

from crewledger.operators.joins import lookup_join
from crewledger.operators.reshape import union_by_name
from crewledger.sources.extracts import LAST_YEAR, Extracts, Tables
from crewledger.sources.scratch import stage_and_count, temporary_scratch
from crewledger.sources.store import Store, Table

HISTORY_TABLES = ("dept_emp", "dept_manager", "salaries", "titles")
PERSONAL_DATA_TABLES = ("employees", *HISTORY_TABLES)

RETENTION_YEARS = 10
RETENTION_CUTOFF = date(LAST_YEAR + 1 - RETENTION_YEARS, 1, 1)

log = logging.getLogger(__name__)


def review_retention(tables: Tables, cut_off: date) -> DataFrame:
    """Return, per ``emp_no``, whether it ``is_due`` for erasure and its ``row_count`` across the five tables.

    An employee is due if they have history rows, every period has an end date, and all their hire and period dates
    are before ``cut_off``.
    """
    hire_dates = tables["employees"].selectExpr("emp_no", "hire_date AS last_day")
    periods = union_by_name(
        tables[name].select("emp_no", "from_date", "to_date") for name in HISTORY_TABLES
    ).selectExpr(
        "emp_no",
        "greatest(from_date, to_date) AS last_day",
        "to_date IS NOT NULL AS has_end",
    )
    is_due = coalesce(bool_and("has_end") & (F.max("last_day") < cut_off), lit(False))
    return (
        union_by_name([hire_dates, periods])
        .groupBy("emp_no")
        .agg(is_due.alias("is_due"), count("*").alias("row_count"))
    )


def erase_employees(
    table: Table, employee_keys: DataFrame, key_count: int | None = None
) -> None:
    """Rewrite the table without the rows matching ``employee_keys``. A soft delete would leave them in its files."""
    df = table.read()
    with temporary_scratch(table.spark):
        table.replace(
            lookup_join(df, employee_keys, ["emp_no"], "left_anti", key_count).select(
                *df.columns
            )
        )


def leaver_record_erasure(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cut_off: date = RETENTION_CUTOFF,
) -> DataFrame:
    """Write the employee and four history tables, erase employees who left before ``cut_off``, and reconcile row counts.

    Returns, per ``emp_no``, whether it was ``erased``, its ``rows_before``, and its ``rows_after`` as read back. The
    extracts are not modified. Each table is written, erased from and purged of its pre-erasure version before the next
    one starts, and an error rolls back the current table. A failed run therefore leaves no rows due for erasure behind
    and can be rerun.

    A run never deletes files written by another run. Versions from earlier runs may contain employees who have since
    become due, or come from a process killed partway through a table. They are logged in a warning for their owner to
    remove.
    """
    extracts = Extracts(spark, source_dir)
    store = Store(spark, output_dir)
    retention_status, due_count = stage_and_count(
        review_retention(extracts, cut_off), where="is_due"
    )
    for name in PERSONAL_DATA_TABLES:
        table = store[name]
        with table.leaving_no_versions():
            table.replace(extracts[name])
            erase_employees(
                table, retention_status.filter("is_due").select("emp_no"), due_count
            )
        if stale_paths := table.unused_paths():
            log.warning(
                "earlier runs left versions that may hold erased rows; remove %s",
                ", ".join(stale_paths),
            )

    remaining_dfs = (
        store[name].read().selectExpr("emp_no", "true AS remains")
        for name in PERSONAL_DATA_TABLES
    )
    return (
        union_by_name([retention_status, *remaining_dfs])
        .groupBy("emp_no")
        .agg(
            bool_or("is_due").alias("erased"),
            F.sum("row_count").alias("rows_before"),
            count("remains").alias("rows_after"),
        )
    )
