"""Precedence rules for history rows that are active on the same day.

The row with the latest start date takes precedence. Ties are broken by highest salary, or by lowest department code
or title, with nulls last. Each row gets a precedence key that sorts in this order, so a plain ``min`` selects it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, unix_date

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.functions.packing import DAYS_AMOUNT_PACKER
from crewledger.operators.overlaps import resolve_overlaps

HISTORY_VALUE_COLUMNS = {"dept_emp": "dept_no", "titles": "title", "salaries": "salary"}


def precedence_key(column: str) -> Column:
    """Build a sort key from ``from_date`` and the value in ``column``. The lowest key takes precedence."""
    if column == "salary":
        return -DAYS_AMOUNT_PACKER.pack(unix_date("from_date"), column)
    return expr(
        f"struct(-unix_date(from_date) AS age, {column} IS NULL AS missing, {column} AS value)"
    )


def value_from_precedence_key(column: str, key: ColumnOrName) -> Column:
    """Extract the original value of ``column`` from a precedence key."""
    return (
        DAYS_AMOUNT_PACKER.second(-as_column(key))
        if column == "salary"
        else as_column(key)["value"]
    )


def resolve_overlapping_periods(history: DataFrame, column: str) -> DataFrame:
    """Split each employee's history into non-overlapping periods, each with its highest-precedence value."""
    resolved = resolve_overlaps(
        history.withColumn(column, precedence_key(column)), "emp_no", column
    )
    return resolved.withColumn(column, value_from_precedence_key(column, column))
