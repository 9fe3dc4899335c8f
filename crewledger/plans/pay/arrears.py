"""Back pay resulting from retroactive salary changes to years that have already been paid."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from crewledger.functions.dates import DAYS_PER_YEAR
from crewledger.operators.joins import lookup_join
from crewledger.operators.periods import explode_by_year
from crewledger.operators.reshape import union_by_name
from crewledger.plans.upkeep.corrections import CHANGE_KEY, winning_salary_changes
from crewledger.sources.extracts import LAST_YEAR, Extracts
from crewledger.sources.scratch import stage_and_count


def calculate_back_pay(
    salaries: DataFrame, changes: DataFrame, last_year: int
) -> DataFrame:
    """Return earnings before and after the changes for each ``emp_no`` and ``pay_year`` where they differ.

    Covers years up to ``last_year``, and only employees that appear in ``changes``. The updated history is never
    materialized: each row is flagged as counting before the changes, after them or both, and a single aggregation
    computes both totals.
    """
    latest_changes, change_count = stage_and_count(winning_salary_changes(changes))
    affected = lookup_join(
        salaries,
        latest_changes.select("emp_no").distinct(),
        ["emp_no"],
        "left_semi",
        change_count,
    ).distinct()
    replaced_keys = latest_changes.select(*CHANGE_KEY, lit(True).alias("is_replaced"))
    existing = lookup_join(
        affected, replaced_keys, CHANGE_KEY, "left", change_count, skewed_like=salaries
    )
    upserts = latest_changes.filter("NOT is_delete").select(
        *salaries.columns, lit(True).alias("is_added")
    )

    # Use whole numbers so equality checks are exact, and cast to decimal so large sums do not overflow.
    salary_days = "CAST(bigint(salary) * days AS decimal(18,0))"
    return (
        explode_by_year(
            union_by_name([existing, upserts]).filter("salary IS NOT NULL"),
            end=date(last_year + 1, 1, 1),
        )
        .groupBy("emp_no", col("year").alias("pay_year"))
        .agg(
            expr(f"sum(if(is_added, 0, {salary_days})) AS before"),
            expr(f"sum(if(is_replaced, 0, {salary_days})) AS after"),
        )
        .filter("before <> after")
        .select(
            "emp_no",
            "pay_year",
            _earnings_from_salary_days(col("before")).alias("paid"),
            _earnings_from_salary_days(col("after")).alias("due"),
            _earnings_from_salary_days(expr("after - before")).alias("back_pay"),
        )
    )


def back_pay(
    spark: SparkSession, source_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Calculate each employee's underpayment or overpayment per closed year after applying the salary changes.

    A salary row accrues 1/365 of its annual rate for each day it is in effect, including in leap years and where rows
    overlap. Exact duplicates count once. ``paid`` is the year's earnings before the changes, ``due`` the earnings after
    them, and ``back_pay`` the difference (negative if overpaid). Each is rounded to cents independently, so
    ``back_pay`` may differ from ``due - paid`` by a cent.
    """
    tables = Extracts(spark, source_dir)
    return calculate_back_pay(tables["salaries"], tables["salary_changes"], last_year)


def _earnings_from_salary_days(salary_days: Column) -> Column:
    """Convert salary-days to earnings, rounded to cents.

    Double rounding is safe: the quotient has at least six decimal places, and no multiple of 1/365 is close enough to
    half a cent to be affected.
    """
    return (salary_days / DAYS_PER_YEAR).cast("decimal(20,2)")
