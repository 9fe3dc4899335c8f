"""Pay equity metrics: inequality, pay compression and overdue raises."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from crewledger.functions.dates import days_between
from crewledger.functions.numbers import pct_change
from crewledger.functions.text import normalize_text
from crewledger.operators.joins import lookup_join
from crewledger.operators.periods import build_value_steps
from crewledger.operators.statistics import compute_grouped_stats, compute_value_ranks
from crewledger.plans.records.snapshot import join_latest_records
from crewledger.plans.timeline.as_of import get_employee_states_as_of
from crewledger.sources.extracts import LAST_DAY, Extracts
from crewledger.sources.scratch import stage, stage_and_count


def pay_inequality_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the Gini coefficient and top-decile share of each department's positive latest salaries.

    ``gini`` ranges from 0 (equal pay) towards 1. ``top_tenth_share`` is the fraction of payroll that goes to the
    highest-paid 10% of employees, with that headcount rounded up.
    """
    paid_employees = join_latest_records(
        Extracts(spark, source_dir), "dept_emp", "salaries"
    ).filter("salary > 0")
    top_decile_count = "least(frequency, greatest(rows_before + frequency - (9 * row_count) div 10, 0))"
    return (
        compute_value_ranks(paid_employees, "salary", ["dept_no"])
        .withColumn("share", expr("value / (mean * row_count)"))
        .groupBy("dept_no")
        .agg(
            F.sum("frequency").alias("salary_count"),
            expr(
                "sum(share * frequency * (2 * rows_before + frequency - row_count) / row_count) AS gini"
            ),
            expr(f"sum(share * {top_decile_count}) AS top_tenth_share"),
        )
    )


def pay_compression(
    spark: SparkSession, source_dir: str, day: date = LAST_DAY, recent_days: int = 730
) -> DataFrame:
    """Compare the pay of recent hires with that of established employees in the same department and title.

    Returns one row per department and title that has both groups as of ``day``. ``overtaken`` counts the established
    employees who earn less than the recent hires' median, and so are the most likely to feel underpaid.
    """
    group_cols = ["dept_no", "title_group"]
    employees = stage(
        get_employee_states_as_of(Extracts(spark, source_dir), {"": day})
        .select(
            "dept_no",
            normalize_text("title"),
            days_between(lit(day), "hire_date") < recent_days,
            "salary",
        )
        .toDF(*group_cols, "is_recent", "salary")
        .dropna()
    )
    medians, group_count = stage_and_count(
        compute_grouped_stats(employees, "salary", [*group_cols, "is_recent"])
        .groupBy(*group_cols)
        .agg(
            expr("max(if(is_recent, median, NULL)) AS recent_median"),
            expr("max(if(is_recent, NULL, median)) AS established_median"),
        )
        .dropna()
    )
    return (
        lookup_join(employees, medians, group_cols, at_most=group_count)
        .groupBy(*medians.columns)
        .agg(
            count_if("is_recent").alias("recent_hires"),
            expr("count_if(NOT is_recent) AS established"),
            expr("count_if(NOT is_recent AND salary < recent_median) AS overtaken"),
        )
        .withColumn(
            "premium_pct", pct_change("established_median", base="recent_median")
        )
    )


def overdue_raises(
    spark: SparkSession, source_dir: str, day: date = LAST_DAY, after_days: int = 455
) -> DataFrame:
    """List employees who are active and paid on ``day`` and have had no raise for more than ``after_days`` days.

    The default gives an annual raise a grace period of one quarter. ``waiting_since`` is the date of the last raise,
    or of the first salary if the employee never had a raise.
    """
    tables = Extracts(spark, source_dir)
    last_raises = (
        build_value_steps(
            tables["salaries"].filter(col("from_date") <= day),
            "emp_no",
            "salary",
            F.max("salary"),
        )
        .filter("previous_value IS NULL OR salary > previous_value")
        .groupBy("emp_no")
        .agg(F.max("from_date").alias("waiting_since"))
    )
    return (
        get_employee_states_as_of(tables, {"": day}, ["salaries"])
        .filter("salary IS NOT NULL")
        .join(last_raises, "emp_no")
        .select("emp_no", "dept_no", "salary", "waiting_since")
        .withColumn("days_waiting", days_between(lit(day), "waiting_since"))
        .filter(col("days_waiting") > after_days)
    )
