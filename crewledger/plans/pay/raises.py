"""Salary changes between consecutive salary records and at title changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from crewledger.functions.dates import days_between
from crewledger.functions.numbers import pct_change, pct_difference
from crewledger.operators.overlaps import overlap_join
from crewledger.operators.periods import build_value_steps
from crewledger.operators.reshape import union_by_name
from crewledger.operators.statistics import RATIO_BUCKETS, compute_grouped_stats
from crewledger.plans.records.prevailing import (
    precedence_key,
    value_from_precedence_key,
)
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage


def salary_raises(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each salary with the employee's previous one, using the highest salary per start date."""
    return (
        build_value_steps(
            Extracts(spark, source_dir)["salaries"], "emp_no", "salary", F.max("salary")
        )
        .filter("previous_date IS NOT NULL")
        .select(
            "emp_no",
            "from_date",
            "salary",
            col("previous_value").alias("previous_salary"),
            days_between("from_date", "previous_date").alias("days_since"),
            pct_change("salary", base="previous_value").alias("pct_change"),
            pct_difference("salary", "previous_value").alias("pct_diff"),
        )
    )


def title_change_raises(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean and median raise for each transition from one job title to another.

    A raise compares the salary on the first day of the new title with the salary on the previous day. If several
    salary rows are in effect on a day, the one with the latest start date is used. Title changes missing a salary on
    either day are counted in ``changes`` but excluded from ``priced`` and the raise statistics.
    """
    tables = Extracts(spark, source_dir)
    title_changes = stage(
        build_value_steps(tables["titles"], "emp_no", "title", F.min("title"))
        .filter("title <> previous_value")
        .selectExpr(
            "emp_no",
            "from_date AS day",
            "previous_value AS old_title",
            "title AS new_title",
        )
    )
    change_periods = title_changes.selectExpr(
        "*", "day - 1 AS from_date", "day + 1 AS to_date"
    )
    rates = (
        tables["salaries"].withColumn("rate", precedence_key("salary")).drop("salary")
    )
    matched_rates = overlap_join(
        rates, change_periods, "emp_no", combine=[F.min("rate").alias("rate")]
    )
    raises = (
        union_by_name([matched_rates, title_changes])
        .groupBy(*title_changes.columns)
        .agg(
            value_from_precedence_key(
                "salary", expr("min(if(from_date < day, rate, NULL))")
            ).alias("before"),
            value_from_precedence_key(
                "salary", expr("min(if(to_date > day, rate, NULL))")
            ).alias("after"),
        )
        .withColumn("raise_pct", pct_change("after", base="before"))
    )
    group_cols = ["old_title", "new_title"]
    return compute_grouped_stats(
        raises, "raise_pct", group_cols, bands=RATIO_BUCKETS
    ).selectExpr(
        *group_cols,
        "row_count AS changes",
        "value_count AS priced",
        "mean AS mean_raise_pct",
        "median AS median_raise_pct",
    )
