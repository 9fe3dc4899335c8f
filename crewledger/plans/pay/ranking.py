"""Rank employees by latest salary within their department.

Ranks are computed per distinct salary and joined back, which avoids sorting a whole department in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from crewledger.functions.numbers import pct_change
from crewledger.functions.text import full_name
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordering import get_top_ranks
from crewledger.operators.statistics import summarise_ranks, compute_value_ranks
from crewledger.plans.records.snapshot import join_latest_records
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage, stage_and_count


def employee_pay_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each latest salary's rank, z-score and percent difference from the median within its department."""
    employees = join_latest_records(Extracts(spark, source_dir), "dept_emp", "salaries")
    paid_employees = stage(
        employees.filter("salary IS NOT NULL").select("emp_no", "dept_no", "salary")
    )
    ranks, rank_count = stage_and_count(
        compute_value_ranks(paid_employees, "salary", ["dept_no"])
    )
    # Wrap the join key in a struct to make the join null-safe.
    dept_key = struct("dept_no").alias("peers")
    medians, group_count = stage_and_count(
        summarise_ranks(ranks, ["dept_no"]).select(dept_key, "median")
    )
    positions = lookup_join(
        ranks.select("*", dept_key), medians, ["peers"], at_most=group_count
    ).select(
        "peers",
        col("value").alias("salary"),
        expr("row_count - rows_before - frequency + 1 AS pay_rank"),
        expr("try_divide(value - mean, stddev) AS z_score"),
        pct_change("value", base="median").alias("pct_vs_median"),
    )
    ranked = lookup_join(
        paid_employees.select("*", dept_key),
        positions,
        ["peers", "salary"],
        at_most=rank_count,
    )
    return ranked.select(
        *paid_employees.columns, "pay_rank", "z_score", "pct_vs_median"
    )


def top_earners_by_department(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """List the ``top`` highest-paid employees in each department, including ties at the cutoff."""
    paid_employees = stage(
        join_latest_records(Extracts(spark, source_dir), "dept_emp", "salaries")
        .filter("salary IS NOT NULL AND dept_no IS NOT NULL")
        .select("dept_no", "emp_no", full_name().alias("full_name"), "salary")
    )
    top_ranks, rank_count = stage_and_count(
        get_top_ranks(paid_employees, "salary", ["dept_no"], top)
    )
    return lookup_join(
        paid_employees, top_ranks, ["dept_no", "salary"], at_most=rank_count
    ).selectExpr("dept_no", "rank AS pay_rank", "emp_no", "full_name", "salary")
