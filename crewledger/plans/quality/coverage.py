"""Find coverage gaps between history tables that should be consistent with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, when

from crewledger.operators.periods import (
    merge_periods,
    count_active_rows,
    collapse_unchanged_states,
)
from crewledger.sources.extracts import Extracts


def payroll_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the periods in which an employee had a salary but no department assignment, or an assignment but no salary.

    The former may indicate pay that continued after termination, the latter pay that is owed or was never recorded.
    """
    tables = Extracts(spark, source_dir)
    active_counts = count_active_rows(
        {"posts": tables["dept_emp"], "rates": tables["salaries"]}, "emp_no"
    )
    return _problem_periods(
        active_counts,
        "emp_no",
        paid_without_post="rates > 0 AND posts = 0",
        unpaid_post="posts > 0 AND rates = 0",
    )


def manager_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the periods in which a department had employees but no manager, or had multiple concurrent managers."""
    tables = Extracts(spark, source_dir)
    manager_terms = merge_periods(tables["dept_manager"], ["dept_no", "emp_no"])
    active_counts = count_active_rows(
        {"posts": tables["dept_emp"], "managers": manager_terms}, "dept_no"
    ).filter("dept_no IS NOT NULL")
    return _problem_periods(
        active_counts,
        "dept_no",
        no_manager="posts > 0 AND managers = 0",
        several_managers="managers > 1",
    )


def _problem_periods(
    active_counts: DataFrame, key: str, **conditions: str
) -> DataFrame:
    problem = coalesce(
        *(when(expr(condition), name) for name, condition in conditions.items())
    )
    return collapse_unchanged_states(
        active_counts.withColumn("problem", problem), key, ["problem"]
    ).filter("problem IS NOT NULL")
