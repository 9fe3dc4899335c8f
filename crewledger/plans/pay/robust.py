"""Salary statistics that are robust to outliers such as data entry errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.robust import median_polish, sigma_clip
from crewledger.plans.records.snapshot import join_latest_records
from crewledger.sources.extracts import Extracts


def clipped_salary_stats(
    spark: SparkSession, source_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute each department's salary mean and standard deviation after sigma clipping until no outliers remain."""
    employees = join_latest_records(Extracts(spark, source_dir), "dept_emp", "salaries")
    return sigma_clip(employees, "salary", ["dept_no"], deviations).selectExpr(
        "dept_no",
        "kept",
        "removed",
        "passes AS rounds",
        "mean AS mean_salary",
        "stddev AS stddev_salary",
    )


def pay_effects_median_polish(
    spark: SparkSession, source_dir: str, passes: int = 5
) -> DataFrame:
    """Decompose salaries into additive department and job title effects using median polish."""
    employees = join_latest_records(
        Extracts(spark, source_dir), "dept_emp", "titles", "salaries"
    )
    return median_polish(
        employees.withColumnRenamed("dept_no", "department"),
        "salary",
        "department",
        "title",
        passes,
    )
