"""Audit history tables for invalid periods and for ambiguous or missing latest records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    max_by,
    when,
)

from crewledger.operators.gathering import reduce_by_key
from crewledger.operators.joins import salted_join
from crewledger.operators.periods import NON_EMPTY_PERIOD, add_previous_max_end
from crewledger.operators.reshape import union_with_labels
from crewledger.plans.records.latest import recency_score
from crewledger.sources.extracts import Extracts


def audit_periods(history: DataFrame) -> DataFrame:
    """Count duplicates, null or reversed dates, gaps and overlaps per employee, omitting employees with no issues.

    Among rows with the same start date, only the first can follow a gap, and all the others overlap it. The history
    is therefore pre-aggregated to one row per employee and start date before it is sorted.
    """
    counts_by_start_date = (
        history.groupBy(*history.columns)
        .count()
        .groupBy("emp_no", "from_date")
        .agg(
            expr("sum(count - 1) AS repeats"),
            expr("count_if(from_date IS NULL OR to_date IS NULL) AS undated"),
            expr("count_if(to_date < from_date) AS reversed"),
            expr(f"count_if({NON_EMPTY_PERIOD}) AS periods"),
            expr(f"max(if({NON_EMPTY_PERIOD}, to_date, NULL)) AS to_date"),
        )
    )
    return (
        add_previous_max_end(counts_by_start_date, ["emp_no"])
        .groupBy("emp_no")
        .agg(
            *(F.sum(name).alias(name) for name in ("repeats", "undated", "reversed")),
            expr("count_if(periods > 0 AND from_date > reach) AS gaps"),
            expr("sum(if(from_date < reach, periods, greatest(periods - 1, 0)))").alias(
                "overlaps"
            ),
        )
        .filter(greatest("repeats", "undated", "reversed", "gaps", "overlaps") > 0)
    )


def history_period_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicates, null or reversed dates, gaps and overlaps per employee in the three history tables."""
    tables = Extracts(spark, source_dir)
    audits = {
        name: audit_periods(tables[name]) for name in ("dept_emp", "salaries", "titles")
    }
    return union_with_labels(audits, "table_name")


def latest_department_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all department rows at each employee's latest end date, with tie counts to show ambiguous cases."""
    assignments = Extracts(spark, source_dir)["dept_emp"].filter("to_date IS NOT NULL")
    latest_end_dates = (
        assignments.groupBy("emp_no", "to_date")
        .agg(
            count("*").alias("tied_rows"),
            count_distinct("dept_no").alias("tied_departments"),
        )
        .groupBy("emp_no")
        .agg(
            F.max("to_date").alias("to_date"),
            *(
                max_by(name, "to_date").alias(name)
                for name in ("tied_rows", "tied_departments")
            ),
        )
    )
    return salted_join(assignments, latest_end_dates, ["emp_no", "to_date"]).select(
        *assignments.columns, "tied_rows", "tied_departments"
    )


def salary_date_maxima(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's maximum salary start and end dates, and the number of rows that match both.

    An employee with no row matching both dates has no latest salary.
    """
    initial_count = lit(1).cast("bigint")
    summaries = (
        Extracts(spark, source_dir)["salaries"]
        .drop("salary")
        .withColumns(
            {
                "history_rows": initial_count,
                "latest": recency_score(),
                "latest_rows": initial_count,
            }
        )
    )
    return reduce_by_key(summaries, "emp_no", _merge_maxima).select(
        "emp_no",
        col("from_date").alias("max_from_date"),
        col("to_date").alias("max_to_date"),
        "history_rows",
        when(col("latest") == recency_score(), col("latest_rows"))
        .otherwise(0)
        .alias("rows_at_both"),
    )


def _merge_maxima(summaries: DataFrame) -> DataFrame:
    """Merge partial aggregates per employee: max dates, row count, max recency score and row count at that score."""
    agg_exprs = [F.max(name).alias(name) for name in ("from_date", "to_date")]
    agg_exprs.append(F.sum("history_rows").alias("history_rows"))
    return (
        summaries.groupBy("emp_no", "latest")
        .agg(*agg_exprs, F.sum("latest_rows").alias("rows"))
        .groupBy("emp_no")
        .agg(
            *agg_exprs,
            max_by("rows", "latest").alias("latest_rows"),
            F.max("latest").alias("latest"),
        )
    )
