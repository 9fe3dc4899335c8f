"""Approximate aggregates from mergeable sketches, avoiding the full shuffle that exact results would require."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_sub,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    year,
)

from crewledger.operators.periods import NON_EMPTY_PERIOD
from crewledger.plans.records.snapshot import join_latest_records
from crewledger.sources.extracts import FIRST_YEAR, LAST_YEAR, Extracts
from crewledger.sources.store import Store

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# A KLL sketch of this size takes about 24 kB and has a rank error under 0.3% at 99% confidence.
_KLL_K = 1024
# An HLL sketch of 2**14 registers takes 16 kB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def approx_salary_quantiles(
    spark: SparkSession, source_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate seven percentiles of each department's latest salaries, with a rank error of at most ``rank_error``."""
    # Add a safety margin, since merging sketches from many partitions slightly loosens the error bound.
    accuracy = round(4 / rank_error)
    return (
        join_latest_records(Extracts(spark, source_dir), "dept_emp", "salaries")
        .filter("salary IS NOT NULL")
        .groupBy("dept_no")
        .agg(
            count("*").alias("salary_count"),
            percentile_approx(
                "salary", [pct / 100 for pct in PERCENTILES], accuracy
            ).alias("estimates"),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(PERCENTILES)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .selectExpr("dept_no", "pct", "salary_count", "double(estimate) AS estimate")
    )


def monthly_salary_sketches(salaries: DataFrame) -> DataFrame:
    """Return the exact count and a KLL quantile sketch of the salaries that start in each month (``month_start``)."""
    return (
        salaries.filter("salary IS NOT NULL AND from_date IS NOT NULL")
        .groupBy(trunc("from_date", "month").alias("month_start"))
        .agg(
            count("*").alias("salary_count"),
            kll_sketch_agg_bigint("salary", _KLL_K).alias("sketch"),
        )
    )


def medians_from_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into an estimated median per year, plus an overall median labelled ``all``."""
    merged_sketch = kll_merge_agg_bigint("sketch", _KLL_K)
    return (
        monthly_sketches.withColumn(
            "period_label", expr("explode(array(string(year(month_start)), 'all'))")
        )
        .groupBy("period_label")
        .agg(
            F.sum("salary_count").alias("salary_count"),
            kll_sketch_get_quantile_bigint(merged_sketch, lit(0.5))
            .cast("double")
            .alias("median_estimate"),
        )
    )


def approx_salary_median_rollup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a KLL sketch per month of the salary history, and roll them up into yearly and overall median estimates."""
    monthly_sketches = monthly_salary_sketches(Extracts(spark, source_dir)["salaries"])
    return medians_from_sketches(
        Store(spark, output_dir)["monthly_salary_sketches"].replace(monthly_sketches)
    )


def approx_paid_headcount(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Estimate the yearly and cumulative distinct count of paid employees using HyperLogLog sketches."""
    cumulative_sketch = hll_union_agg("people").over(Window.orderBy("pay_year"))
    return (
        Extracts(spark, source_dir)["salaries"]
        .filter(NON_EMPTY_PERIOD)
        .withColumn("first_paid", greatest(year("from_date"), lit(first_year)))
        .withColumn("last_paid", least(year(date_sub("to_date", 1)), lit(last_year)))
        .selectExpr(
            "emp_no",
            "explode(if(first_paid <= last_paid, sequence(first_paid, last_paid), NULL)) AS pay_year",
        )
        .groupBy("pay_year")
        .agg(hll_sketch_agg("emp_no", _HLL_LG_CONFIG_K).alias("people"))
        .select(
            "pay_year",
            hll_sketch_estimate("people").alias("people_estimate"),
            hll_sketch_estimate(cumulative_sketch).alias("cumulative_estimate"),
        )
    )
