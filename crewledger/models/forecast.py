"""One-year payroll forecast per department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    try_divide,
    when,
)

from crewledger.functions.dates import ReportingCalendar
from crewledger.operators.joins import salted_join
from crewledger.operators.periods import convert_dates_to_ticks, compute_active_totals
from crewledger.operators.reshape import union_by_name
from crewledger.plans.records.latest import get_latest_by_end_date
from crewledger.sources.extracts import LAST_YEAR, Extracts, Tables
from crewledger.sources.scratch import stage

# Candidate weights for a department's own trend. The remainder goes to the far less noisy company-wide trend.
_DEPARTMENT_TREND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def compute_monthly_payroll(tables: Tables, months: ReportingCalendar) -> DataFrame:
    """Sum the deduplicated active salaries as ``total`` per ``tick`` and each employee's latest department."""
    latest_departments = stage(
        get_latest_by_end_date(tables["dept_emp"], "dept_no")
        .select("emp_no", "dept_no")
        .dropna()
    )
    recent_salaries = tables["salaries"].filter(
        isnotnull("salary") & (col("to_date") > months.start)
    )
    salary_periods = salted_join(
        convert_dates_to_ticks(recent_salaries.distinct(), months),
        latest_departments,
        ["emp_no"],
        skewed_like=recent_salaries,
    )
    return compute_active_totals(
        union_by_name([salary_periods, latest_departments.select("dept_no")]),
        ["dept_no"],
        col("salary"),
        months,
    )


def payroll_forecast(
    spark: SparkSession,
    source_dir: str,
    year: int = LAST_YEAR,
    trend_years: int = 3,
    backtest_years: int = 3,
) -> DataFrame:
    """Forecast each department's monthly payroll for ``year`` from prior years, alongside the actual payroll.

    The forecast extrapolates from the previous December's payroll using the mean monthly change over the last
    ``trend_years``, blending the department's own trend with its share of the company-wide trend. The blend weight
    is chosen to minimize the absolute error over the ``backtest_years`` before ``year``.
    """
    months = ReportingCalendar(year - backtest_years - trend_years, year)
    payroll_df = stage(compute_monthly_payroll(Extracts(spark, source_dir), months))
    forecasts_df = _backtest_forecasts(payroll_df, 12 * trend_years)
    is_backtest = col("tick") < months.size - 12
    errors_df = (
        forecasts_df.filter(is_backtest)
        .groupBy("own_share")
        .agg(expr("rint(sum(abs(forecast - total))) AS error"))
    )
    best = errors_df.orderBy("error", "own_share").first()
    return forecasts_df.filter(
        ~is_backtest & (col("own_share") == (best.own_share if best else 0.0))
    ).select(
        "dept_no",
        months.day("tick").alias("month_start"),
        col("total").alias("payroll"),
        "forecast",
    )


def _backtest_forecasts(payroll_df: DataFrame, trend_months: int) -> DataFrame:
    """Compute each month's ``forecast`` as of the previous December, for each candidate weight (``own_share``)."""
    dept_window = Window.partitionBy("dept_no").orderBy("tick")
    month_window = Window.partitionBy("tick")
    baseline_columns = {
        "level": col("total"),
        "own_trend": avg("change").over(dept_window.rowsBetween(2 - trend_months, 0)),
    }
    company_growth_rate = try_divide(
        F.sum("own_trend").over(month_window), F.sum(F.abs("level")).over(month_window)
    )
    blended_trend = expr("own_share * own_trend + (1 - own_share) * shared_trend")
    return (
        payroll_df.withColumns(
            {
                name: when(col("tick") % 12 == 11, value)
                for name, value in baseline_columns.items()
            }
        )
        .withColumns(
            {name: lag(name, 1).over(dept_window) for name in baseline_columns}
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(dept_window)
                for name in baseline_columns
            }
        )
        .filter(col("tick") >= trend_months)
        .withColumn(
            "shared_trend", F.abs("level") * coalesce(company_growth_rate, lit(0.0))
        )
        .withColumn("own_share", explode(lit(list(_DEPARTMENT_TREND_WEIGHTS))))
        .withColumn("forecast", col("level") + (col("tick") % 12 + 1) * blended_trend)
    )
