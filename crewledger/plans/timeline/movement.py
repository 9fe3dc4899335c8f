"""Headcount, transfer, turnover and retention reports derived from the department history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    product,
    year,
)

from crewledger.functions.dates import DAYS_PER_YEAR, ReportingCalendar, days_between
from crewledger.operators.latest import get_group_max
from crewledger.operators.periods import (
    convert_dates_to_ticks,
    merge_periods,
    build_value_steps,
    compute_active_totals,
)
from crewledger.operators.reshape import union_by_name
from crewledger.operators.statistics import compute_grouped_stats
from crewledger.plans.records.latest import get_latest_by_end_date
from crewledger.sources.extracts import FIRST_YEAR, LAST_YEAR, Extracts


def compute_headcounts(dept_emp: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Return the ``total`` of distinct active employees and its ``change`` for every department and ``tick``.

    Merging each employee's assignments within a department first turns a distinct count per day into a running sum.
    """
    assignments = dept_emp.filter("dept_no IS NOT NULL")
    merged_periods = merge_periods(
        convert_dates_to_ticks(assignments, calendar), ["emp_no", "dept_no"]
    )
    all_departments = assignments.select("dept_no").distinct()
    return compute_active_totals(
        union_by_name([merged_periods, all_departments]), ["dept_no"], lit(1), calendar
    )


def monthly_headcount(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Report each department's headcount on the first day of every month, with the month-over-month change."""
    monthly_calendar = ReportingCalendar(first_year, last_year)
    return compute_headcounts(
        Extracts(spark, source_dir)["dept_emp"], monthly_calendar
    ).select(
        "dept_no",
        monthly_calendar.day("tick").alias("month_start"),
        expr("total AS headcount"),
        expr("if(tick > 0, change, NULL) AS net_change"),
    )


def turnover_by_department(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Report yearly leavers per department relative to its 1 January headcount. Transfers do not count as leavers."""
    assignments = Extracts(spark, source_dir)["dept_emp"]
    opening_headcounts = compute_headcounts(
        assignments, ReportingCalendar(first_year, last_year, step_months=12)
    ).select(
        (col("tick") + first_year).alias("report_year"),
        "dept_no",
        expr("total AS opening_headcount"),
    )
    leavers = (
        get_latest_by_end_date(assignments, "dept_no")
        .selectExpr("year(to_date) AS report_year", "dept_no", "1L AS leavers")
        .filter(
            isnotnull("dept_no") & col("report_year").between(first_year, last_year)
        )
    )
    return (
        union_by_name([opening_headcounts, leavers])
        .groupBy("report_year", "dept_no")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("opening_headcount", "leavers")
            )
        )
        .filter("opening_headcount > 0 OR leavers > 0")
        .withColumn(
            "turnover_pct", expr("try_divide(100 * leavers, opening_headcount)")
        )
    )


def department_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count transfers and distinct employees per department pair, with the median days in the previous assignment."""
    dept_pair_columns = ["from_dept", "to_dept"]
    transfers = (
        build_value_steps(
            Extracts(spark, source_dir)["dept_emp"],
            "emp_no",
            "dept_no",
            F.min("dept_no"),
        )
        .filter("dept_no <> previous_value")
        .select(
            "previous_value",
            "dept_no",
            "emp_no",
            days_between("from_date", "previous_date"),
        )
        .toDF(*dept_pair_columns, "emp_no", "days")
    )
    employee_counts = transfers.groupBy(*dept_pair_columns).agg(
        count_distinct("emp_no").alias("people")
    )
    return (
        compute_grouped_stats(transfers, "days", dept_pair_columns)
        .join(employee_counts, dept_pair_columns, "left")
        .selectExpr(
            *dept_pair_columns,
            "row_count AS transfers",
            "people",
            "median AS median_days",
        )
    )


def retention_curve(
    spark: SparkSession,
    source_dir: str,
    observed_until: date = date(LAST_YEAR + 1, 1, 1),
) -> DataFrame:
    """Estimate the share of each hire-year cohort retained after each year of service (Kaplan-Meier).

    Employees whose last assignment has not ended before ``observed_until`` are right-censored: they count as at risk
    until that date, and not as leavers.
    """
    tables = Extracts(spark, source_dir)
    observed_end_date = least("to_date", lit(observed_until))
    cohort_window = Window.partitionBy("hire_year")
    return (
        tables["employees"]
        .join(
            get_group_max(
                tables["dept_emp"].filter("to_date IS NOT NULL"),
                ["emp_no"],
                ["to_date"],
            ),
            "emp_no",
        )
        .withColumn(
            "service_year",
            floor(days_between(observed_end_date, "hire_date") / DAYS_PER_YEAR).cast(
                "int"
            ),
        )
        .filter("service_year >= 0")
        .groupBy(year("hire_date").alias("hire_year"), "service_year")
        .agg(
            count("*").alias("people"),
            count_if(col("to_date") < observed_until).alias("leavers"),
        )
        .withColumn(
            "at_risk", F.sum("people").over(cohort_window.orderBy(desc("service_year")))
        )
        .withColumn(
            "retained",
            product(expr("1 - leavers / at_risk")).over(
                cohort_window.orderBy("service_year")
            ),
        )
        .select("hire_year", "service_year", "at_risk", "leavers", "retained")
    )
