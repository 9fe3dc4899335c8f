"""Exact, unrounded salary statistics by group. Former employees are included, and null keys form their own group."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, unix_date, when, year

from crewledger.functions.dates import years_between
from crewledger.functions.numbers import pct_change
from crewledger.functions.packing import DAYS_AMOUNT_PACKER
from crewledger.functions.text import normalize_text, gender_group
from crewledger.operators.statistics import compute_grouped_stats
from crewledger.plans.records.snapshot import join_latest_records
from crewledger.sources.extracts import LAST_DAY, Extracts

PAY_BAND_PERCENTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}

_SALARY_STATISTICS = (
    "value_count AS salary_count",
    "mean AS mean_salary",
    "median AS median_salary",
    "stddev AS stddev_salary",
)


def salary_history_stats_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean, exact median and standard deviation of the full salary history by start year."""
    salaries = Extracts(spark, source_dir)["salaries"].withColumn(
        "from_year", year("from_date")
    )
    return compute_grouped_stats(salaries, "salary", ["from_year"]).selectExpr(
        "from_year", "row_count", *_SALARY_STATISTICS
    )


def active_vs_leaver_pay(
    spark: SparkSession, source_dir: str, day: date = LAST_DAY
) -> DataFrame:
    """Compute salary statistics by department and status: active if the latest assignment ends after ``day``."""
    end_date = col("dept_to_date")
    status = (
        when(end_date > day, "active")
        .when(end_date <= day, "left")
        .otherwise("unknown")
    )
    employees = join_latest_records(
        Extracts(spark, source_dir), "dept_emp", "salaries"
    ).withColumn("status", status)
    group_cols = ["dept_no", "status"]
    return compute_grouped_stats(employees, "salary", group_cols).selectExpr(
        *group_cols, "row_count AS headcount", *_SALARY_STATISTICS
    )


def gender_pay_gap_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each department's gender gap in mean and median latest salary; negative where women earn less."""
    employees = join_latest_records(
        Extracts(spark, source_dir), "dept_emp", "salaries"
    ).withColumn("gender", gender_group())
    return (
        compute_grouped_stats(employees, "salary", ["dept_no", "gender"])
        .groupBy("dept_no")
        .agg(
            expr("sum(if(gender = 'F', value_count, 0)) AS women"),
            expr("sum(if(gender = 'M', value_count, 0)) AS men"),
            *(
                expr(
                    f"max(if(gender = '{gender}', {statistic}, NULL)) AS {statistic}_{gender.lower()}"
                )
                for statistic in ("mean", "median")
                for gender in "FM"
            ),
        )
        .withColumn("mean_gap_pct", pct_change("mean_f", base="mean_m"))
        .withColumn("median_gap_pct", pct_change("median_f", base="median_m"))
    )


def salary_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a cube of latest-salary statistics over department, gender and hire year.

    ``totalled`` is a grouping ID bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which distinguishes
    subtotals from real nulls. Medians cannot be rolled up, so counts per salary are exploded across the grouping sets.
    """
    grouping_bits = {"dept_no": 4, "gender_group": 2, "hire_year": 1}
    salary_counts = (
        join_latest_records(Extracts(spark, source_dir), "dept_emp", "salaries")
        .groupBy(
            "dept_no",
            gender_group().alias("gender_group"),
            year("hire_date").alias("hire_year"),
            "salary",
        )
        .count()
        .withColumn(
            "totalled", expr(f"explode(sequence(0, {sum(grouping_bits.values())}))")
        )
        .withColumns(
            {
                name: expr(f"if(totalled & {bit} = 0, {name}, NULL)")
                for name, bit in grouping_bits.items()
            }
        )
    )
    group_cols = ["totalled", *grouping_bits]
    stats = compute_grouped_stats(salary_counts, "salary", group_cols, weight="count")
    return stats.selectExpr(*group_cols, "row_count AS headcount", *_SALARY_STATISTICS)


def pay_bands_by_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive a pay band per job title (trimmed, case-insensitive) from exact percentiles of latest salaries."""
    paid_employees = (
        join_latest_records(Extracts(spark, source_dir), "titles", "salaries")
        .filter("salary IS NOT NULL")
        .withColumn("title_group", normalize_text("title"))
    )
    stats = compute_grouped_stats(
        paid_employees, "salary", ["title_group"], percentiles=PAY_BAND_PERCENTILES
    )
    return stats.selectExpr(
        "title_group", "value_count AS salary_count", *PAY_BAND_PERCENTILES
    )


def salary_histogram(
    spark: SparkSession, source_dir: str, band_width: int = 5000
) -> DataFrame:
    """Count latest salaries per gender in equal-width bins, with each bin's share and cumulative share."""
    gender_window = Window.partitionBy("gender_group")
    gender_total = F.sum("headcount").over(gender_window)
    return (
        join_latest_records(Extracts(spark, source_dir), "salaries")
        .filter("salary IS NOT NULL")
        .groupBy(
            gender_group().alias("gender_group"),
            (floor(col("salary") / band_width) * band_width).alias("band_start"),
        )
        .agg(count("*").alias("headcount"))
        .withColumns(
            {
                "share": col("headcount") / gender_total,
                "cumulative_share": F.sum("headcount").over(
                    gender_window.orderBy("band_start")
                )
                / gender_total,
            }
        )
    )


def hire_cohort_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize age at hire and starting salary (the highest on the earliest start date) by hire year and gender."""
    tables = Extracts(spark, source_dir)
    earliest_then_highest = DAYS_AMOUNT_PACKER.pack(-unix_date("from_date"), "salary")
    starting_salaries = (
        tables["salaries"]
        .filter("from_date IS NOT NULL")
        .groupBy("emp_no")
        .agg(DAYS_AMOUNT_PACKER.second(F.max(earliest_then_highest)).alias("salary"))
    )
    age = years_between("hire_date", "birth_date")
    cohort_cols = ["hire_year", "gender_group"]
    unpivoted = (
        tables["employees"]
        .join(starting_salaries, "emp_no", "left")
        .select(
            year("hire_date"),
            gender_group(),
            age.cast("double"),
            col("salary").cast("double"),
        )
        .toDF(*cohort_cols, "age", "salary")
        .selectExpr(
            *cohort_cols,
            "explode(map('age', age, 'starting_salary', salary)) AS (measure, value)",
        )
    )
    return (
        compute_grouped_stats(unpivoted, "value", [*cohort_cols, "measure"])
        .groupBy(*cohort_cols)
        .agg(
            F.max("row_count").alias("hires"),
            *(
                expr(
                    f"max(if(measure = '{measure}', {statistic}, NULL)) AS {statistic}_{measure}"
                )
                for measure in ("age", "starting_salary")
                for statistic in ("mean", "median")
            ),
        )
    )
