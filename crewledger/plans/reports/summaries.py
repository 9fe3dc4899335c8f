"""Mean, exact median and sample standard deviation of ages and latest salaries.

The reports cover different populations. Overall salary statistics include every employee number in the salary
history, while those by gender or department include only numbers present in ``employees``. Values stay numeric until
the final formatting step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, get, lit, when

from crewledger.functions.formatting import (
    REPORT_DECIMAL_PLACES,
    format_with_commas,
    to_currency,
)
from crewledger.functions.numbers import round_half_up
from crewledger.functions.text import is_gender
from crewledger.operators.constraints import ColumnSpec, TableSpec
from crewledger.operators.reshape import (
    combine_scalars,
    prepend_label_column,
    unpivot_measures,
    union_by_name,
)
from crewledger.operators.statistics import (
    build_percentile_filter,
    compute_subset_stats,
    compute_grouped_stats,
    get_middle_values,
    compute_positional_median,
    summarise_ranks,
    compute_value_ranks,
)
from crewledger.plans.records.latest import latest_salary_rows
from crewledger.plans.records.snapshot import with_age_at_hire, join_latest_records
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage
from crewledger.sources.store import Store, Table
from crewledger.sources.typed_tables import append_rows

SUMMARY_TABLE = TableSpec(
    columns=(
        ColumnSpec("exercise", max_length=20),
        ColumnSpec("exercise_desc", max_length=50),
        ColumnSpec("avg_formatted_value", max_length=20),
        ColumnSpec("median_formatted_value", max_length=20, required=False),
        ColumnSpec("stddev_formatted_value", max_length=20),
    )
)

# Section number and description for each row of the summary table, in output order.
SUMMARY_LINES = (
    ("2.4.a.i", "Age at Hire Date using 365"),
    ("2.4.a.i", "Age at Hire Date using 365.25"),
    ("2.4.a.ii", "Salaries"),
    ("2.4.a.iii", "Salaries:  Female"),
    ("2.4.a.iii", "Salaries:  Male"),
)
_AGE_LINE_COUNT = 2


def rank_ages(ages: DataFrame) -> DataFrame:
    """Compute value ranks around the median age at hire for each ``days_per_year``, and stage them for reuse."""
    age_columns = {
        "365": col("age_at_hire_years"),
        "365.25": col("age_at_hire_years_365_25"),
    }
    group_by = ["days_per_year"]
    return stage(
        compute_value_ranks(
            unpivot_measures(ages, age_columns).toDF(*group_by, "age"),
            "age",
            group_by,
            wanted=build_percentile_filter(0.5),
        )
    )


def rank_salaries(latest_salaries: DataFrame) -> DataFrame:
    """Compute value ranks around the median salary, and stage them for reuse."""
    return stage(
        compute_value_ranks(
            latest_salaries, "salary", wanted=build_percentile_filter(0.5)
        )
    )


def compute_gender_stats(people: DataFrame) -> DataFrame:
    """Compute unrounded salary statistics for female and male employees, as the measures ``f`` and ``m``."""
    return compute_subset_stats(
        people, "salary", {"f": is_gender("F"), "m": is_gender("M")}
    )


def summarize_ages(ranks: DataFrame, store: Store) -> DataFrame:
    """Aggregate the output of ``rank_ages`` into one row of statistics per year length.

    The middle ages are written to ``store``, and the positional median is computed from them.
    """
    group_by = ["days_per_year"]
    middle_values = store["middle_ages"].replace(get_middle_values(ranks, group_by))
    aliases = {
        "mean": "average_age",
        "positional_median": "median_age_01",
        "median": "median_age_02",
        "stddev": "stddev_age",
    }
    return (
        summarise_ranks(ranks, group_by)
        .join(compute_positional_median(middle_values, group_by), group_by, "left")
        .select(
            *group_by,
            *(
                _round_to_decimal(stat, digits=9).alias(name)
                for stat, name in aliases.items()
            ),
        )
    )


def summarize_salaries(ranks: DataFrame, store: Store) -> DataFrame:
    """Aggregate the output of ``rank_salaries`` into one row of statistics.

    The middle salaries are written to ``store``, and the positional median is computed from them.
    """
    middle_values = store["middle_salaries"].replace(get_middle_values(ranks))
    return combine_scalars(
        summarise_ranks(ranks), compute_positional_median(middle_values)
    ).select(
        _round_to_decimal("mean").alias("avg_salary_all"),
        format_with_commas("positional_median").alias("median_salary_all_option1"),
        format_with_commas("median").alias("median_salary_all_option2"),
        _round_to_decimal("stddev").alias("stddev_salary_all"),
    )


def pivot_gender_stats(figures: DataFrame) -> DataFrame:
    """Pivot ``compute_gender_stats`` output into one row, female columns first. A gender with no salaries gets nulls."""
    pivoted = figures.agg(
        *(
            expr(
                f"max(struct(mean, median, stddev)) FILTER (WHERE measure = '{gender}') AS {gender}"
            )
            for gender in "fm"
        )
    )
    columns = []
    for gender in "fm":
        columns += [
            _round_to_decimal(f"{gender}.mean").alias(f"avg_salary_{gender}"),
            format_with_commas(f"{gender}.median").alias(f"median_salary_{gender}"),
            _round_to_decimal(f"{gender}.stddev").alias(f"stddev_salary_{gender}"),
        ]
    return pivoted.select(*columns)


def department_statistics(people: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute salary statistics per department code, formatted as currency.

    Department names are joined after aggregation to keep the join small.
    """
    return (
        compute_grouped_stats(people, "salary", ["dept_no"])
        .join(departments, "dept_no", "left")
        .select(
            col("dept_no").alias("dept_num"),
            "dept_name",
            to_currency("mean").alias("dept_avg"),
            to_currency("median").alias("dept_median"),
            to_currency("stddev").alias("dept_stddev"),
        )
    )


def compute_summary_stats(ages: DataFrame, latest_salaries: DataFrame) -> DataFrame:
    """Compute unrounded statistics for the five summary rows in one pass. ``measure`` indexes ``SUMMARY_LINES``."""
    salary = col("salary")
    age_measures = [col("age_at_hire_years"), col("age_at_hire_years_365_25")]
    salary_measures = [
        salary,
        when(is_gender("F"), salary),
        when(is_gender("M"), salary),
    ]
    measures = {
        index: value.cast("double")
        for index, value in enumerate(age_measures + salary_measures)
    }
    unpivoted = unpivot_measures(ages.join(latest_salaries, "emp_no", "full"), measures)
    return compute_grouped_stats(unpivoted, "value", ["measure"])


def compute_summary_stats_from_reports(
    age_ranks: DataFrame, salary_ranks: DataFrame, gender_stats: DataFrame
) -> DataFrame:
    """Derive summary statistics from the small outputs of ``rank_ages``, ``rank_salaries`` and ``compute_gender_stats``.

    The result matches ``compute_summary_stats`` provided that ``gender_stats`` was computed without duplicate employees.
    """
    age_stats = summarise_ranks(age_ranks, ["days_per_year"]).withColumnRenamed(
        "days_per_year", "measure"
    )
    overall_salary_stats = prepend_label_column(
        summarise_ranks(salary_ranks), "measure", "all"
    )
    row_index = (
        array_position(lit(["365", "365.25", "all", "f", "m"]), col("measure")).cast(
            "int"
        )
        - 1
    )
    return union_by_name([age_stats, overall_salary_stats, gender_stats]).select(
        row_index.alias("measure"), "mean", "median", "stddev"
    )


def store_summary(table: Table, figures: DataFrame) -> DataFrame:
    """Recreate the summary table and append the five rows from ``compute_summary_stats`` in a single commit.

    Undefined statistics and values that exceed a length limit are reported alongside the table and do not block the
    other rows.
    """
    labels = get(lit([list(line) for line in SUMMARY_LINES]), "measure")
    is_age = col("measure") < _AGE_LINE_COUNT
    formatted_stats = (
        when(is_age, _round_to_decimal(name).cast("string")).otherwise(
            to_currency(name)
        )
        for name in ("mean", "median", "stddev")
    )
    summary_rows = figures.orderBy("measure").select(
        labels[0], labels[1], *formatted_stats
    )
    append_rows(table, summary_rows, SUMMARY_TABLE, strict=False, recreate=True)
    return table.read()


def age_at_hire_stats(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report mean, positional and exact median, and standard deviation of age at hire in 365- and 365.25-day years."""
    ranks = rank_ages(with_age_at_hire(Extracts(spark, source_dir)["employees"]))
    return summarize_ages(ranks, Store(spark, output_dir))


def salary_stats(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report mean, positional and exact median, and standard deviation of all latest salaries."""
    ranks = rank_salaries(latest_salary_rows(Extracts(spark, source_dir)["salaries"]))
    return summarize_salaries(ranks, Store(spark, output_dir))


def salary_stats_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report mean, exact median and standard deviation of latest salaries by gender, pivoted into one row."""
    return pivot_gender_stats(
        compute_gender_stats(
            join_latest_records(Extracts(spark, source_dir), "salaries")
        )
    )


def salary_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report mean, exact median and standard deviation of latest salaries per department, formatted as currency.

    Managers and former employees are included. Employees with no department form a separate group.
    """
    tables = Extracts(spark, source_dir)
    return department_statistics(
        join_latest_records(tables, "dept_emp", "salaries"), tables["departments"]
    )


def summary_report(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five-row summary: age at hire for both year lengths, then overall, female and male salaries."""
    tables = Extracts(spark, source_dir)
    table = Store(spark, output_dir)["summary_report"]
    stats = compute_summary_stats(
        with_age_at_hire(tables["employees"]), latest_salary_rows(tables["salaries"])
    )
    return store_summary(table, stats)


def _round_to_decimal(column: str, digits: int = 20) -> Column:
    return round_half_up(column, REPORT_DECIMAL_PLACES).cast(
        f"decimal({digits},{REPORT_DECIMAL_PLACES})"
    )
