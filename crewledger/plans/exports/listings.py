"""Row-level exports of the salary history and employee tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from crewledger.functions.formatting import register_sql_functions
from crewledger.functions.text import is_gender
from crewledger.operators.ordering import get_ordered_slice, sort_with_positions
from crewledger.operators.reshape import prepend_label_column, select_and_rename
from crewledger.sources.extracts import Extracts
from crewledger.sources.store import Store

# Header of the extract's empty first column.
GENDER_EXTRACT_CAPTION = "Exercise:  2.4.a.iii"

_EXTRACT_COLUMN_MAPPING = {
    "emp_no": "employee_number",
    "first_name": "given_name",
    "last_name": "family_name",
    "hire_date": "hired_on",
}


def distinct_salary_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the salary history on all columns, with each row's occurrence count in ``copies``."""
    salaries = Extracts(spark, source_dir)["salaries"]
    return salaries.groupBy(*salaries.columns).agg(count("*").alias("copies"))


def sorted_salary_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the salary history sorted by salary, with each row's position. File names follow the sort order."""
    sorted_salaries = sort_with_positions(
        Extracts(spark, source_dir)["salaries"], ["salary"]
    )
    return Store(spark, output_dir)["sorted_salary_export"].replace(
        sorted_salaries, maxRecordsPerFile=0
    )


def salary_middle_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the two middle rows of the full salary history sorted by salary, nulls first."""
    return get_ordered_slice(
        Extracts(spark, source_dir)["salaries"],
        "salary",
        offset="(row_count - 1) div 2",
        limit=2,
    )


def captioned_gender_extract(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    gender: str = "F",
    caption: str = GENDER_EXTRACT_CAPTION,
) -> DataFrame:
    """Write employees of one gender with report column names and an empty first column named by ``caption``."""
    employees = Extracts(spark, source_dir)["employees"].filter(is_gender(gender))
    extract = prepend_label_column(
        select_and_rename(employees, _EXTRACT_COLUMN_MAPPING), caption
    )
    return (
        Store(spark, output_dir)["captioned_gender_extract"]
        .replace(extract)
        .withColumnRenamed(caption, "caption")
    )


def sql_formatted_salaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the currency and percent SQL functions and apply them to the full salary history."""
    register_sql_functions(spark)
    return Extracts(spark, source_dir)["salaries"].selectExpr(
        "*",
        "to_currency(salary, 0) AS yearly_text",
        "to_currency(salary / 12, 2) AS monthly_text",
        "to_percent(salary / 1000, 2, 1) AS level_text",
        "to_percent(datediff(to_date, from_date) / 365, 1, 100) AS period_text",
    )
