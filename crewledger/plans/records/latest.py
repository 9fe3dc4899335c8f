"""Rules for selecting the latest record from each history table.

There are three rules. Departments and titles use the row with the latest end date. Managers do too, but ties are
kept. Salaries require a row with both the latest start date and the latest end date, so an employee may have none.
No rule depends on the current date, so former employees keep their last record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    desc,
    desc_nulls_last,
    expr,
    lit,
)

from crewledger.functions.packing import DAYS_AMOUNT_PACKER
from crewledger.operators.latest import (
    get_group_max,
    deduplicate_by_key,
    filter_to_group_max,
)
from crewledger.sources.extracts import Extracts
from crewledger.sources.store import Store

EMPLOYEE_KEY = ("emp_no",)


def get_latest_by_end_date(history: DataFrame, column: str) -> DataFrame:
    """Return each employee's row with the latest ``to_date``, breaking ties by latest start, then lowest ``column``."""
    order_by = [desc("to_date"), desc_nulls_last("from_date"), asc_nulls_last(column)]
    return deduplicate_by_key(
        history.filter("to_date IS NOT NULL"), EMPLOYEE_KEY, order_by
    )


def recency_score() -> Column:
    """Return the sum of a period's start and end dates, in epoch days.

    The score equals ``max(from_date) + max(to_date)`` only for a row that has both maximum dates.
    """
    return expr("unix_date(from_date) + unix_date(to_date)")


def get_latest_salary_candidates(salaries: DataFrame) -> DataFrame:
    """Return each employee's maximum start and end dates, whether a row has both (``is_latest``), and if so its salary.

    Uses a single aggregation with no self-join, so it also works on streaming DataFrames.
    """
    max_packed = F.max(DAYS_AMOUNT_PACKER.pack(recency_score(), "salary")).alias("best")
    return (
        salaries.groupBy("emp_no")
        .agg(
            F.max("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            max_packed,
        )
        .select(
            "emp_no",
            DAYS_AMOUNT_PACKER.second("best").alias("salary"),
            "from_date",
            "to_date",
            coalesce(
                DAYS_AMOUNT_PACKER.first("best") == recency_score(), lit(False)
            ).alias("is_latest"),
        )
    )


def latest_salary_rows(salaries: DataFrame) -> DataFrame:
    """Return each employee's row with both the latest start and end dates, breaking ties by highest salary."""
    return get_latest_salary_candidates(salaries).filter("is_latest").drop("is_latest")


def get_latest_manager_rows(dept_manager: DataFrame) -> DataFrame:
    """Return the manager rows with the latest end date in each department, including ties."""
    return filter_to_group_max(dept_manager, ["dept_no"], ["to_date"])


def latest_department(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Write the latest department row for each employee number, including inactive employees."""
    latest = get_latest_by_end_date(Extracts(spark, source_dir)["dept_emp"], "dept_no")
    return Store(spark, output_dir)["latest_department"].replace(
        latest, EMPLOYEE_KEY, strict
    )


def latest_salary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Write the latest salary row for each employee number that has one, including inactive employees."""
    latest = latest_salary_rows(Extracts(spark, source_dir)["salaries"])
    return Store(spark, output_dir)["latest_salary"].replace(
        latest, EMPLOYEE_KEY, strict
    )


def latest_manager(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each department's latest end date and the managers whose term ends on that date, including ties.

    A department with no end date produces an all-null row, as do terms with a null department. These rows and
    duplicate employees are reported as key violations but kept in the output.
    """
    manager_terms = Extracts(spark, source_dir)["dept_manager"]
    store = Store(spark, output_dir)
    max_end_dates = store["latest_manager_dates"].replace(
        get_group_max(manager_terms, ["dept_no"], ["to_date"])
    )
    latest = (
        max_end_dates.toDF("department", "last_end")
        .join(
            manager_terms, expr("department = dept_no AND last_end = to_date"), "left"
        )
        .select(*manager_terms.columns)
    )
    return store["latest_manager"].replace(latest, EMPLOYEE_KEY, strict=False)
