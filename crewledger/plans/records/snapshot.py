"""The employee snapshot: one row per employee, with age at hire and the latest record of each history table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc_nulls_last

from crewledger.functions.dates import days_between, years_between
from crewledger.operators.constraints import find_key_violations
from crewledger.operators.joins import broadcast_if_small, enrich
from crewledger.operators.latest import deduplicate_by_key
from crewledger.plans.records.latest import (
    EMPLOYEE_KEY,
    get_latest_by_end_date,
    get_latest_manager_rows,
    latest_salary_rows,
)
from crewledger.sources.extracts import Extracts, Tables
from crewledger.sources.store import Store, Table

MULTIPLE_MANAGER_ROLES = "multiple_manager_roles"

# Snapshot column names for each history table's value, start date and end date.
_SNAPSHOT_COLUMNS_BY_HISTORY = {
    "titles": ("title", "title_from_date", "title_to_date"),
    "dept_emp": ("dept_no", "dept_from_date", "dept_to_date"),
    "salaries": ("salary", "salary_from_date", "salary_to_date"),
    "dept_manager": ("mgr_dept", "mgr_dept_from_date", "mgr_dept_to_date"),
}
_SNAPSHOT_COLUMNS = (
    *(
        "emp_no",
        "birth_date",
        "first_name",
        "last_name",
        "gender",
        "hire_date",
        "age_at_hire_years",
    ),
    *_SNAPSHOT_COLUMNS_BY_HISTORY["titles"],
    *("dept_no", "dept_name", "dept_from_date", "dept_to_date"),
    *_SNAPSHOT_COLUMNS_BY_HISTORY["salaries"],
    *_SNAPSHOT_COLUMNS_BY_HISTORY["dept_manager"],
)
_LATEST_RECORD_SELECTORS = {
    "titles": lambda history: get_latest_by_end_date(history, "title"),
    "dept_emp": lambda history: get_latest_by_end_date(history, "dept_no"),
    "salaries": latest_salary_rows,
}


def with_age_at_hire(employees: DataFrame) -> DataFrame:
    """Add age at hire in days, 365-day years and 365.25-day years. Implausible ages are left unchanged."""
    return employees.withColumns(
        {
            "age_at_hire_days": days_between("hire_date", "birth_date"),
            "age_at_hire_years": years_between("hire_date", "birth_date", 365),
            "age_at_hire_years_365_25": years_between(
                "hire_date", "birth_date", 365.25
            ),
        }
    )


def get_latest_records(tables: Tables, *history_names: str) -> dict[str, DataFrame]:
    """Return the latest record per employee for each named history table, using that table's selection rule.

    The results are already partitioned by employee, so a sort-merge join needs no extra shuffle. The hint stops
    Spark from choosing a broadcast join, which it would do when the compressed history looks small.
    """
    return {
        name: _LATEST_RECORD_SELECTORS[name](tables[name]).hint("merge")
        for name in history_names
    }


def join_latest_records(tables: Tables, *history_names: str) -> DataFrame:
    """Join every employee to their latest record in each named history table, using the snapshot's column names.

    Reports use this instead of the full snapshot so that they scan only the history tables they need.
    """
    return _join_records(
        tables["employees"], get_latest_records(tables, *history_names)
    )


def assemble_snapshot(
    employees_with_age: DataFrame,
    latest: Mapping[str, DataFrame],
    dept_manager: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Join employees and their ages to their ``latest`` records, manager role and department name.

    Each history is shuffled once, by employee number, and the joins reuse that partitioning. An employee who is the
    latest manager of multiple departments is assigned the one with the lowest code.
    """
    order_by = [asc("dept_no"), desc_nulls_last("from_date")]
    manager_roles = deduplicate_by_key(
        get_latest_manager_rows(dept_manager), EMPLOYEE_KEY, order_by
    )
    joined = _join_records(
        employees_with_age,
        {
            **latest,
            "dept_manager": broadcast_if_small(manager_roles, at_most=dept_manager),
        },
    )
    joined = enrich(joined, [(broadcast_if_small(departments), "dept_no")])
    available_columns = set(joined.columns)
    return joined.select(
        *(name for name in _SNAPSHOT_COLUMNS if name in available_columns)
    )


def build_snapshot(tables: Tables, titles: bool = False) -> DataFrame:
    """Build the snapshot directly from the source tables as a single lazy query plan."""
    history_names = (
        ("titles", "dept_emp", "salaries") if titles else ("dept_emp", "salaries")
    )
    employees_with_age = with_age_at_hire(tables["employees"])
    return assemble_snapshot(
        employees_with_age,
        get_latest_records(tables, *history_names),
        tables["dept_manager"],
        tables["departments"],
    )


def store_snapshot(
    table: Table, snapshot: DataFrame, dept_manager: DataFrame, strict: bool = True
) -> DataFrame:
    """Write a snapshot, validate its key, and report managers with multiple latest terms, since it shows only one."""
    with table.writing(replace=True) as writer:
        writer.report(
            find_key_violations(get_latest_manager_rows(dept_manager), EMPLOYEE_KEY),
            MULTIPLE_MANAGER_ROLES,
        )
        written = writer.put(snapshot)
        writer.check_key(written, EMPLOYEE_KEY, strict)
    return written


def age_at_hire(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Write every employee with their age at hire in days, 365-day years and 365.25-day years."""
    employees_with_age = with_age_at_hire(Extracts(spark, source_dir)["employees"])
    return Store(spark, output_dir)["age_at_hire"].replace(
        employees_with_age, EMPLOYEE_KEY, strict
    )


def employee_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the snapshot of all employees with age at hire, latest department, latest salary and manager role."""
    tables = Extracts(spark, source_dir)
    return store_snapshot(
        Store(spark, output_dir)["employee_snapshot"],
        build_snapshot(tables),
        tables["dept_manager"],
    )


def employee_snapshot_with_titles(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the employee snapshot, including each employee's latest job title."""
    tables = Extracts(spark, source_dir)
    table = Store(spark, output_dir)["employee_snapshot_with_titles"]
    return store_snapshot(
        table, build_snapshot(tables, titles=True), tables["dept_manager"]
    )


def _join_records(employees: DataFrame, records: Mapping[str, DataFrame]) -> DataFrame:
    lookups = [
        (df.toDF("emp_no", *_SNAPSHOT_COLUMNS_BY_HISTORY[name]), "emp_no")
        for name, df in records.items()
    ]
    return enrich(employees, lookups)
