"""Manager reports, including salary comparisons between managers and the staff of the departments they manage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, bool_or, col, desc_nulls_last, expr

from crewledger.functions.formatting import format_with_commas, to_currency, to_percent
from crewledger.functions.numbers import pct_change, pct_difference
from crewledger.functions.text import full_name
from crewledger.operators.joins import (
    attach_group_leader,
    broadcast_if_small,
    get_group_leaders,
)
from crewledger.operators.statistics import compute_grouped_stats
from crewledger.plans.records.latest import get_latest_manager_rows
from crewledger.plans.records.snapshot import (
    build_snapshot,
    get_latest_records,
    join_latest_records,
)
from crewledger.sources.extracts import Extracts, Tables
from crewledger.sources.scratch import stage


def get_department_heads(dept_manager: DataFrame, people: DataFrame) -> DataFrame:
    """Return one manager per department, as ``dept_no`` plus the manager's columns from ``people``.

    Latest managers missing from ``people`` are excluded. Remaining ties are broken by latest start date, then
    lowest employee number. The department a manager works in does not affect the selection.
    """
    order_by = [desc_nulls_last("from_date"), asc("emp_no")]
    heads = get_group_leaders(
        get_latest_manager_rows(dept_manager), people, "dept_no", "emp_no", order_by
    )
    return heads.select("dept_no", *people.columns)


def filter_to_managers(tables: Tables, *table_names: str) -> dict[str, DataFrame]:
    """Filter the named tables to current and former managers, using a semi join right after the scan."""
    manager_ids = broadcast_if_small(tables["dept_manager"].select("emp_no"))
    return {
        name: tables[name].join(manager_ids, "emp_no", "left_semi")
        for name in table_names
    }


def compare_managers(
    people: DataFrame,
    managers: DataFrame,
    dept_manager: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Compare each manager's salary with the mean and median salary of their department's staff.

    ``people`` provides every employee's department and salary; ``managers`` provides manager names and salaries.
    Staff are aggregated to one row per department before the join to managers.
    """
    latest_terms = broadcast_if_small(
        get_latest_manager_rows(dept_manager), at_most=dept_manager
    )
    staff = people.filter("dept_no IS NOT NULL").join(
        latest_terms, "emp_no", "left_anti"
    )
    heads = get_department_heads(
        dept_manager, managers.select("emp_no", "first_name", "last_name", "salary")
    )
    pct_columns = {
        "avg_pct_diff": pct_difference("mean", "salary"),
        "median_pct_diff": pct_difference("median", "salary"),
        "avg_pct_change_by_mgr": pct_change("salary", base="mean"),
        "avg_pct_change_by_dept": pct_change("mean", base="salary"),
        "median_pct_change_by_mgr": pct_change("salary", base="median"),
        "median_pct_change_by_dept": pct_change("median", base="salary"),
    }
    return (
        compute_grouped_stats(staff, "salary", ["dept_no"])
        .join(heads, "dept_no")
        .join(departments, "dept_no", "left")
        .orderBy("dept_no")
        .select(
            col("dept_no").alias("dept_num"),
            "dept_name",
            to_currency("mean").alias("dept_avg"),
            to_currency("median").alias("dept_median"),
            to_currency("salary").alias("dept_mgr_salary"),
            full_name().alias("dept_mgr_name"),
            col("emp_no").alias("dept_mgr_emp_no"),
            *(to_percent(value).alias(name) for name, value in pct_columns.items()),
        )
    )


def manager_vs_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each department manager's salary with the mean and median of the department's other staff.

    Staff excludes the latest manager of any department, but includes former managers and former employees.
    Departments with no manager or no staff are omitted. Percentages are computed from unrounded values.
    """
    tables = Extracts(spark, source_dir)
    people = join_latest_records(tables, "dept_emp", "salaries")
    # Manager salaries reuse the shuffle for all employees' salaries, so the history is scanned only once.
    salaries = get_latest_records(tables, "salaries")["salaries"]
    managers = filter_to_managers(tables, "employees")["employees"].join(
        salaries, "emp_no", "left"
    )
    return compare_managers(
        people, managers, tables["dept_manager"], tables["departments"]
    )


def manager_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the latest managers with their own department, salary and term, sorted by the department they manage."""
    return (
        _build_manager_snapshot(Extracts(spark, source_dir))
        .drop("birth_date", "age_at_hire_years")
        .orderBy("mgr_dept")
    )


def manager_salaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each latest manager's name and formatted salary, with the department they work in."""
    return list_manager_salaries(_build_manager_snapshot(Extracts(spark, source_dir)))


def list_manager_salaries(snapshot: DataFrame) -> DataFrame:
    """Build the ``manager_salaries`` report from any subset of the employee snapshot that includes the managers."""
    return snapshot.filter("mgr_dept IS NOT NULL").select(
        col("dept_no").alias("dept_num"),
        "dept_name",
        format_with_commas("salary").alias("mgr_sal"),
        col("emp_no").alias("mgr_emp_no"),
        full_name().alias("mgr_name"),
    )


def non_manager_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """List employees who are not the latest manager of any department, flagging former managers."""
    tables = Extracts(spark, source_dir)
    manager_terms = tables["dept_manager"]
    manager_status = (
        manager_terms.selectExpr("emp_no", "false AS is_latest")
        .unionByName(
            get_latest_manager_rows(manager_terms).selectExpr(
                "emp_no", "true AS is_latest"
            )
        )
        .groupBy("emp_no")
        .agg(bool_or("is_latest").alias("is_latest"))
    )
    return (
        tables["employees"]
        .join(
            broadcast_if_small(manager_status, at_most=manager_terms), "emp_no", "left"
        )
        .filter("is_latest IS NOT TRUE")
        .selectExpr(
            "emp_no", "first_name", "last_name", "is_latest IS NOT NULL AS was_manager"
        )
    )


def staff_with_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each employee to their department's manager and compute the percentage difference in salary."""
    tables = Extracts(spark, source_dir)
    employees = stage(
        join_latest_records(tables, "dept_emp", "salaries").select(
            "emp_no", "dept_no", "salary"
        )
    )
    heads = get_department_heads(tables["dept_manager"], employees.drop("dept_no"))
    return (
        attach_group_leader(employees, heads, "dept_no", prefix="mgr_")
        .filter("emp_no <> mgr_emp_no")
        .select(
            *employees.columns,
            "mgr_emp_no",
            "mgr_salary",
            pct_difference("salary", "mgr_salary").alias("pct_diff"),
            pct_change("salary", base="mgr_salary").alias("pct_change"),
            expr("salary > mgr_salary AS earns_more"),
        )
    )


def _build_manager_snapshot(tables: Tables) -> DataFrame:
    """Build the snapshot rows for the latest managers, filtering first to avoid shuffling non-manager history."""
    manager_tables = filter_to_managers(tables, "employees", "dept_emp", "salaries")
    manager_tables.update(
        {name: tables[name] for name in ("dept_manager", "departments")}
    )
    return build_snapshot(manager_tables).filter("mgr_dept IS NOT NULL")
