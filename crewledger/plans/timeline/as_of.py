"""Point-in-time workforce reports. An employee is active on a date if any of their department assignments covers it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, isnotnull, when

from crewledger.functions.columns import any_condition
from crewledger.functions.dates import ReportingCalendar, is_active_on
from crewledger.functions.numbers import pct_change
from crewledger.operators.joins import broadcast_if_small, enrich
from crewledger.operators.latest import deduplicate_by_key
from crewledger.operators.periods import explode_by_tick
from crewledger.operators.statistics import compute_grouped_stats
from crewledger.plans.records.prevailing import (
    HISTORY_VALUE_COLUMNS,
    precedence_key,
    value_from_precedence_key,
    resolve_overlapping_periods,
)
from crewledger.plans.reports.managers import filter_to_managers
from crewledger.sources.extracts import FIRST_YEAR, LAST_YEAR, Extracts, Tables


def get_employee_states_as_of(
    tables: Tables,
    dates_by_prefix: Mapping[str, date],
    history_names: Sequence[str] = ("titles", "salaries"),
) -> DataFrame:
    """Return the employees active on any of the given dates, scanning ``dept_emp`` and each named history once.

    Each date adds ``present``, ``dept_no`` and the history value columns, named with that date's prefix. The values
    are null for employees who are not active on that date.
    """
    active_conditions = {
        prefix: is_active_on(day) for prefix, day in dates_by_prefix.items()
    }
    states = tables["employees"]
    state_columns = {
        f"{prefix}present": isnotnull(f"{prefix}dept_no") for prefix in dates_by_prefix
    }
    for history_name in ("dept_emp", *history_names):
        column = HISTORY_VALUE_COLUMNS[history_name]
        precedence_keys = (
            tables[history_name]
            .filter(any_condition(active_conditions.values()))
            .groupBy("emp_no")
            .agg(
                *(
                    F.min(
                        when(active_conditions[prefix], precedence_key(column))
                    ).alias(prefix + column)
                    for prefix in dates_by_prefix
                )
            )
        )
        states = states.join(
            precedence_keys.hint("merge"),
            "emp_no",
            "inner" if history_name == "dept_emp" else "left",
        )
        for prefix in dates_by_prefix:
            state_columns[prefix + column] = when(
                state_columns[f"{prefix}present"],
                value_from_precedence_key(column, prefix + column),
            )
    return states.withColumns(state_columns)


def get_salaries_at_ticks(
    salaries: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Return the highest-precedence salary for each ``emp_no`` and ``tick`` that has an active salary row."""
    salary = value_from_precedence_key("salary", F.min(precedence_key("salary")))
    return (
        explode_by_tick(salaries, calendar)
        .groupBy("emp_no", "tick")
        .agg(salary.alias("salary"))
    )


def snapshot_as_of(
    spark: SparkSession, source_dir: str, day: date = date(2020, 1, 1)
) -> DataFrame:
    """List the employees active on ``day`` with their department, title, salary and manager status as of that date."""
    tables = Extracts(spark, source_dir)
    manager_terms = tables["dept_manager"]
    managers = (
        manager_terms.filter(is_active_on(day))
        .selectExpr("emp_no", "true AS manages")
        .distinct()
    )
    lookups = [
        (broadcast_if_small(managers, at_most=manager_terms), "emp_no"),
        (broadcast_if_small(tables["departments"]), "dept_no"),
    ]
    return enrich(get_employee_states_as_of(tables, {"": day}), lookups).selectExpr(
        "emp_no",
        "dept_no",
        "dept_name",
        "title",
        "salary",
        "manages IS TRUE AS is_manager",
    )


def snapshot_diff(
    spark: SparkSession,
    source_dir: str,
    old_day: date = date(2024, 1, 1),
    new_day: date = date(2024, 7, 1),
) -> DataFrame:
    """List the employees who joined, left, or changed department, title or salary between two dates."""
    is_unchanged = " AND ".join(
        f"old_{column} <=> new_{column}" for column in HISTORY_VALUE_COLUMNS.values()
    )
    return (
        get_employee_states_as_of(
            Extracts(spark, source_dir), {"old_": old_day, "new_": new_day}
        )
        .filter(f"NOT (old_present AND new_present AND {is_unchanged})")
        .selectExpr(
            "emp_no",
            "if(old_present, if(new_present, 'changed', 'left'), 'joined') AS change_kind",
            *(
                f"{prefix}_{column}"
                for column in HISTORY_VALUE_COLUMNS.values()
                for prefix in ("old", "new")
            ),
        )
    )


def manager_vs_department_by_year(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compare manager and staff pay, using the department assignments and salaries as of 1 January of each year."""
    tables = Extracts(spark, source_dir)
    calendar = ReportingCalendar(first_year, last_year, step_months=12)
    employee_key = ["emp_no", "tick"]
    department_key = ["tick", "dept_no"]
    manager_terms = explode_by_tick(tables["dept_manager"], calendar)
    heads = deduplicate_by_key(
        manager_terms, department_key, [desc("from_date"), asc("emp_no")]
    ).join(
        get_salaries_at_ticks(
            filter_to_managers(tables, "salaries")["salaries"], calendar
        ),
        employee_key,
        "left",
    )
    staff = (
        explode_by_tick(
            resolve_overlapping_periods(tables["dept_emp"], "dept_no"), calendar
        )
        .filter("dept_no IS NOT NULL")
        .join(broadcast_if_small(manager_terms), employee_key, "left_anti")
        .join(get_salaries_at_ticks(tables["salaries"], calendar), employee_key, "left")
    )
    return (
        compute_grouped_stats(staff, "salary", department_key)
        .join(heads, department_key)
        .selectExpr(
            f"tick + {calendar.first_year} AS pay_year",
            "dept_no",
            "emp_no AS mgr_emp_no",
            "salary AS mgr_salary",
            "row_count AS staff_count",
            "mean AS staff_mean",
            "median AS staff_median",
        )
        .withColumns(
            {
                f"pct_vs_{stat}": pct_change("mgr_salary", f"staff_{stat}")
                for stat in ("mean", "median")
            }
        )
    )
