"""Payroll periods and cost allocation by department."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from crewledger.functions.dates import DAYS_PER_YEAR, ReportingCalendar
from crewledger.operators.overlaps import overlap_join
from crewledger.operators.periods import (
    NON_EMPTY_PERIOD,
    explode_by_year,
    merge_periods,
)
from crewledger.operators.reshape import union_by_name
from crewledger.plans.records.prevailing import resolve_overlapping_periods
from crewledger.plans.timeline.as_of import get_employee_states_as_of
from crewledger.sources.extracts import FIRST_YEAR, LAST_DAY, LAST_YEAR, Extracts
from crewledger.sources.scratch import stage


def paid_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each employee's adjacent and overlapping salary periods into continuous payroll spells."""
    spells = merge_periods(Extracts(spark, source_dir)["salaries"], ["emp_no"])
    return spells.withColumnsRenamed({"from_date": "spell_from", "to_date": "spell_to"})


def salary_department_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the salary history at department changes by intersecting salary periods with department assignments.

    Exact duplicates are removed; overlaps within either history are kept.
    """
    tables = Extracts(spark, source_dir)
    salaries = tables["salaries"]
    joined = overlap_join(
        salaries.distinct(),
        stage(tables["dept_emp"].distinct()),
        "emp_no",
        skewed_like=salaries,
    )
    return joined.select("emp_no", "dept_no", "salary", "from_date", "to_date")


def yearly_payroll_cost(
    spark: SparkSession,
    source_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute yearly payroll cost, allocating 1/365 of each active salary per day to the employee's department that day.

    Days are counted by date arithmetic, never exploded into rows. Every day is first allocated to a null department,
    and days covered by an assignment are then reallocated to its department, so yearly totals do not depend on the
    assignments.
    """
    tables = Extracts(spark, source_dir)
    yearly_calendar = ReportingCalendar(first_year, last_year, step_months=12)
    salaries = (
        tables["salaries"]
        .filter(f"emp_no IS NOT NULL AND salary IS NOT NULL AND {NON_EMPTY_PERIOD}")
        .distinct()
    )
    salaries = salaries.withColumn("salary_rows", lit(1))
    assignments = stage(resolve_overlapping_periods(tables["dept_emp"], "dept_no"))
    sum_exprs = [F.sum(name).alias(name) for name in ("salary", "salary_rows")]
    dept_salaries = overlap_join(
        salaries,
        assignments,
        "emp_no",
        combine=sum_exprs,
        skewed_like=tables["salaries"],
    )
    dept_totals = _compute_yearly_totals(dept_salaries, yearly_calendar, "dept_no")
    reallocations = dept_totals.selectExpr(
        "pay_year",
        "stack(2, dept_no, paid_days, salary_days, NULL, -paid_days, -salary_days)",
    ).toDF(*dept_totals.columns)
    return (
        union_by_name(
            [reallocations, _compute_yearly_totals(salaries, yearly_calendar)]
        )
        .groupBy("pay_year", "dept_no")
        .agg(
            F.sum("paid_days").alias("paid_days"),
            (F.sum("salary_days") / DAYS_PER_YEAR).alias("cost"),
        )
        .filter("paid_days > 0")
    )


def payroll_bridge(
    spark: SparkSession,
    source_dir: str,
    old_day: date = date(LAST_YEAR, 1, 1),
    new_day: date = LAST_DAY,
) -> DataFrame:
    """Break down the change in each department's annual payroll between two dates.

    The five components (joiners, leavers, transfers in, transfers out and pay changes) are signed and reconcile
    ``opening`` to ``closing`` exactly. Transfers are valued at the old salary, and any pay change is attributed to the
    new department. A null salary counts as 0.
    """
    is_retained = "old_present AND new_present"
    is_transfer = f"{is_retained} AND old_dept_no IS DISTINCT FROM new_dept_no"
    amount_exprs = {
        "opening": "if(is_old, old_salary, 0)",
        "joiners": "if(NOT old_present, new_salary, 0)",
        "leavers": "if(NOT new_present, -old_salary, 0)",
        "transfers_in": f"if(NOT is_old AND {is_transfer}, old_salary, 0)",
        "transfers_out": f"if(is_old AND {is_transfer}, -old_salary, 0)",
        "pay_changes": f"if(NOT is_old AND {is_retained}, new_salary - old_salary, 0)",
        "closing": "if(NOT is_old, new_salary, 0)",
    }
    return (
        get_employee_states_as_of(
            Extracts(spark, source_dir),
            {"old_": old_day, "new_": new_day},
            ["salaries"],
        )
        .withColumns(
            {
                name: expr(f"coalesce({name}, 0L)")
                for name in ("old_salary", "new_salary")
            }
        )
        .withColumn("is_old", expr("explode(array(true, false))"))
        .filter("if(is_old, old_present, new_present)")
        .groupBy(expr("if(is_old, old_dept_no, new_dept_no) AS dept_no"))
        .agg(
            *(expr(f"sum({amount}) AS {name}") for name, amount in amount_exprs.items())
        )
    )


def _compute_yearly_totals(
    salaries: DataFrame, calendar: ReportingCalendar, *group_columns: str
) -> DataFrame:
    """Sum ``paid_days`` and ``salary_days`` (salary times days) per ``pay_year`` and ``group_columns``."""
    return (
        explode_by_year(salaries, calendar.end, calendar.start)
        .groupBy(col("year").alias("pay_year"), *group_columns)
        .agg(
            expr("sum(salary_rows * days) AS paid_days"),
            expr("sum(double(salary) * days) AS salary_days"),
        )
    )
