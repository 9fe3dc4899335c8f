"""Data quality checks for duplicate, incomplete and orphaned keys, and for duplicate employees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    sha2,
    to_json,
    unhex,
)

from crewledger.functions.text import normalize_text
from crewledger.operators.constraints import find_key_violations
from crewledger.operators.joins import lookup_join
from crewledger.operators.reshape import union_by_name, union_with_labels
from crewledger.sources.extracts import INTENDED_KEYS, Extracts, Tables
from crewledger.sources.scratch import stage_and_count


def source_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate or incomplete values of the intended primary keys of the six source tables."""
    tables = Extracts(spark, source_dir)
    violations = {
        name: find_key_violations(tables[name], key)
        for name, key in INTENDED_KEYS.items()
    }
    return union_with_labels(violations, "table_name").select(
        "table_name", "emp_no", "dept_no", "title", "from_date", "problem", "row_count"
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find history rows that reference an unknown employee or department, and employees missing from a history."""
    tables = Extracts(spark, source_dir)
    emp_refs = _count_key_references(
        tables,
        "emp_no",
        "employees",
        ["dept_emp", "dept_manager", "salaries", "titles"],
    )
    dept_refs = _count_key_references(
        tables, "dept_no", "departments", ["dept_emp", "dept_manager"]
    )
    violations = [
        emp_refs.filter(
            "if(is_known, row_count = 0 AND table_name <> 'dept_manager', row_count > 0)"
        ).withColumn("problem", expr("if(is_known, 'no_history', 'unknown_employee')")),
        dept_refs.filter("NOT is_known AND row_count > 0").withColumn(
            "problem", lit("unknown_department")
        ),
    ]
    return union_by_name(violations).select(
        "table_name", "problem", "emp_no", "dept_no", "row_count"
    )


def duplicate_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find people who have multiple employee numbers and are therefore double-counted in every report.

    Rows match on birth date, first name and last name, ignoring case and surrounding spaces. Each duplicate maps to
    the lowest employee number in its group, so the output grows linearly with group size rather than quadratically.
    """
    # Names have no length limit, so shuffle and broadcast a fixed-size hash of the match fields instead.
    match_key = array(
        col("birth_date").cast("string"),
        normalize_text("first_name"),
        normalize_text("last_name"),
    )
    hashed_employees = (
        Extracts(spark, source_dir)["employees"]
        .filter(
            "birth_date IS NOT NULL AND trim(first_name) <> '' AND trim(last_name) <> ''"
        )
        .select("emp_no", unhex(sha2(to_json(match_key), 256)).alias("identity"))
    )
    duplicate_groups, group_count = stage_and_count(
        hashed_employees.groupBy("identity")
        .agg(F.min("emp_no").alias("first_emp_no"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return lookup_join(
        hashed_employees, duplicate_groups, ["identity"], at_most=group_count
    ).select("emp_no", "first_emp_no", "group_size")


def _count_key_references(
    tables: Tables, key: str, parent: str, children: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` (possibly 0) per key value and child table, with ``is_known`` true if the parent has the key.

    All tables are counted in a single shuffle instead of two anti joins per table.
    """
    keys = union_with_labels(
        {name: tables[name].select(key) for name in (parent, *children)}, "source"
    )
    count_exprs = ", ".join(
        f"'{name}', count_if(source = '{name}')" for name in children
    )
    return (
        keys.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            expr(f"bool_or(source = '{parent}') AS is_known"),
            expr(f"map({count_exprs}) AS counts"),
        )
        .select(key, "is_known", explode("counts").alias("table_name", "row_count"))
    )
