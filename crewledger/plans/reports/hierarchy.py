"""Reporting chains in the management hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, explode, expr

from crewledger.operators.chains import build_ancestor_paths
from crewledger.operators.joins import broadcast_if_small, lookup_join
from crewledger.plans.records.snapshot import join_latest_records
from crewledger.plans.reports.managers import get_department_heads
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage, stage_and_count


def reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traverse each employee's reporting chain to its root, and count each manager's direct and indirect reports.

    An employee reports to the manager of their latest department. A chain ends at an employee with no manager, or
    before it would form a cycle. Only managers can be ancestors, so the traversal runs on managers alone; all
    other employees reuse their direct manager's path.
    """
    tables = Extracts(spark, source_dir)
    heads, head_count = stage_and_count(
        get_department_heads(
            tables["dept_manager"], tables["employees"].select("emp_no")
        )
    )
    head_ids = broadcast_if_small(
        heads.selectExpr("emp_no", "emp_no AS own_entry").distinct(), head_count
    )
    employee_depts = join_latest_records(tables, "dept_emp").select("emp_no", "dept_no")
    employees = stage(
        lookup_join(
            employee_depts,
            heads.toDF("dept_no", "head"),
            ["dept_no"],
            "left",
            head_count,
        )
        .join(head_ids, "emp_no", "left")
        .selectExpr(
            "emp_no",
            "nullif(head, emp_no) AS boss_emp_no",
            "coalesce(own_entry, head) AS entry",
        )
    )

    ancestor_paths = build_ancestor_paths(
        employees.filter("emp_no = entry"), "entry", "boss_emp_no"
    )
    descendant_counts = (
        ancestor_paths.join(employees.groupBy("entry").count(), "entry")
        .select(explode("path").alias("entry"), "count")
        .groupBy("entry")
        .agg(expr("sum(count) - 1 AS others_passing"))
    )
    chain_stats = ancestor_paths.join(descendant_counts, "entry").selectExpr(
        "entry", "element_at(path, -1) AS top", "size(path) AS links", "others_passing"
    )
    return (
        # Employees outside any chain use their own number as the join key, to avoid skew on null keys.
        lookup_join(
            employees.withColumn("entry", coalesce("entry", "emp_no")),
            chain_stats,
            ["entry"],
            "left",
            head_count,
        ).selectExpr(
            "emp_no",
            "boss_emp_no",
            "if(boss_emp_no IS NULL, NULL, top) AS top_emp_no",
            "coalesce(links - int(emp_no = entry), 0) AS chain_length",
            "coalesce(if(emp_no = entry, others_passing, 0), 0) AS people_below",
        )
    )
