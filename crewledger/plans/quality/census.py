"""Catalog-based inventory of the source tables and their row counts."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.catalog import count_tables, register_table, temporary_namespace
from crewledger.sources.extracts import SCHEMAS, Extracts
from crewledger.sources.scratch import stage

_TABLES_BY_SUBJECT = {
    "personnel": (
        "employees",
        "departments",
        "dept_emp",
        "dept_manager",
        "salaries",
        "titles",
    ),
    "statements": ("statement_lines",),
}


def table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the catalog tables in the source's namespaces, with their row counts.

    A catalog source is counted in place. For a directory source, the extracts are registered in two temporary
    namespaces that are dropped afterwards.
    """
    tables = Extracts(spark, source_dir)
    if tables.namespace:
        return count_tables(spark, [tables.namespace])
    with ExitStack() as stack:
        namespaces = [
            stack.enter_context(temporary_namespace(spark, subject))
            for subject in _TABLES_BY_SUBJECT
        ]
        for namespace, table_names in zip(namespaces, _TABLES_BY_SUBJECT.values()):
            for name in table_names:
                register_table(spark, namespace, name, tables.path(name), SCHEMAS[name])
        return stage(count_tables(spark, namespaces))
