"""Catalog helpers for registering Parquet data as tables and reporting their row counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from crewledger.functions.columns import quoted
from crewledger.operators.reshape import union_by_name
from crewledger.sources.folders import Folder
from crewledger.sources.scratch import new_scratch_folder
from crewledger.sources.store import Store


def create_namespace(spark: SparkSession, namespace: str, location: Folder) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_qualified_name(namespace)} LOCATION :path",
        {"path": location.absolute()},
    )


@contextmanager
def temporary_namespace(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new namespace and drop it, along with its tables and views, on exit."""
    namespace = f"{prefix}_{uuid4().hex[:12]}"
    create_namespace(spark, namespace, new_scratch_folder(spark))
    try:
        yield namespace
    finally:
        spark.sql(f"DROP NAMESPACE {quoted(namespace)} CASCADE")


def register_table(
    spark: SparkSession, namespace: str, table_name: str, path: str, schema: str
) -> None:
    """Register Parquet data as an external table without copying it. Dropping the table does not delete the data."""
    spark.sql(
        f"CREATE TABLE {_qualified_name(namespace, table_name)} ({schema}) USING parquet LOCATION :path",
        {"path": Folder(spark, path).absolute()},
    )


def publish_store(
    store: Store, namespace: str, table_names: Sequence[str] | None = None
) -> None:
    """Publish a store's tables (all by default) as SQL views. Call again after each run to refresh the views."""
    spark = store.folder.spark
    create_namespace(spark, namespace, store.folder / "_namespace")
    for name in table_names or store.names():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_qualified_name(namespace, name)} AS {store[name].sql()}"
        )


def scan_table(spark: SparkSession, namespace: str, table_name: str) -> DataFrame:
    """Read a table by its qualified name, so that a temporary view cannot shadow it."""
    return spark.table(_qualified_name(namespace, table_name))


def count_tables(spark: SparkSession, namespaces: Sequence[str]) -> DataFrame:
    """Return the ``namespace_name``, ``table_name`` and exact ``row_count`` of each table in the namespaces."""
    empty_df = spark.sql(
        "SELECT '' AS namespace_name, '' AS table_name, 0L AS row_count WHERE false"
    )
    count_dfs = [
        scan_table(spark, namespace, table.tableName)
        .select(lit(namespace), lit(table.tableName), count("*"))
        .toDF(*empty_df.columns)
        for namespace in namespaces
        for table in spark.sql(f"SHOW TABLES IN {_qualified_name(namespace)}").collect()
        if not table.isTemporary
    ]
    return union_by_name([empty_df, *count_dfs])


def _qualified_name(namespace: str, *name_parts: str) -> str:
    """Build a quoted multipart identifier. The namespace may include a catalog prefix, as in ``lake.hr``."""
    return quoted(*namespace.split("."), *name_parts)
