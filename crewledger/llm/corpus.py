"""Helpers for reading corpus tables and for projecting and keying document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table without enforcing a schema."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, the columns operators read. Dropping the rest avoids column name collisions."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def select_text_results(docs: DataFrame, result_struct: Column) -> DataFrame:
    """Return each row's ``doc_id``, followed by the fields of a struct computed from its text."""
    return (
        select_id_and_text(docs)
        .select("doc_id", result_struct.alias("findings"))
        .select("doc_id", "findings.*")
    )


def document_key() -> Column:
    """Build a composite key that distinguishes documents with duplicate or null ids. Keys sort by id, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    text_hash = xxhash64(col("text").cast("string"))
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("digest"),
    ).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and its full ``row`` as a struct. ``select("row.*")`` restores the table."""
    return docs.select(document_key(), struct("*").alias("row"))
