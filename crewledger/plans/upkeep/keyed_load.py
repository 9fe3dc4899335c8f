"""Load the raw extracts into typed tables with enforced primary keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, isnull, when

from crewledger.functions.columns import any_condition
from crewledger.operators.constraints import ColumnSpec, TableSpec
from crewledger.operators.reshape import (
    prepend_label_column,
    union_by_name,
    union_with_labels,
)
from crewledger.operators.split_windows import mark_first_per_key
from crewledger.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    run_concurrently,
    temporary_settings,
)
from crewledger.sources.extracts import INTENDED_KEYS, SCHEMAS, Extracts
from crewledger.sources.scratch import PARTITIONED_WRITE_SETTINGS, temporary_scratch
from crewledger.sources.store import Store, Table
from crewledger.sources.typed_tables import write_typed_table

# Auxiliary table part that holds the complete rejected rows with their ``reason``.
QUARANTINE = "quarantine"

# Among rows with the same key, the one that sorts highest on these columns is loaded.
_DEDUP_ORDER_COLUMNS = ("to_date", "from_date", "salary")


def build_table_spec(table_name: str) -> TableSpec:
    """Build a spec from an extract's schema, with its intended key as primary key. Only key columns are required."""
    primary_key = INTENDED_KEYS[table_name]
    fields = map(str.split, SCHEMAS[table_name].split(","))
    return TableSpec(
        tuple(
            ColumnSpec(column, data_type, required=column in primary_key)
            for column, data_type in fields
        ),
        primary_key,
    )


def load_with_quarantine(table: Table, df: DataFrame, spec: TableSpec) -> None:
    """Overwrite the table with one row per primary key, and its quarantine with all other rows, in one commit."""
    # The remaining columns break ties, so deduplication does not depend on input order.
    sort_columns = dict.fromkeys(
        name for name in (*_DEDUP_ORDER_COLUMNS, *spec.names) if name in spec.names
    )
    sort_order = [desc_nulls_last(name) for name in sort_columns]
    has_null_key = any_condition(map(isnull, spec.primary_key))
    reason = when(has_null_key, "null_key").otherwise("repeated_key")
    with temporary_scratch(table.spark):
        ranked = mark_first_per_key(
            df, spec.primary_key, sort_order, "_loads", valid_key=~has_null_key
        )
        rejected = ranked.filter("NOT _loads").select(
            reason.alias("reason"), *df.columns
        )
        write_typed_table(
            table, ranked.filter("_loads"), spec, parts={QUARANTINE: rejected}
        )


def keyed_source_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the six personnel extracts into tables with enforced primary keys, and quarantine the rejected rows.

    Deduplication keeps the row with the latest end date, then the latest start date, then the highest salary, with
    nulls last. Values are never modified, and rows are rejected only for key violations. Returns every input row as
    read back, with its ``outcome``: ``loaded``, ``null_key`` or ``repeated_key``. Tables and quarantines from earlier
    runs are overwritten.
    """
    extracts = Extracts(spark, source_dir)
    store = Store(spark, output_dir)
    with temporary_settings(
        spark, PARTITIONED_WRITE_SETTINGS | SHUFFLE_CLEANUP_SETTINGS
    ):
        run_concurrently(
            spark,
            lambda name: load_with_quarantine(
                store[name], extracts[name], build_table_spec(name)
            ),
            INTENDED_KEYS,
        )
    return union_with_labels(
        {name: _read_load_outcomes(store[name]) for name in INTENDED_KEYS}, "table_name"
    ).select(
        "table_name",
        "outcome",
        "emp_no",
        "dept_no",
        "title",
        "salary",
        "from_date",
        "to_date",
    )


def _read_load_outcomes(table: Table) -> DataFrame:
    quarantined = table.read(QUARANTINE).withColumnRenamed("reason", "outcome")
    return union_by_name(
        [prepend_label_column(table.read(), "outcome", "loaded"), quarantined]
    )
