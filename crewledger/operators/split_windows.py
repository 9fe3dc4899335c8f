"""Skew-safe window functions that keep every row without shuffling all of a hot key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from crewledger.operators.joins import salt_skewed_keys
from crewledger.operators.reshape import union_by_name
from crewledger.sources.scratch import stage, stage_partitioned_by_flag


def mark_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    flag_column: str,
    valid_key: Column | bool = True,
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true for exactly one row per key: the first according to ``order_by``.

    The table is shuffled once. Skewed keys are ranked within salt buckets, and only the first row of each bucket is
    ranked again. ``order_by`` should break all ties between distinct rows. No row is flagged for a key where
    ``valid_key`` is false.

    Flagged rows are staged separately from the rest, so reading both subsets scans the table only once in total.
    """

    def is_first(*partition_columns: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*partition_columns).orderBy(*order_by))
            == 1
        )

    is_candidate = is_first(*keys, "_slice") & valid_key
    # A salt bucket's first row must still be ranked against those of the other buckets, so its flag stays null.
    flag = when(~is_candidate, False).when(isnull("_slice"), True)
    ranked_df = stage_partitioned_by_flag(
        salt_skewed_keys(df, keys, "_slice")
        .withColumn(flag_column, flag)
        .drop("_slice"),
        flag_column,
    )
    is_unresolved = isnull(flag_column)
    resolved_df = ranked_df.filter(is_unresolved).withColumn(
        flag_column, is_first(*keys)
    )
    return ranked_df.filter(~is_unresolved).unionByName(resolved_df)


def add_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column``, a struct of the ``order_by`` columns of the key's next row, or null for its last row.

    Rows are range-partitioned evenly, so a key may span partitions. Each partition gets a copy of the next one's first
    row, so the window never has to cross a partition boundary. ``order_by`` must be unique within each key.
    """
    partitioned_df = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    boundary_df = (
        partitioned_df.groupBy("_range")
        .agg(F.min(struct(*keys, *order_by)).alias("first"))
        .select("first.*", lag("_range").over(Window.orderBy("_range")).alias("_range"))
        .withColumn("_borrowed", lit(True))
    )
    next_row = lead(struct(*order_by)).over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    return (
        union_by_name([partitioned_df, boundary_df])
        .withColumn(output_column, next_row)
        .filter("_borrowed IS NULL")
        .drop("_range", "_borrowed")
    )
