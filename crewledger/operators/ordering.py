"""Global ordering and ranking without moving the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from crewledger.operators.statistics import compute_value_ranks
from crewledger.session import SHUFFLE_PARTITIONS_KEY
from crewledger.sources.scratch import checkpoint_partitions

# Spark pads output file numbers to five digits, so file name order matches partition order only up to this count.
MAX_ORDERED_PARTITIONS = 100_000


def sort_with_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls first, and prepend ``row_position`` from 1 to n. Partitions are also in sort order.

    Ties are broken by input position, so even a value or duplicate row that makes up a third of the table is
    spread across many partitions. Each partition's positions are offset by the row count of all preceding ones.
    """
    sort_keys = [*order_by, "_origin"]
    sorted_df = df.withColumn("_origin", monotonically_increasing_id())
    if int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)) > MAX_ORDERED_PARTITIONS:
        sorted_df = sorted_df.repartitionByRange(
            MAX_ORDERED_PARTITIONS, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_df = sorted_df.orderBy(*sort_keys)
    # Range boundaries are sampled, so counting and numbering must read the same checkpointed result.
    indexed_df = checkpoint_partitions(sorted_df.drop("_origin")).withColumns(
        {"_partition": spark_partition_id(), "_id": monotonically_increasing_id()}
    )
    offsets_df = (
        indexed_df.groupBy("_partition")
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select(
            "_partition",
            (F.sum("_rows").over(Window.orderBy("_partition")) - col("_last_id")).alias(
                "_shift"
            ),
        )
    )
    # There is one offset per partition, so the broadcast is bounded by MAX_ORDERED_PARTITIONS.
    return indexed_df.join(broadcast(offsets_df), "_partition").select(
        expr("_id + _shift AS row_position"), *df.columns
    )


def get_ordered_slice(
    df: DataFrame, column: str, offset: int | str, limit: int
) -> DataFrame:
    """Return up to ``limit`` values of a numeric column after skipping ``offset`` in ascending order, nulls first.

    Each row has ``row_position`` and the value. ``offset`` may be a SQL expression that references ``row_count``.
    Uses value counts instead of sorting the table, so a large offset costs no more than a small one.
    """
    first_sql = f"greatest(rows_before, {offset}) + 1"
    last_sql = f"least(rows_before + frequency, ({offset}) + {int(limit)}L)"
    return compute_value_ranks(df, column, wanted=f"{first_sql} <= {last_sql}").select(
        expr(f"explode(sequence({first_sql}, {last_sql})) AS row_position"),
        col("value").alias(column),
    )


def get_top_ranks(
    df: DataFrame, column: str, group_by: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's distinct non-null values with a ``rank`` of at most ``limit``.

    A value's rank is 1 plus the number of rows with a greater value. Joining the result back to the input gives
    the top rows including all ties, without ranking the tied rows in a single task.
    """
    desc_window = Window.partitionBy(*group_by).orderBy(desc(column))
    return (
        df.filter(isnotnull(column))
        .groupBy(*group_by, column)
        .agg(count("*").alias("_rows"))
        .withColumn("_place", row_number().over(desc_window))
        .filter(f"_place <= {int(limit)}")
        .select(
            *group_by,
            column,
            (F.sum("_rows").over(desc_window) - col("_rows") + 1).alias("rank"),
        )
        .filter(f"rank <= {int(limit)}")
    )
