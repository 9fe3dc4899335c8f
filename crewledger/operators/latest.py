"""Operators that select the latest rows for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_group_max(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum non-null value of each column per key, computed independently for each column."""
    return df.groupBy(*keys).agg(*(F.max(name).alias(name) for name in columns))


def filter_to_group_max(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Keep rows that match their key's maximum in all ``columns``. Ties and duplicates are kept; nulls never match.

    Uses a join instead of a window, so a hot key's rows are partitioned by value and Spark can split any
    remaining skew.
    """
    return df.join(
        get_group_max(df, keys, columns), [*keys, *columns], "left_semi"
    ).select(*df.columns)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Each key's first row in ``order``, which should leave no tie between different rows.

    Spark applies a limit on a row number before the shuffle as well as after it. Each input partition thus
    sends one row per key, and a hot key's rows never meet in one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
