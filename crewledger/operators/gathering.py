"""Aggregation by key with a partition count that scales with the data, keeping task size bounded.

Grouping a history table by employee and day yields nearly as many groups as rows. By default, Spark holds the groups
of a whole input split in memory before the shuffle, and a fixed fraction of all groups after it. Here the rows are
repartitioned first, with the partition count derived from the row count, so each task aggregates only its own partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from crewledger.operators.joins import split_skewed_keys
from crewledger.session import SHUFFLE_PARTITIONS_KEY, get_rows_per_task


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count for ``df``, no lower than the session's shuffle partitions. Triggers a ``count()``."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        math.ceil(df.count() / get_rows_per_task(spark)),
    )


def reduce_by_key(
    df: DataFrame, key: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``aggregate(df)`` partitioned by ``key``, so windows over the key need no further shuffle.

    ``aggregate`` must include the key in its grouping and accept its own partial results in place of the original
    rows. Skewed keys are pre-aggregated across all tasks, so their raw rows never end up in a single partition.
    """
    non_skewed_df, skewed_df = split_skewed_keys(df, key)
    return aggregate(
        non_skewed_df.unionByName(aggregate(skewed_df)).repartition(
            estimate_num_partitions(df), key
        )
    )
