"""Join operators that handle skewed keys."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructField

from crewledger.functions.columns import any_condition, quoted
from crewledger.operators.latest import deduplicate_by_key
from crewledger.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_max_broadcast_rows,
    slice_rows,
)
from crewledger.sources.scratch import stage_and_count

# The list of skewed keys is broadcast, so its length is capped. A key that misses the cutoff holds less than
# 1/10,000 of the rows and is joined without salting.
_MAX_SKEWED_KEYS = 10_000
# Number of rows sampled per salt bucket when estimating the size of a key.
_SAMPLES_PER_SALT_BUCKET = 50

# An upper bound on a table's size: a row count, or a DataFrame that is cheaper to count and has at least as many rows.
SizeBound = int | DataFrame | None


def fits_broadcast(lookup_df: DataFrame, at_most: SizeBound = None) -> bool:
    """Return whether ``lookup_df`` is within the broadcast limit. Counts its rows unless ``at_most`` is given."""
    bound = lookup_df if at_most is None else at_most
    return (
        bound if isinstance(bound, int) else bound.count()
    ) <= get_max_broadcast_rows(lookup_df.sparkSession)


def broadcast_if_small(lookup_df: DataFrame, at_most: SizeBound = None) -> DataFrame:
    """Add a broadcast hint to ``lookup_df`` if it is within the limit; otherwise return it unchanged."""
    return broadcast(lookup_df) if fits_broadcast(lookup_df, at_most) else lookup_df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    at_most: SizeBound = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a lookup with few rows per key: a broadcast join if it fits, else a salted join."""
    if fits_broadcast(lookup_df, at_most):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, skewed_like)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join with salting to spread each skewed key of ``df`` across tasks. The result matches a plain join.

    A skewed key's rows are assigned to salt buckets, and its ``lookup_df`` rows are replicated once per bucket.
    Detecting skew takes a pass over ``df``. If ``df`` is expensive to compute, pass its source as ``skewed_like``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot be {how!r}: unmatched lookup rows would come once per slice"
        )
    on = list(on)
    skewed_keys = _find_skewed_keys(df if skewed_like is None else skewed_like, on)
    if skewed_keys is None:
        return df.join(lookup_df, on, how)
    num_buckets = expr("coalesce(_slices, 1)")
    # A join key containing a null never matches, so its rows can go to any salt bucket.
    left_buckets = when(
        any_condition(map(isnull, on)), _get_max_salt_buckets(df)
    ).otherwise(num_buckets)
    salted_df = df.join(skewed_keys, on, "left").withColumn(
        "_salt", _compute_salt(df, left_buckets)
    )
    replicated_df = lookup_df.join(skewed_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(1), num_buckets))
    )
    return (
        salted_df.drop("_slices")
        .join(replicated_df.drop("_slices"), [*on, "_salt"], how)
        .drop("_salt")
    )


def salt_skewed_keys(df: DataFrame, keys: Sequence[str], salt_column: str) -> DataFrame:
    """Add ``salt_column``, holding a salt bucket number for rows with a skewed key and null for all other rows.

    Keys containing nulls are checked for skew like any other key.
    """
    skewed_keys = _find_skewed_keys(df, list(keys))
    if skewed_keys is None:
        return df.withColumn(salt_column, lit(None).cast("int"))
    skewed_keys = skewed_keys.withColumnsRenamed(
        {column: f"_heavy_{column}" for column in keys}
    )
    join_condition = [
        col(column).eqNullSafe(col(f"_heavy_{column}")) for column in keys
    ]
    return df.join(skewed_keys, join_condition, "left").select(
        *df.columns, _compute_salt(df, col("_slices")).alias(salt_column)
    )


def split_skewed_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with non-skewed keys and rows with skewed keys. Null is treated as a key."""
    skewed_keys = _find_skewed_keys(df, [key])
    if skewed_keys is None:
        return df, df.limit(0)
    skewed_keys = skewed_keys.select(col(key).alias("_heavy"))
    join_condition = col(key).eqNullSafe(col("_heavy"))
    return df.join(skewed_keys, join_condition, "left_anti"), df.join(
        skewed_keys, join_condition, "left_semi"
    )


def enrich(df: DataFrame, lookups: Iterable[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join each lookup on its key, in order, so a lookup can join on a column added by an earlier one."""
    for lookup_df, key in lookups:
        df = df.join(lookup_df, key, "left")
    return df


def get_group_leaders(
    bridge_df: DataFrame,
    people_df: DataFrame,
    group_key: str,
    person_key: str,
    order_by: Sequence[Column],
) -> DataFrame:
    """Inner-join ``bridge_df`` to ``people_df`` and return the first row of each group in ``order_by`` order."""
    return deduplicate_by_key(
        bridge_df.join(people_df, person_key), [group_key], order_by
    )


def attach_group_leader(
    members: DataFrame, leaders: DataFrame, group_key: str, prefix: str
) -> DataFrame:
    """Add the group leader's columns, prefixed with ``prefix``, to each member. Drops groups without a leader."""
    prefixed_df = leaders.withColumnsRenamed(
        {name: prefix + name for name in leaders.columns if name != group_key}
    )
    prefixed_df, leader_count = stage_and_count(prefixed_df)
    return lookup_join(members, prefixed_df, [group_key], at_most=leader_count)


def _find_skewed_keys(df: DataFrame, on: list[str]) -> DataFrame | None:
    """Return the keys that need multiple salt buckets, with their bucket counts, or None if there are none.

    The result carries a broadcast hint. Key sizes are estimated from a sample to avoid shuffling every key. The
    estimate only affects how the work is distributed, never which rows are joined.
    """
    spark = df.sparkSession
    sample_rate = min(1.0, _SAMPLES_PER_SALT_BUCKET / slice_rows(spark))
    num_buckets = expr(
        f"int(least(ceil(count(*) / {sample_rate * slice_rows(spark)}D), {_get_max_salt_buckets(df)})) AS _slices"
    )
    buckets_per_key = (
        df.select(*on).sample(sample_rate, seed=0).groupBy(*on).agg(num_buckets)
    )
    skewed_keys, key_count = stage_and_count(buckets_per_key.filter("_slices > 1"))
    return (
        broadcast(skewed_keys.orderBy(desc("_slices"), *on).limit(_MAX_SKEWED_KEYS))
        if key_count
        else None
    )


def _compute_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Hash each row and its partition ID to a salt between 1 and ``num_buckets``.

    The partition ID spreads exact duplicates too. Unlike a random salt, the result is stable across task retries.
    """
    return (
        pmod(
            F.hash(spark_partition_id(), *map(_to_hashable_column, df.schema)),
            num_buckets,
        )
        + 1
    )


def _to_hashable_column(field: StructField) -> Column:
    """Cast the column to string if it contains a map or variant at any depth, since Spark cannot hash those."""
    column = col(quoted(field.name))
    return (
        column.cast("string")
        if re.search(r"\b(map<|variant\b)", field.dataType.simpleString())
        else column
    )


def _get_max_salt_buckets(df: DataFrame) -> int:
    return 4 * int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
