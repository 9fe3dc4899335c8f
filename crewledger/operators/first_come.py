"""First-write-wins deduplication across multiple unique keys.

A row is accepted unless an earlier *accepted* row has the same value for one of its keys. With one key this is a simple
group-by. With several, a row rejected on one key blocks no rows on the others, so decisions form dependency chains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from crewledger.operators.components import find_connected_components
from crewledger.operators.joins import lookup_join
from crewledger.operators.reshape import union_by_name
from crewledger.session import slice_rows
from crewledger.sources.scratch import IterationScratch, stage_and_count

UniqueKeys = Sequence[Sequence[str]]

# Number of salt buckets used to find a component's earliest rows, so no single task has to sort a huge component.
_SEARCH_PARTITIONS = 64


def find_rejected_rows(
    df: DataFrame, keys: UniqueKeys, order: Sequence[str]
) -> DataFrame:
    """Return the ``order`` columns of each rejected row and ``taken_key``, the index of its first conflicting key.

    Key values must not be null, and rows that share a key must differ in ``order``, where nulls sort first.
    ``df`` is read twice, so it should be stored or staged.
    """
    key_columns = list(dict.fromkeys(name for key in keys for name in key))
    conflicts_df, num_conflicts = _find_conflicting_rows(
        df.select(struct(*order).alias("_turn"), *key_columns), keys
    )
    accepted_df = _resolve_conflicts(conflicts_df, num_conflicts, keys)
    joined_df = conflicts_df
    for index, key in enumerate(keys):
        key_owners = accepted_df.select(*key, col("_turn").alias(f"_holder_{index}"))
        joined_df = lookup_join(
            joined_df, key_owners, key, "left", num_conflicts, skewed_like=conflicts_df
        )
    taken_key = coalesce(
        *(
            expr(f"if(_holder_{index} < _turn, {index}, NULL)")
            for index in range(len(keys))
        )
    )
    return joined_df.select("_turn.*", taken_key.alias("taken_key")).filter(
        "taken_key IS NOT NULL"
    )


def _hash_keys(keys: UniqueKeys) -> Column:
    return array(*(xxhash64(lit(index), *key) for index, key in enumerate(keys)))


def _find_conflicting_rows(df: DataFrame, keys: UniqueKeys) -> tuple[DataFrame, int]:
    """Return the rows that share a key with another row (usually few) and their count.

    Hash collisions are harmless: they only add false positives, which are accepted later.
    """
    hashed_df = df.withColumn("_key_hash", explode(_hash_keys(keys)))
    duplicate_hashes, count = stage_and_count(
        hashed_df.groupBy("_key_hash").count().filter("count > 1").select("_key_hash")
    )
    return stage_and_count(
        lookup_join(hashed_df, duplicate_hashes, ["_key_hash"], "left_semi", count)
        .drop("_key_hash")
        .distinct()
    )


def _resolve_conflicts(undecided: DataFrame, count: int, keys: UniqueKeys) -> DataFrame:
    """Return the accepted rows by repeatedly accepting rows that cannot be blocked and dropping those they block.

    The first iteration resolves hot keys and simple duplicates. The remaining rows form connected components that
    share no keys; these are resolved in parallel, each in row order. Only components larger than a slice need further
    iterations.
    """
    accepted_dfs = []
    scratch = IterationScratch(undecided.sparkSession)
    while count:
        accepted_df = (
            _admit_in_order(undecided, count, keys)
            if accepted_dfs
            else _find_first_on_all_keys(undecided, keys)
        )
        accepted_df, num_accepted = stage_and_count(accepted_df)
        accepted_dfs.append(accepted_df)
        with scratch.next():
            remaining_df = undecided
            for key in keys:
                remaining_df = lookup_join(
                    remaining_df,
                    accepted_df.select(*key),
                    key,
                    "left_anti",
                    num_accepted,
                    undecided,
                )
            undecided, count = stage_and_count(remaining_df)
    return union_by_name([undecided, *accepted_dfs])


def _find_first_on_all_keys(undecided: DataFrame, keys: UniqueKeys) -> DataFrame:
    row_struct = struct(
        "_turn", *(name for name in undecided.columns if name != "_turn")
    )
    first_per_key = union_by_name(
        undecided.groupBy(*key).agg(F.min(row_struct).alias("_row")).select("_row")
        for key in keys
    )
    return (
        first_per_key.groupBy("_row")
        .count()
        .filter(f"count = {len(keys)}")
        .select("_row.*")
    )


def _admit_in_order(undecided: DataFrame, count: int, keys: UniqueKeys) -> DataFrame:
    """Return the accepted rows in the earliest slice of each connected component. Later rows cannot affect them."""

    def filter_accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component, seen_keys = None, set()
        for batch in batches:
            columns = batch.drop_columns("_turn").to_pydict()
            keys_per_row = zip(
                *(
                    zip(repeat(index), *(columns[name] for name in key))
                    for index, key in enumerate(keys)
                )
            )
            accept_mask = []
            for component, row_keys in zip(columns["_group"], keys_per_row):
                if component != current_component:
                    current_component, seen_keys = component, set()
                accept_mask.append(seen_keys.isdisjoint(row_keys))
                if accept_mask[-1]:
                    seen_keys.update(row_keys)
            yield batch.drop_columns("_group").filter(pa.array(accept_mask, pa.bool_()))

    key_hashes = _hash_keys(keys)
    components = find_connected_components(
        undecided.select(key_hashes[0], explode(key_hashes))
    ).toDF("_key_hash", "_group")
    df = undecided.withColumn("_key_hash", key_hashes[0])
    df = lookup_join(df, components, ["_key_hash"], "left", at_most=len(keys) * count)
    for partition_by in (f"_group, pmod(hash(_turn), {_SEARCH_PARTITIONS})", "_group"):
        row_number = expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY _turn)"
        )
        df = df.withColumn("_place", row_number).filter(
            col("_place") <= slice_rows(undecided.sparkSession)
        )
    sorted_df = df.select(*undecided.columns, "_group").sortWithinPartitions(
        "_group", "_turn"
    )
    return sorted_df.mapInArrow(filter_accepted, undecided.schema)
