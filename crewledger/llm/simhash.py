"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into shards of bounded size. The bits common to each shard
form a top-level index, which is broadcast and used to route a fingerprint only to shards that could contain a match.
Each shard indexes its own fingerprints in the same way, and emits edges as a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    spark_partition_id,
    to_json,
)
from xxhash import xxh64_intdigest

from crewledger.llm.corpus import document_key, select_id_and_text, to_keyed_rows
from crewledger.llm.gray_index import GrayIndex
from crewledger.llm.tasks import map_batches, per_text
from crewledger.llm.text_arrays import mark_run_starts, flatten
from crewledger.operators.components import (
    find_connected_components,
    compute_spanning_edges,
)
from crewledger.operators.joins import lookup_join
from crewledger.operators.latest import deduplicate_by_key
from crewledger.sources.scratch import stage, stage_and_count

SEED = 42
SHARD_SIZE = 500_000


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash by strict majority vote over the XXH64 hashes of the ASCII-lowercased text's shingles.

    A text with fewer than ``shingle_words`` words is a single shingle. A text with no words has the fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint``, and the ``component_id`` of its near-duplicate group.

    Groups are the connected components of whole-text fingerprints linked at a Hamming distance of at most
    ``max_distance``. ``component_id`` is the group's smallest id, ignoring nulls. Null and empty texts have the
    fingerprint 0 and are matched like any other. Every input row produces an output row, including duplicate rows and
    those with null or duplicate ids; sharing an id does not link rows. Empty input gives an empty result. Only
    ``doc_id`` and ``text`` are read.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties are broken by text and then by the remaining columns.
    """
    key_counts = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("key", expr("key = leader AS leads"))
        .count()
    )
    # Most rows are unaffected, so join only against dropped or duplicated keys, broadcasting them if there are few.
    affected_keys, affected_count = stage_and_count(
        key_counts.filter("NOT leads OR count > 1")
    )
    keyed_rows = to_keyed_rows(docs)
    unaffected_rows = lookup_join(
        keyed_rows, affected_keys, ["key"], "left_anti", affected_count
    )
    tied_rows = lookup_join(
        keyed_rows, affected_keys.filter("leads"), ["key"], "left_semi"
    )
    return unaffected_rows.union(
        deduplicate_by_key(tied_rows, ["key"], [to_json("row")])
    ).select("row.*")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``high``/``low`` edges that transitively connect distinct ``fingerprint`` values within ``max_distance``."""
    spark_context = fingerprints.sparkSession.sparkContext
    ranked = fingerprints.select("fingerprint", col("fingerprint").alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    shard_count = max(
        -(-fingerprints.count() // shard_size), spark_context.defaultParallelism
    )
    range_partitioned = ranked.repartitionByRange(shard_count, "rank")
    sharded = stage(
        range_partitioned.select(spark_partition_id().alias("shard"), "fingerprint")
    )

    # The top-level index has one entry per shard.
    shard_bits = (
        sharded.groupBy("shard")
        .agg(bit_and("fingerprint"), bit_or("fingerprint"))
        .toArrow()
    )
    shards, and_bits, or_bits = (column.to_numpy() for column in shard_bits.columns)
    broadcast_index = spark_context.broadcast(
        (
            shards,
            GrayIndex(and_bits.view(np.uint64), (and_bits | ~or_bits).view(np.uint64)),
        )
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        shards, index = broadcast_index.value
        for batch in batches:
            source_shards, values = (column.to_numpy() for column in batch.columns)
            yield _group_by_shard(source_shards, values, False)
            for query, entry in index.search(values.view(np.uint64), max_distance):
                # Probe in one direction only, since a cross-shard pair needs to be found just once.
                should_probe = shards[entry] <= source_shards[query]
                yield _group_by_shard(
                    shards[entry[should_probe]], values[query[should_probe]], True
                )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (_, is_probe), group in groupby(
            rows, key=lambda row: (row[0].as_py(), row[1].as_py())
        ):
            arrays = (row[2].values.to_numpy() for row in group)
            if not is_probe:
                indexed_values = np.concatenate(list(arrays))
                index = GrayIndex(indexed_values.view(np.uint64))
                continue
            for probe_values in _rebatch_arrays(arrays, shard_size):
                for query, entry in index.search(
                    probe_values.view(np.uint64), max_distance
                ):
                    yield compute_spanning_edges(
                        probe_values[query], indexed_values[entry]
                    )

    routed = map_batches(
        sharded,
        route_to_shards,
        "shard int, visiting boolean, fingerprints array<bigint>",
    )
    shuffled = routed.repartitionById(shard_count, "shard").sortWithinPartitions(
        "shard", "visiting"
    )
    return map_batches(shuffled, find_edges, "high bigint, low bigint")


def _group_by_shard(shards: np.ndarray, values: np.ndarray, is_probe: bool) -> Iterable:
    """Group values by destination shard, returning columns with one row per shard."""
    order = np.argsort(shards, kind="stable")
    group_starts = np.flatnonzero(mark_run_starts(shards[order]))
    grouped_values = pa.ListArray.from_arrays(
        np.append(group_starts, len(order)), values[order]
    )
    return (
        shards[order[group_starts]],
        np.full(len(group_starts), is_probe),
        grouped_values,
    )


def _rebatch_arrays(
    arrays: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    buffer, buffered_count = [], 0
    for array in arrays:
        buffer.append(array)
        if (buffered_count := buffered_count + len(array)) >= batch_size:
            yield np.concatenate(buffer)
            buffer, buffered_count = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the smallest key in its group as ``leader``."""

    def compute_fingerprints(texts: pa.Array) -> Iterable:
        data, offsets = flatten(texts)
        values = [
            compute_simhash(data[start:end], shingle_words)
            for start, end in zip(offsets, offsets[1:])
        ]
        return [np.array(values, np.uint64).view(np.int64)]

    fingerprint_col = per_text(
        docs.sparkSession, compute_fingerprints, "fingerprint bigint"
    )["fingerprint"]
    fingerprinted = stage(
        select_id_and_text(docs).select(
            document_key(), fingerprint_col.alias("fingerprint")
        )
    )
    distinct = stage(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("key").alias("key"), count("*").alias("copies")
        )
    )
    roots = find_connected_components(
        link_similar_fingerprints(distinct, max_distance)
    ).toDF("fingerprint", "root")

    # Only fingerprints in groups with more than one row need a lookup.
    duplicates = distinct.join(roots, "fingerprint", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    duplicates, duplicate_count = stage_and_count(
        duplicates.withColumn("root", coalesce("root", "fingerprint"))
    )
    leaders = duplicates.groupBy("root").agg(F.min("key").alias("leader"))
    leader_lookup = lookup_join(
        duplicates.select("fingerprint", "root"),
        leaders,
        ["root"],
        at_most=duplicate_count,
    ).drop("root")
    members = lookup_join(
        fingerprinted, leader_lookup, ["fingerprint"], "left", at_most=duplicate_count
    )
    return members.withColumn("leader", coalesce("leader", "key"))
