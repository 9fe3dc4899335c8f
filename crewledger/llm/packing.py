"""Pack documents into training sequences using shortest-pack-first histogram packing.

Documents are split into chunks, and packing is planned from the histogram of chunk lengths alone, whose size depends
on the sequence length rather than the corpus size. The plan is a list of patterns with counts. Each chunk is then
assigned to a slot in a pattern by its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from crewledger.llm.corpus import select_id_and_text
from crewledger.llm.tasks import map_batches, split_text_batches
from crewledger.llm.text_arrays import to_binary_array, lengths_to_offsets
from crewledger.llm.tokenizing import TOKENIZE_BATCH_BYTES, Vocabulary
from crewledger.sources.scratch import stage

# Rank each length in this many buckets to avoid skew: full-length chunks or duplicates can make one length a hot key.
_NUM_RANKING_BUCKETS = 1024

# The layout of a sequence, as ordered (chunk length, chunk count) pairs.
PackingPattern = tuple[tuple[int, int], ...]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, split it into chunks and assign each chunk to a sequence.

    Returns one row per chunk with ``doc_id``, ``start`` in the document, ``length``, ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Only documents longer than
    ``max_length`` are split, into full-length chunks and a remainder. A null or empty text produces only the EOS
    token. Every row is treated as a document, even if its id is null or duplicated, and empty input gives empty
    output. Only ``doc_id`` and ``text`` are read, and the result does not depend on the input partitioning.
    """
    spark = docs.sparkSession
    chunks = _tokenize_and_split(
        docs, Vocabulary(spark, tokenizer_file), eos_id, max_length
    )
    key_columns = {"digest": xxhash64(*chunks.columns), "origin": spark_partition_id()}
    keyed_chunks = stage(chunks.withColumns(key_columns), compression="zstd")
    # The histogram and slot table sizes are bounded by a function of max_length, so they are safe to collect and broadcast.
    histogram = dict(keyed_chunks.groupBy("length").count().collect())
    slots = broadcast(
        spark.createDataFrame(_build_slot_table(plan_packs(histogram, max_length)))
    )
    return (
        _rank_pieces(keyed_chunks)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < first_rank + sequences * copies")
        .select(
            *chunks.columns,
            expr("first_sequence + (rank - first_rank) DIV copies AS sequence_id"),
            expr("first_offset + (rank - first_rank) % copies * length AS offset"),
        )
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, max_length: int = 4096
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    The ids are padded to ``max_length`` unless the token count is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    padded_ids = rpad("ids", 4 * max_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def plan_packs(
    histogram: Mapping[int, int], max_length: int
) -> list[tuple[PackingPattern, int]]:
    """Return ``(pattern, sequence count)`` pairs that pack every chunk in the length histogram.

    Lengths are processed in descending order. Each chunk goes into the shortest pack if it fits, or else starts a new
    pack. All packs with the same pattern are extended at once, so each length adds at most two patterns regardless of
    its chunk count.
    """
    packs: list[tuple[int, PackingPattern, int]] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and packs and packs[0][0] + length <= max_length:
            pack_length, pattern, count = heapq.heappop(packs)
            if count > remaining:
                heapq.heappush(packs, (pack_length, pattern, count - remaining))
            heapq.heappush(
                packs,
                (
                    pack_length + length,
                    _extend_pattern(pattern, length),
                    min(count, remaining),
                ),
            )
            remaining -= min(count, remaining)
        # No existing pack has room for the remaining chunks, so fill each new pack before starting the next.
        max_per_pack = max_length // length
        for num_chunks, count in (
            (max_per_pack, remaining // max_per_pack),
            (remaining % max_per_pack, 1),
        ):
            if num_chunks and count:
                heapq.heappush(
                    packs, (num_chunks * length, ((length, num_chunks),), count)
                )
    return sorted(((pattern, count) for _, pattern, count in packs), reverse=True)


def _extend_pattern(pattern: PackingPattern, length: int) -> PackingPattern:
    last_length, num_chunks = pattern[-1]
    return (
        (*pattern[:-1], (length, num_chunks + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _build_slot_table(plan: Iterable[tuple[PackingPattern, int]]) -> pa.Table:
    """Build a lookup table with the range of chunk ranks assigned to each length in each pattern."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, num_chunks in pattern:
            rows.append(
                (
                    length,
                    next_rank[length],
                    num_sequences,
                    num_chunks,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += num_sequences * num_chunks
            offset += length * num_chunks
        first_sequence += num_sequences
    columns = [
        "length",
        "first_rank",
        "sequences",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(columns)).T), names=columns
    )


def _tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, max_length: int
) -> DataFrame:
    def split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        for batch in split_text_batches(batches, TOKENIZE_BATCH_BYTES):
            ids, offsets = vocabulary.encoder().encode(batch["text"], eos_id)
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // max_length)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            starts = (
                np.arange(len(doc_idx)) - lengths_to_offsets(chunk_counts)[doc_idx]
            ) * max_length
            chunk_offsets = np.append(offsets[doc_idx] + starts, len(ids))
            payloads = to_binary_array(np.asarray(ids, "<u4"), 4 * chunk_offsets)
            yield batch["doc_id"].take(doc_idx), starts, np.diff(
                chunk_offsets
            ), payloads, doc_lengths[doc_idx]

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    return map_batches(select_id_and_text(docs), split_into_chunks, schema)


def _rank_pieces(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` among chunks of the same length, based on their ``digest``.

    To avoid skew, no window collects all the chunks of one length or digest. Identical chunks from the same source
    partition (``origin``) form a run. A chunk's rank is the number of chunks in preceding buckets, plus those in
    preceding runs of its own bucket, plus its position within its run.
    """

    def count_preceding(*partition_by: str, order_by: list[str]) -> Column:
        return F.sum("pieces").over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        ) - col("pieces")

    run_keys = ["length", "digest", "origin"]
    runs = chunks.groupBy(*run_keys).agg(F.count("*").alias("pieces"))
    runs = runs.withColumn("group", pmod("digest", lit(_NUM_RANKING_BUCKETS)))
    buckets = runs.groupBy("length", "group").agg(F.sum("pieces").alias("pieces"))
    buckets = buckets.select(
        "length",
        "group",
        count_preceding("length", order_by=["group"]).alias("earlier"),
    )
    first_rank = col("earlier") + count_preceding(
        "length", "group", order_by=["digest", "origin"]
    )
    run_offsets = runs.join(buckets, ["length", "group"]).select(
        *run_keys, first_rank.alias("first")
    )
    rank_in_run = row_number().over(
        Window.partitionBy(*run_keys).orderBy("doc_id", "start")
    )
    return chunks.join(run_offsets, run_keys).withColumn(
        "rank", col("first") + rank_in_run - 1
    )
