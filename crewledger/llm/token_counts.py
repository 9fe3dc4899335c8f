"""Exact token counts without a shuffle.

A text's token count is the sum of its pre-tokens' counts. Counts for frequent pre-tokens come from a small broadcast
hash table; the rest are encoded locally using the worker's cache. The table's contents affect only performance,
never the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crewledger.llm.corpus import select_id_and_text, select_text_results
from crewledger.llm.tasks import map_batches, per_text, split_text_batches
from crewledger.llm.text_arrays import hash_strings, sum_ranges
from crewledger.llm.tokenizing import (
    MAX_CACHED_LENGTH,
    TOKENIZE_BATCH_BYTES,
    Vocabulary,
)
from crewledger.sources.scratch import stage_and_count, temporary_scratch

_SUMMARY_SCHEMA = "pre_tokens array<binary>, counts array<bigint>"
_SUMMARIES_PER_MERGE = 64

# Distinct pre-tokens and their frequencies.
PreTokenCounts = tuple[pa.Array, np.ndarray]


class TokenCountTable:
    """Hash table from 64-bit pre-token hash to token count: open addressing, nine bytes per slot, at most half full."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        self._mask = (2 << len(hashes).bit_length()) - 1
        self._hashes, self._lengths = np.zeros(self._mask + 1, np.uint64), np.full(
            self._mask + 1, -1, np.int8
        )
        pending = np.flatnonzero(lengths <= np.iinfo(np.int8).max)
        probe_offset = 0
        while len(pending):
            slots, first_indices = np.unique(
                (hashes[pending] + probe_offset) & self._mask, return_index=True
            )
            is_free = self._lengths[slots] < 0
            inserted = pending[first_indices[is_free]]
            self._hashes[slots[is_free]], self._lengths[slots[is_free]] = (
                hashes[inserted],
                lengths[inserted],
            )
            pending = np.delete(pending, first_indices[is_free])
            probe_offset = probe_offset + 1

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or -1 if the hash is not in the table."""
        lengths = np.full(len(hashes), -1)
        pending = np.arange(len(hashes))
        probe_offset = 0
        while len(pending):
            slots = (hashes[pending] + probe_offset) & self._mask
            is_hit = self._hashes[slots] == hashes[pending]
            lengths[pending[is_hit]] = self._lengths[slots[is_hit]]
            pending = pending[~is_hit & (self._lengths[slots] >= 0)]
            probe_offset = probe_offset + 1
        return lengths


def count_tokens(
    docs: DataFrame, tokenizer_file: str, table: TokenCountTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, without truncating the text.

    Pass ``table`` to reuse a lookup table, e.g. from an earlier corpus; otherwise an extra pass builds one. Null text
    is treated as empty. Null ids, duplicate ids and duplicate rows are preserved, and empty input gives empty output.
    Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_file)
    broadcast_table = spark.sparkContext.broadcast(
        table or build_token_count_table(docs, vocabulary)
    )

    def count_batch(texts: pa.Array) -> Iterable:
        encoder = vocabulary.encoder()
        pre_tokens, offsets = encoder.split(texts)
        encoded = pre_tokens.dictionary_encode()
        lengths = broadcast_table.value.lookup(hash_strings(encoded.dictionary))
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = (
            encoder.lookup(encoded.dictionary.take(misses)).value_lengths().to_numpy()
        )
        return pc.binary_length(texts).fill_null(0), sum_ranges(
            lengths[encoded.indices.to_numpy()], offsets
        )

    return select_text_results(
        docs,
        per_text(
            spark, count_batch, "n_bytes bigint, n_tokens bigint", TOKENIZE_BATCH_BYTES
        ),
    )


def build_token_count_table(
    docs: DataFrame, vocabulary: Vocabulary, entries: int = 130_000
) -> TokenCountTable:
    """Build a lookup table of at most ``entries`` pre-tokens that are frequent across the corpus.

    Each task keeps a top-k summary of that size. The summaries are combined by a tree reduction staged through files.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        split = vocabulary.encoder().split
        batch_counts = (
            pc.value_counts(split(batch["text"])[0])
            for batch in split_text_batches(batches, TOKENIZE_BATCH_BYTES)
        )
        yield _summarize_top_pre_tokens(
            (
                (part.field("values"), part.field("counts").to_numpy())
                for part in batch_counts
            ),
            entries,
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        yield _summarize_top_pre_tokens(
            ((keys.values, counts.values.to_numpy()) for keys, counts in rows), entries
        )

    def compute_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        for keys, _ in merge(batches):
            lengths = vocabulary.encoder().lookup(keys.values).value_lengths()
            yield hash_strings(keys.values).view(np.int64), lengths

    with temporary_scratch(docs.sparkSession):
        summaries, n_summaries = stage_and_count(
            map_batches(
                select_id_and_text(docs).select("text"), summarize, _SUMMARY_SCHEMA
            )
        )
        while n_summaries > _SUMMARIES_PER_MERGE:
            merged = map_batches(
                summaries.coalesce(-(-n_summaries // _SUMMARIES_PER_MERGE)),
                merge,
                _SUMMARY_SCHEMA,
            )
            summaries, n_summaries = stage_and_count(merged)
        result = map_batches(
            summaries.coalesce(1), compute_lengths, "hash bigint, length int"
        ).toArrow()
    return TokenCountTable(
        result["hash"].to_numpy().view(np.uint64), result["length"].to_numpy()
    )


def _summarize_top_pre_tokens(
    parts: Iterable[PreTokenCounts], entries: int
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return one row of the most frequent short pre-tokens, pruning to the top ``entries`` after each part."""
    keys = pa.array([], pa.large_binary())
    counts = np.zeros(0, np.int64)
    for part_keys, part_counts in parts:
        short_indices = np.flatnonzero(
            pc.binary_length(part_keys).to_numpy() <= MAX_CACHED_LENGTH
        )
        combined = pa.concat_arrays(
            [keys, part_keys.take(short_indices).cast(keys.type)]
        ).dictionary_encode()
        totals = np.bincount(
            combined.indices.to_numpy(),
            np.concatenate([counts, part_counts[short_indices]]),
        ).astype(np.int64)
        top_indices = np.argsort(-totals, kind="stable")[:entries]
        keys = combined.dictionary.take(top_indices)
        counts = totals[top_indices]
    return pa.ListArray.from_arrays([0, len(keys)], keys), pa.ListArray.from_arrays(
        [0, len(keys)], counts
    )
