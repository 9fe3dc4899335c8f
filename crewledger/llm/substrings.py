"""Exact substring deduplication: remove passages that already appear in an earlier document.

A word is removed if it lies in a window of consecutive words that also occurs in a document with a smaller id. The
corpus is partitioned into chunks, each parsed by ``recompression``, and three exchange rounds classify every window:

1. Long symbols. If an earlier document has the same symbol, every window within it is a duplicate.
2. Cores. A window is not a duplicate if no window in another document has the same core (interior symbols).
3. The remaining windows, at the boundaries of repeated passages or within short ones, are hashed and compared in full.

In each round, a chunk sends each distinct hash once, to a bucket determined by the underlying words, and receives a
one-bit response. This limits skew: a passage shared by a third of all documents reaches its bucket only once per chunk.
Hashes are 64-bit and are compared only within a bucket of bounded size, so the false positive probability is about
1e-13 per hash at any corpus size. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Generator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.llm.corpus import select_id_and_text
from crewledger.llm.recompression import (
    Spans,
    find_window_cores,
    find_long_symbols,
    build_levels,
)
from crewledger.llm.tasks import spread
from crewledger.llm.text_arrays import (
    ROW_BYTES,
    Words,
    to_binary_array,
    mark_run_starts,
    combine_hashes,
    mark_covered,
    flatten,
    lengths_to_offsets,
)
from crewledger.shipping import ship_package

DEFAULT_CHUNK_BYTES = 2 << 20

_CHUNKS_PER_BUCKET = 8
_CHUNKS_PER_TASK = 64
_EXCHANGE_ROUNDS = _LONG_SYMBOLS, _CORES, _WINDOWS = range(3)
_REQUEST_SCHEMA = "bucket int, chunk bigint, names binary, doc_ids binary"
_RESPONSE_SCHEMA = "bucket int, chunk bigint, exchange int, flags binary"


def find_repeated_passages(
    docs: DataFrame, window: int = 13, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, word count ``n_words``, removed word count ``n_removed``, and remaining ``text``.

    Words are split on ASCII whitespace and compared without normalisation, and windows are matched against the
    original input. Removing a word also removes its trailing whitespace; everything else is preserved. Null texts stay
    null, and texts shorter than a window are unchanged. Rows that share an id, including duplicate rows, are not
    deduplicated against each other. Rows with a null id are unchanged and never cause removals elsewhere. Empty input
    gives an empty result. Only ``doc_id`` and ``text`` are read.

    A task holds about ``chunk_bytes`` of text at a time, or a single longer text. The number of tasks scales with the
    corpus so that task size stays bounded, regardless of the session's shuffle partition setting.
    """
    return _deduplicate_passages(select_id_and_text(docs), window, chunk_bytes).select(
        "others.doc_id", "n_words", "n_removed", "text"
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = 13, chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeated_passages``, keeping all columns and dropping rows that lose every word."""
    deduplicated = _deduplicate_passages(docs, window, chunk_bytes).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduplicated.select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def _deduplicate_passages(docs: DataFrame, window: int, chunk_bytes: int) -> DataFrame:
    """Return each row's word counts and remaining ``text``, with its other columns in the ``others`` struct."""
    ship_package(docs.sparkSession)
    total_bytes = (
        select_id_and_text(docs)
        .select(F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES))
        .first()[0]
        or 0
    )
    chunk_count = max(
        -(-total_bytes // chunk_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    bucket_count = chunk_count // _CHUNKS_PER_BUCKET + _CHUNKS_PER_BUCKET
    min_partitions = chunk_count // _CHUNKS_PER_TASK

    other_columns = struct("*").dropFields("text").alias("others")
    df = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), other_columns
    )
    schema = StructType.fromDDL("n_words bigint, n_removed bigint, text string").add(
        df.schema["others"]
    )
    arrow_schema = to_arrow_schema(schema)

    def make_request_builder(
        round_id: int,
    ) -> Callable[[pa.Table, pa.Table | None], pa.Table]:
        return lambda rows, responses: _Chunk(rows, window, bucket_count).questions(
            responses, round_id
        )

    def remove_duplicates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return (
            _Chunk(rows, window, bucket_count).remainder(responses).cast(arrow_schema)
        )

    # Every round reuses this shuffle. A chunk's requests can be recomputed from its rows, so they are not persisted.
    chunks = spread(_assign_chunks(df, chunk_count), min_partitions, "chunk").groupBy(
        "chunk"
    )
    requests = chunks.applyInArrow(
        lambda rows: make_request_builder(_LONG_SYMBOLS)(rows, None), _REQUEST_SCHEMA
    )
    responses = _find_cross_chunk_duplicates(requests, _LONG_SYMBOLS, min_partitions)
    for round_id in (_CORES, _WINDOWS):
        requests = chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
            make_request_builder(round_id), _REQUEST_SCHEMA
        )
        responses = responses.union(
            _find_cross_chunk_duplicates(requests, round_id, min_partitions)
        )
    return chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
        remove_duplicates, schema
    )


def _assign_chunks(df: DataFrame, chunk_count: int) -> DataFrame:
    """Assign each row a ``chunk`` by hashing its position, so identical rows are also spread across chunks.

    Rows are sorted first so that a retried task produces the same assignment regardless of input order.
    """
    sorted_df = df.sortWithinPartitions(xxhash64("text", to_json("others")))
    return sorted_df.withColumn(
        "chunk", pmod(xxhash64(monotonically_increasing_id()), lit(chunk_count))
    )


def _find_cross_chunk_duplicates(
    requests: DataFrame, round_id: int, min_partitions: int
) -> DataFrame:
    """Flag each hash that occurs in another chunk. In rounds that send document ids, it must occur under a smaller id."""

    def flag_duplicates(bucket_requests: pa.Table) -> pa.Table:
        data, offsets = flatten(bucket_requests["names"])
        hashes = np.frombuffer(data, "<u4" if round_id == _CORES else "<u8")
        order = np.argsort(hashes)
        group_starts = np.flatnonzero(mark_run_starts(hashes[order]))
        group_sizes = np.diff(group_starts, append=len(hashes))
        flags = np.empty(len(hashes), bool)
        if round_id == _CORES:
            flags[order] = np.repeat(group_sizes > 1, group_sizes)
        else:
            doc_ids = np.frombuffer(flatten(bucket_requests["doc_ids"])[0], "<i8")[
                order
            ]
            flags[order] = doc_ids > np.repeat(
                np.minimum.reduceat(doc_ids, group_starts), group_sizes
            )
        packed_flags = to_binary_array(
            flags.view(np.uint8), offsets // hashes.itemsize
        ).cast(pa.binary())
        round_ids = np.full(len(bucket_requests), round_id, np.int32)
        return pa.table(
            {
                "bucket": bucket_requests["bucket"],
                "chunk": bucket_requests["chunk"],
                "exchange": round_ids,
                "flags": packed_flags,
            }
        )

    responses = (
        spread(requests, min_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(flag_duplicates, _RESPONSE_SCHEMA)
    )
    return spread(responses, min_partitions, "chunk")


class _SpanHashes:
    """The distinct hashes of a chunk's spans. Requests are ordered by bucket and then by hash."""

    def __init__(self, names: np.ndarray, buckets: np.ndarray, doc_ids: np.ndarray):
        order = np.argsort(names)
        is_group_start = mark_run_starts(names[order])
        group_starts = np.flatnonzero(is_group_start)
        ids_by_hash = doc_ids[order]
        self._of_span = np.empty(len(names), np.int64)
        self._of_span[order] = np.cumsum(is_group_start) - 1
        self._least = np.minimum.reduceat(ids_by_hash, group_starts)
        self._greatest = np.maximum.reduceat(ids_by_hash, group_starts)
        self._names = names[order[group_starts]]
        self._buckets = buckets[order[group_starts]]
        self._doc_ids = doc_ids
        self._sent = np.argsort(self._buckets, kind="stable")

    def questions(self, chunk_id: int, round_id: int) -> pa.Table:
        """Build one request row per bucket.

        Core hashes are truncated to 32 bits, since a collision only causes an extra full-window comparison.
        """
        buckets = self._buckets[self._sent]
        hashes = self._names[self._sent]
        doc_ids = self._least[self._sent]
        offsets = np.flatnonzero(np.append(mark_run_starts(buckets), True))
        hashes, id_bytes = (
            (hashes.astype("<u4"), 0)
            if round_id == _CORES
            else (hashes.astype("<u8"), 8)
        )
        columns = {
            "bucket": buckets[offsets[:-1]].astype(np.int32),
            "chunk": np.full(len(offsets) - 1, chunk_id),
            "names": to_binary_array(hashes, offsets * hashes.itemsize).cast(
                pa.binary()
            ),
            "doc_ids": to_binary_array(doc_ids.astype("<i8"), offsets * id_bytes).cast(
                pa.binary()
            ),
        }
        return pa.table(columns)

    def seen_earlier(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of spans whose hash occurs in a document with a smaller id, in any chunk."""
        return self._by_name(flags)[self._of_span] | (
            self._doc_ids > self._least[self._of_span]
        )

    def shared(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of spans whose hash occurs under a different id in this chunk, or anywhere in another chunk."""
        return (self._by_name(flags) | (self._least < self._greatest))[self._of_span]

    def _by_name(self, flags: np.ndarray) -> np.ndarray:
        flags_by_hash = np.empty(len(self._sent), bool)
        flags_by_hash[self._sent] = flags.reshape(flags_by_hash.shape)
        return flags_by_hash


class _Chunk:
    """Replays the exchange rounds for one chunk of documents, using the responses received so far."""

    def __init__(self, rows: pa.Table, window: int, bucket_count: int):
        self._rows = rows
        self._window = window
        self._buckets = bucket_count
        self._words = Words(rows["text"])
        self._hashes = self._words.hashes()
        self._sums = lengths_to_offsets(self._hashes, np.uint64)
        self._doc_ids = rows["doc_id"].fill_null(0).to_numpy()[self._words.text_of]

    def questions(self, responses: pa.Table | None, round_id: int) -> pa.Table:
        return self._after(responses, round_id).questions(
            self._rows["chunk"][0].as_py(), round_id
        )

    def remainder(self, responses: pa.Table) -> pa.Table:
        words = self._words
        duplicate_starts = self._after(responses, len(_EXCHANGE_ROUNDS))
        removed_words = np.flatnonzero(
            mark_covered(duplicate_starts, duplicate_starts + self._window, len(words))
        )
        row_indices = words.text_of[removed_words]
        starts = words.starts[removed_words]
        ends = np.minimum(
            np.append(words.starts, len(words.data))[removed_words + 1],
            words.offsets[row_indices + 1],
        )
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(words.data)
        )
        retained_data = np.frombuffer(words.data, np.uint8)[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        removed_byte_counts = np.bincount(
            row_indices, ends - starts, len(words.counts)
        ).astype(np.int64)
        texts = (
            to_binary_array(
                retained_data, words.offsets - lengths_to_offsets(removed_byte_counts)
            )
            .cast(pa.binary())
            .view(pa.string())
        )
        columns = {
            "n_words": words.counts,
            "n_removed": np.bincount(row_indices, minlength=len(words.counts)),
            "text": pc.if_else(self._rows["text"].is_valid(), texts, None),
            "others": self._rows["others"],
        }
        return pa.table(columns)

    def _after(
        self, responses: pa.Table | None, completed_rounds: int
    ) -> _SpanHashes | np.ndarray:
        rounds = self._settle()
        result = next(rounds)
        for round_id in range(completed_rounds):
            flags = responses.filter(pc.equal(responses["exchange"], round_id)).sort_by(
                "bucket"
            )["flags"]
            result = rounds.send(np.frombuffer(flatten(flags)[0], bool))
        return result

    def _settle(self) -> Generator[_SpanHashes | np.ndarray, np.ndarray, None]:
        """Yield each round's span hashes and receive its response flags, then yield the starts of duplicate windows."""
        words, width = self._words, self._window
        has_doc_id = self._rows["doc_id"].is_valid().to_numpy()[words.text_of]
        levels = list(build_levels(self._hashes, mark_run_starts(words.text_of)))

        long_symbols = find_long_symbols(levels, 2 * width)
        long_symbols = Spans(
            *(column[has_doc_id[long_symbols.starts]] for column in long_symbols)
        )
        span_hashes = self._names_of(long_symbols)
        seen_earlier = span_hashes.seen_earlier((yield span_hashes))
        is_duplicate = mark_covered(
            long_symbols.starts[seen_earlier],
            long_symbols.ends[seen_earlier] - (width - 1),
            len(words),
        )

        starts = words.window_starts(width)
        starts = starts[(has_doc_id & ~is_duplicate)[starts]]
        span_hashes = self._names_of(
            find_window_cores(levels, starts, width, (width + 1) // 2)
        )
        starts = starts[span_hashes.shared((yield span_hashes))]

        window_hashes = self._hashes[starts]
        for shift in range(1, width):
            window_hashes = combine_hashes(window_hashes, self._hashes[starts + shift])
        span_hashes = self._names_of(Spans(starts, starts + width, window_hashes))
        is_duplicate[starts[span_hashes.seen_earlier((yield span_hashes))]] = True
        yield np.flatnonzero(is_duplicate)

    def _names_of(self, spans: Spans) -> _SpanHashes:
        buckets = (self._sums[spans.ends] - self._sums[spans.starts]) % np.uint64(
            self._buckets
        )
        return _SpanHashes(
            spans.names,
            buckets.astype(np.min_scalar_type(self._buckets)),
            self._doc_ids[spans.starts],
        )
