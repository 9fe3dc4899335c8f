"""Test substring deduplication against a brute-force reference that indexes every word window."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from crewledger.llm.recompression import (
    find_window_cores,
    find_long_symbols,
    build_levels,
)
from crewledger.llm.substrings import drop_repeated_passages, find_repeated_passages
from crewledger.llm.text_arrays import Words, mark_run_starts
from crewledger.session import temporary_settings
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    Rows,
    documents,
    get_executed_plan,
    make_edge_case_rows,
    words_of,
)
from tests.support import assert_same_rows


def reference_substring_dedup(rows: Rows, width: int) -> list[tuple]:
    def enumerate_windows(words: list[str]) -> enumerate:
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in enumerate_windows(words_of(text)):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        duplicate_starts = [
            start
            for start, window in enumerate_windows(words)
            if doc_id is not None and first_doc_by_window[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    return results


def make_overlapping_texts(seed: int, vocabulary_size: int) -> Rows:
    """Generate texts mixing random words, runs, periodic patterns and variable-length passages copied from other texts."""
    rng, texts = random.Random(seed), [["start"]]
    for _ in range(250):
        words = []
        for _ in range(rng.randrange(6)):
            source = rng.choice(texts)
            new_words = [
                f"w{rng.randrange(vocabulary_size)}" for _ in range(rng.randint(1, 30))
            ]
            excerpt = source[rng.randrange(len(source) + 1) :][
                : rng.choice([12, 13, 14, 30, 200])
            ]
            words += rng.choice(
                [
                    new_words,
                    new_words,
                    excerpt,
                    excerpt,
                    source,
                    new_words[: rng.randint(1, 3)] * rng.randrange(30),
                ]
            )
        texts.append(words[:600])
    return [(rng.randrange(1_000), " ".join(words)) for words in texts]


def collect_as_words(df) -> list[tuple]:
    return [(*row[:3], words_of(row.text)) for row in df.collect()]


@pytest.mark.parametrize("vocabulary", [2, 1_000])
def test_equal_windows_share_a_core_and_equal_symbols_expand_to_same_words(vocabulary):
    texts = [text for _, text in make_overlapping_texts(1, vocabulary)]
    words = Words(pa.array(texts))
    flat_words = words_of(" ".join(texts))
    levels = list(build_levels(words.hashes(), mark_run_starts(words.text_of)))
    starts = words.window_starts(13)
    cores_by_window = defaultdict(set)
    words_by_symbol = defaultdict(set)
    for start, (core_start, core_end, core_id) in zip(
        starts, zip(*find_window_cores(levels, starts, 13, 7))
    ):
        assert start <= core_start <= core_end - 7 <= start + 6
        cores_by_window[tuple(flat_words[start : start + 13])].add(
            (core_start - start, core_end - start, core_id)
        )
    for start, end, symbol_id in zip(*find_long_symbols(levels, 26)):
        words_by_symbol[symbol_id].add(tuple(flat_words[start:end]))
    assert {
        len(variants)
        for variants in (*cores_by_window.values(), *words_by_symbol.values())
    } == {1}
    assert len(levels[-1].names) == np.count_nonzero(words.counts)


@pytest.mark.parametrize(
    ("vocabulary", "width"),
    [(2, 13), (5, 13), (10_000, 13), (10_000, 50), (300, 2), (9_000, 1)],
)
def test_passage_removal_matches_brute_force(spark, vocabulary, width):
    rows = make_overlapping_texts(vocabulary, vocabulary)
    result = find_repeated_passages(documents(spark, rows), width, chunk_bytes=8_000)
    assert_same_rows(collect_as_words(result), reference_substring_dedup(rows, width))


def test_handles_edge_cases_and_passage_shared_by_most_documents(spark, capsys):
    passage = " ".join(f"p{i}" for i in range(13))
    rows = [
        *make_edge_case_rows(),
        *((doc_id, f"own{doc_id} {passage} own{doc_id}") for doc_id in range(100, 400)),
    ]
    result = find_repeated_passages(documents(spark, rows))
    assert_same_rows(collect_as_words(result), reference_substring_dedup(rows, 13))
    assert get_executed_plan(result, capsys).count("LocalTableScan") == 1


def test_duplicate_rows_do_not_skew_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = find_repeated_passages(
            documents(spark, [(1, "a b c"), *[(2, "a b c")] * 600]),
            window=3,
            chunk_bytes=2_000,
        )
        partition_counts = (
            result.groupBy(spark_partition_id(), "n_removed")
            .count()
            .filter("n_removed = 3")
            .collect()
        )
    assert (
        sum(row["count"] for row in partition_counts) == 600
        and max(row["count"] for row in partition_counts) < 200
    )


def test_preserves_other_columns_and_whitespace(spark):
    rows = [
        (1, " a  b\nc "),
        (2, "x\t a b\r\nc  y\n\nz "),
        (3, "a b c"),
        (4, None),
        (5, ""),
        (6, "b c d"),
    ]
    result = drop_repeated_passages(documents(spark, rows), window=3)
    expected = [(1, " a  b\nc "), (2, "x\t y\n\nz "), (4, None), (5, ""), (6, "b c d")]
    assert result.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert_same_rows(result, [(*row, *COLLIDING_COLUMNS) for row in expected])


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_all_null_tables(spark, rows):
    assert_same_rows(
        find_repeated_passages(documents(spark, rows)), [(None, 0, 0, None)] * len(rows)
    )


def test_task_count_scales_beyond_session_partitions_with_many_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr("crewledger.llm.substrings._CHUNKS_PER_TASK", 1)
    rows = make_overlapping_texts(9, 1_000)
    result = find_repeated_passages(
        documents(spark, rows), chunk_bytes=sum(len(text) for _, text in rows) // 10
    )
    assert_same_rows(collect_as_words(result), reference_substring_dedup(rows, 13))
    assert max(row[0] for row in result.select(spark_partition_id()).collect()) >= 8
