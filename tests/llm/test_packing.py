"""Tests for sequence packing against a reference worst-fit decreasing implementation."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm.packing import assemble_sequences, pack_documents, plan_packs
from crewledger.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

TOKENIZER = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 256
ROWS = [
    *make_edge_case_rows(),
    *((100 + i, generate_text(i % 40, i % 70)) for i in range(300)),
    *[(50, "the same")] * 200,
]


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    bin_fills = []
    for length in sorted(lengths, reverse=True):
        if bin_fills and min(bin_fills) + length <= capacity:
            bin_fills[bin_fills.index(min(bin_fills))] += length
        else:
            bin_fills.append(length)
    return sorted(bin_fills)


@pytest.fixture(scope="module")
def pieces(spark):
    return pack_documents(
        documents(spark, ROWS), get_tokenizer_path(TOKENIZER), 2, MAX_SEQUENCE_LENGTH
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_worst_fit_decreasing(histogram):
    plan = plan_packs(histogram, 24)
    packed_counts = Counter()
    for pattern, count in plan:
        packed_counts.update({length: copies * count for length, copies in pattern})
    bin_fills = [
        sum(length * copies for length, copies in pattern)
        for pattern, count in plan
        for _ in range(count)
    ]
    assert packed_counts == histogram and len(plan) <= 2 * len(histogram)
    assert sorted(bin_fills) == reference_bin_fills(list(packed_counts.elements()), 24)


def test_plan_size_is_independent_of_corpus_size():
    assert plan_packs({3: 10**12, 1: 10**12}, 4) == [(((3, 1), (1, 1)), 10**12)]


def test_every_token_is_in_exactly_one_chunk(pieces):
    expected = []
    for doc_id, text in ROWS:
        token_ids = np.array([*reference_token_ids(TOKENIZER, text), 2], "<u4")
        for start in range(0, len(token_ids), MAX_SEQUENCE_LENGTH):
            chunk = token_ids[start : start + MAX_SEQUENCE_LENGTH]
            expected.append(
                (doc_id, start, len(chunk), chunk.tobytes(), len(token_ids))
            )
    assert_same_rows(pieces.drop("sequence_id", "offset"), expected)


def test_sequences_are_contiguous_and_padded_unless_length_is_power_of_two(pieces):
    bytes_by_sequence = defaultdict(bytes)
    chunks = pieces.orderBy("offset").collect()
    for chunk in chunks:
        assert 4 * chunk.offset == len(bytes_by_sequence[chunk.sequence_id])
        bytes_by_sequence[chunk.sequence_id] += chunk.ids
    assert sorted(bytes_by_sequence) == list(range(len(bytes_by_sequence)))
    assert sorted(
        len(token_bytes) // 4 for token_bytes in bytes_by_sequence.values()
    ) == reference_bin_fills([chunk.length for chunk in chunks], MAX_SEQUENCE_LENGTH)
    for sequence in assemble_sequences(pieces, 7, MAX_SEQUENCE_LENGTH).collect():
        padding = (
            0
            if sequence.n_tokens.bit_count() == 1
            else MAX_SEQUENCE_LENGTH - sequence.n_tokens
        )
        assert (
            sequence.ids
            == bytes_by_sequence[sequence.sequence_id] + b"\7\0\0\0" * padding
        )


def test_packing_is_independent_of_row_order_and_partitioning(spark, pieces):
    repacked_df = pack_documents(
        documents(spark, ROWS[::-1]).repartition(3),
        get_tokenizer_path(TOKENIZER),
        2,
        MAX_SEQUENCE_LENGTH,
    )
    assert_same_rows(repacked_df, collect_rows(pieces))


def test_empty_table_yields_no_chunks(spark):
    assert (
        pack_documents(documents(spark, []), get_tokenizer_path(TOKENIZER), 2).collect()
        == []
    )
