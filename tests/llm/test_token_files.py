"""Lossless round-trip tests for the range coder and token files."""

from __future__ import annotations

import io

import numpy as np
import pytest

from crewledger.llm.range_coder import MAX_VOCABULARY_SIZE, decode_ids, encode_ids
from crewledger.llm.token_files import (
    CorruptTokenFileError,
    read_blocks,
    read_token_files,
    write_token_files,
)
from crewledger.llm.tokenizing import get_tokenizer_path
from crewledger.session import temporary_settings
from tests.llm.corpora import documents, reference_token_ids, make_edge_case_rows
from tests.support import assert_same_rows

TOKENIZER = "byte_bpe_50k.json"


def bits_per_id(ids: np.ndarray, vocabulary_size: int) -> float:
    encoded = encode_ids(ids, vocabulary_size)
    assert np.array_equal(decode_ids(encoded, len(ids), vocabulary_size), ids)
    return 8 * len(encoded) / max(len(ids), 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("ids") / "with space"
    multi_file_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with temporary_settings(spark, multi_file_settings):
        write_token_files(
            documents(spark, make_edge_case_rows()),
            get_tokenizer_path(TOKENIZER),
            2,
            path,
            block_ids=200,
        )
    return path


@pytest.mark.parametrize("count", [0, 1, 2, 17, 1_000, 300_001])
@pytest.mark.parametrize("vocabulary_size", [1, 3, 50_257, MAX_VOCABULARY_SIZE])
def test_range_coder_round_trips_arbitrary_ids(count, vocabulary_size):
    rng = np.random.default_rng(count)
    bits_per_id(rng.integers(0, vocabulary_size, count), vocabulary_size)
    # Rare symbols in an otherwise constant stream cause the longest carry propagation.
    bits_per_id(
        np.where(rng.random(count) < 0.999, vocabulary_size - 1, 0), vocabulary_size
    )


def test_each_context_order_compresses_patterns_that_lower_orders_miss():
    """A predictable ID costs no bits and others cost their order-0 bits, so the optima are 4, 5 / 2 and 5.6 * 2 / 3 bits per ID."""
    rng, count = np.random.default_rng(0), 100_000
    first, second = rng.integers(0, 16, (2, count))
    assert bits_per_id(np.tile(first, 3), 50_000) < 4.5
    order1_ids = np.column_stack([first, 16 + first]).ravel()
    assert (
        bits_per_id(order1_ids, 50_000)
        < 3
        < 5
        < bits_per_id(rng.permutation(order1_ids), 50_000)
    )
    order2_ids = np.column_stack(
        [first, 16 + second, 32 + (first + second) % 16]
    ).ravel()
    assert (
        bits_per_id(order2_ids, 50_000)
        < 4.3
        < 5.5
        < bits_per_id(rng.permutation(order2_ids), 50_000)
    )


def test_token_files_round_trip_all_documents_in_id_order(spark, folder):
    rows = read_token_files(spark, folder).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert_same_rows(
        actual,
        [
            (doc_id, [*reference_token_ids(TOKENIZER, text), 2])
            for doc_id, text in make_edge_case_rows()
        ],
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(len(ids) for _, ids in actual)]
    )[:-1].tolist()
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows if row.doc_id is not None),
    ]


def test_files_concatenated_in_name_order_match_corpus(spark, folder):
    files = sorted(folder.glob("*.ids"))
    blocks = [
        ids for file in files for _, ids in read_blocks(io.BytesIO(file.read_bytes()))
    ]
    assert len(blocks) > len(files) > 1
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert np.concatenate(blocks).tobytes() == b"".join(row.ids for row in rows)


def test_detects_corrupt_files(folder):
    content = min(folder.glob("*.ids")).read_bytes()
    # Simulate corruption with bit flips and truncation.
    bit_flipped = [
        content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        for offset in (0, 14, 31, 40, len(content) - 9)
    ]
    for corrupted in (*bit_flipped, content[:-1], content[:20]):
        with pytest.raises(CorruptTokenFileError):
            list(read_blocks(io.BytesIO(corrupted)))


def test_rejects_non_empty_output_folder(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), get_tokenizer_path(TOKENIZER), 2, folder
        )


def test_empty_table_round_trips(spark):
    folder = write_token_files(documents(spark, []), get_tokenizer_path(TOKENIZER), 2)
    assert read_token_files(spark, folder).collect() == []
