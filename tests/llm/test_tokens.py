"""Test tokenization and token counts against the upstream tokenizer libraries."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from crewledger.llm import token_counts
from crewledger.llm.text_arrays import hash_strings
from crewledger.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    build_token_count_table,
)
from crewledger.llm.tokenizing import CachingEncoder, Vocabulary, get_tokenizer_path
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", SENTENCEPIECE_MODEL]
FRAGMENTS = [
    *"     \n\n\t\r\x0b\x1c\x85\xa0  　▁́..,,'\"!1Σéßİǅž×😀漢\0",
    *[
        "a",
        "the",
        "Word",
        "'s",
        "'ll",
        "12",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "</s>",
    ],
]


def encode_per_text(encoder: CachingEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_token_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)),
    ]
    encoder = Vocabulary(spark, get_tokenizer_path(name)).encoder()
    expected = [reference_token_ids(name, text) for text in texts]
    assert encode_per_text(encoder, texts[:5_000]) == expected[:5_000]
    assert encode_per_text(encoder, texts) == expected


def test_cache_overflow_does_not_change_token_ids(spark, monkeypatch):
    encoder = Vocabulary(spark, get_tokenizer_path(SENTENCEPIECE_MODEL)).encoder()
    monkeypatch.setattr(encoder, "capacity", 40)
    for seed in range(5):
        assert encode_per_text(encoder, [generate_text(seed, 200)]) == [
            reference_token_ids(SENTENCEPIECE_MODEL, generate_text(seed, 200))
        ]
        assert encoder.cached <= 40


def test_rejects_tokenizer_that_merges_across_word_boundaries(spark, tmp_path):
    Tokenizer(WordLevel({"?": 0}, unk_token="?")).save(str(tmp_path / "whole.json"))
    with pytest.raises(ValueError, match="sequence of its words"):
        Vocabulary(spark, str(tmp_path / "whole.json"))


@pytest.mark.parametrize("name", TOKENIZERS[::2])
def test_token_counts_match_reference_without_shuffle(spark, capsys, name):
    counts = count_tokens(
        documents(spark, make_edge_case_rows()), get_tokenizer_path(name)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(counts, expected)
    assert "Exchange" not in get_executed_plan(counts, capsys)


def test_empty_table_returns_no_counts(spark):
    assert (
        count_tokens(
            documents(spark, []), get_tokenizer_path(SENTENCEPIECE_MODEL)
        ).collect()
        == []
    )


def test_count_table_retains_frequent_pre_tokens_after_tree_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(token_counts, "_SUMMARIES_PER_MERGE", 2)
    docs = documents(
        spark, [(doc_id, f"often often sometimes rare{doc_id}") for doc_id in range(30)]
    ).repartition(5)
    table = build_token_count_table(
        docs, Vocabulary(spark, get_tokenizer_path(SENTENCEPIECE_MODEL)), entries=2
    )
    assert table.lookup(
        hash_strings(pa.array([b" often", b" sometimes", b" rare1"]))
    ).tolist() == [1, 1, -1]


def test_count_table_handles_slot_collisions():
    hashes = np.arange(300, dtype=np.uint64) << 20
    table = TokenCountTable(hashes[:200], np.arange(200))
    assert table.lookup(hashes).tolist() == [*range(128), *[-1] * 172]
