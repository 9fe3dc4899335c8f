"""Tests for language identification, including accuracy on held-out data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, substring

from crewledger.llm.corpus import read_table
from crewledger.llm.language import (
    NgramCounts,
    identify_languages,
    train_language_model,
)
from crewledger.llm.softmax import Ftrl, fit_temperature, softmax
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows, data_folder


@pytest.fixture(scope="module")
def docs(spark):
    return read_table(spark, data_folder("sf0.01"), "documents")


@pytest.fixture(scope="module")
def model(docs):
    return train_language_model(docs.where("doc_id % 2 = 0"))


@pytest.mark.parametrize(("chars", "accuracy"), [(10**6, 0.99), (40, 0.95)])
def test_held_out_accuracy_meets_threshold(docs, model, chars, accuracy):
    held_out_df = docs.where("doc_id % 2 = 1").withColumn(
        "text", substring("text", 1, chars)
    )
    predictions = (
        identify_languages(held_out_df, model).join(held_out_df, "doc_id").toPandas()
    )
    assert (predictions.lang_pred == predictions.lang).mean() >= accuracy
    assert predictions.score.between(0.25, 1).all()


def test_model_is_sparse_and_independent_of_partitioning_and_ids(docs, model):
    retrained_model = train_language_model(
        docs.where("doc_id % 2 = 0").select("lang", "text").repartition(3)
    )
    assert (
        np.array_equal(retrained_model.weights, model.weights)
        and retrained_model.temperature == model.temperature != 1
    )
    assert len(model.weights) < (model.idf < model.idf.max()).sum()


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["Abab é", "", None, "b"]
    ngram_counts = NgramCounts.of_texts(pa.array(texts))
    for text, counts in zip(
        texts, np.split(ngram_counts.counts, ngram_counts.offsets[1:-1]), strict=True
    ):
        padded = f" {(text or '').lower()} "
        expected_counts = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts) == sorted(expected_counts.values())


def test_l1_penalty_zeroes_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    features = [
        (np.array([label, 3 + rng.integers(50)]), np.ones(2)) for label in labels
    ]
    assert np.flatnonzero(
        Ftrl(l1=3).fit(features, labels, 53, 3).any(axis=1)
    ).tolist() == [0, 1, 2]
    assert Ftrl(l1=0).fit(features, labels, 53, 3).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((len(logits), 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.03)


def test_trains_and_predicts_on_edge_case_rows(spark):
    edge_case_df = documents(spark, make_edge_case_rows()).withColumn(
        "lang", expr("if(doc_id = 4, NULL, 'xx')")
    )
    has_letter_flags = [
        (doc_id, any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, "xx", 1.0) if has_letter else (doc_id, "und", 0.0)
        for doc_id, has_letter in has_letter_flags
    ]
    assert_same_rows(
        identify_languages(edge_case_df, train_language_model(edge_case_df)), expected
    )


def test_handles_empty_tables(spark, model):
    empty_df = documents(spark, []).withColumn("lang", lit("xx"))
    assert identify_languages(empty_df, model).collect() == []
    assert_same_rows(
        identify_languages(
            documents(spark, [(1, "a")]), train_language_model(empty_df)
        ),
        [(1, "und", 0.0)],
    )


def test_raises_when_max_languages_is_exceeded(docs):
    with pytest.raises(ValueError, match="more than 3 languages"):
        train_language_model(docs, max_languages=3)
