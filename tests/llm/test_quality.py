"""Test quality counts and the line model against a Python reference and labelled documents. The boilerplate is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from crewledger.llm.chain_crf import ChainCrf
from crewledger.llm.corpus import read_table
from crewledger.llm.quality import (
    PRIOR_MODEL,
    QualityRules,
    assess_quality,
    filter_by_quality,
    train_line_model,
)
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, data_folder, create_df

NAV_MENU = "Home | News | Shop | Log in"


def reference_base_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def score_all_label_sequences(
    model: ChainCrf, features: np.ndarray
) -> dict[tuple, float]:
    return {
        labels: features @ model.weights @ labels
        + model.transitions[list(labels[:-1]), list(labels[1:])].sum()
        for labels in product((0, 1), repeat=len(features))
    }


def test_base_counts_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "é#",
        "a b c",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        " ",
        "<|>",
    ]
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, "".join(rng.choices(fragments, k=rng.randrange(200))))
            for doc_id in range(100, 400)
        ),
    ]
    actual = assess_quality(documents(spark, rows), QualityRules()).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [(doc_id, *reference_base_counts(text)) for doc_id, text in rows],
    )
    assert not any(row.kept for row in actual if row.base_failed)


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 3))
    scores_by_chain = [
        score_all_label_sequences(model, chain)
        for chain in (features[:1], features[1:])
    ]
    best_labels = [
        label for scores in scores_by_chain for label in max(scores, key=scores.get)
    ]
    assert model.decode(features, [0, 1, 1, 9]).tolist() == best_labels


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    params = rng.normal(size=7)
    features = rng.normal(size=(1, 5, 3))
    labels = np.array([[1, 1, 0, 1, 0]])

    def log_likelihood(params: np.ndarray) -> float:
        scores = score_all_label_sequences(
            ChainCrf(params[:3], params[3:].reshape(2, 2)), features[0]
        )
        return scores[tuple(labels[0])] - np.logaddexp.reduce(list(scores.values()))

    numerical_gradient = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert np.allclose(
        ChainCrf(params[:3], params[3:].reshape(2, 2)).gradient(features, labels),
        numerical_gradient,
        atol=1e-6,
    )


def test_filters_by_content_share_and_preserves_columns(spark):
    article = generate_text(1, 90).replace("\n", " ")
    links = "\n".join(
        f"{word} >> {i} | #{word}"
        for i, word in enumerate(words_of(generate_text(2, 60)))
    )
    docs = documents(
        spark,
        [
            (1, f"{NAV_MENU}\n\n{article}\n{NAV_MENU}"),
            (2, f"{article}\n{links}"),
            (3, None),
        ],
    )
    with_menus, with_links, _ = (
        assess_quality(docs, QualityRules()).orderBy("doc_id").collect()
    )
    assert (
        with_menus.kept
        and with_menus.boilerplate_lines == [0, 3]
        and with_menus.content_share == 90 / 106
    )
    assert (
        not with_links.kept
        and not with_links.base_failed
        and with_links.boilerplate_lines == list(range(1, 61))
    )
    assert_same_rows(
        filter_by_quality(docs, QualityRules()).drop("text"), [(1, *COLLIDING_COLUMNS)]
    )


def test_unterminated_paragraph_between_boilerplate_is_classified_as_content(spark):
    docs, labels = (
        read_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    paragraph = " ".join(words_of(generate_text(1, 80))).rstrip(".")
    with_menus_df = documents(spark, [(1, f"{NAV_MENU}\n{paragraph}\n{NAV_MENU}")])
    assert assess_quality(
        with_menus_df, QualityRules(train_line_model(docs, labels))
    ).first().boilerplate_lines == [0, 2]


def test_trained_model_generalizes_to_held_out_documents(spark):
    docs, labels = (
        read_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    rules = QualityRules(train_line_model(docs, labels.where("doc_id % 2 = 0")))
    predictions = (
        assess_quality(docs, rules)
        .join(labels, "doc_id")
        .where("doc_id % 2 = 1 AND NOT base_failed")
        .toPandas()
    )
    keep_stats = predictions.groupby("quality").kept.agg(["mean", "size"])
    assert (
        keep_stats["size"].min() > 100
        and keep_stats["mean"][0] < 0.02
        and keep_stats["mean"][1] > 0.995
    )


def test_training_labels_can_override_prior(spark):
    docs = documents(
        spark,
        [
            (i, generate_text(i, 200).upper() if i % 2 else generate_text(i, 200))
            for i in range(120)
        ],
    )
    labels = create_df(
        spark, [(i, i % 2) for i in range(100)], "doc_id bigint, quality int"
    )
    held_out_df = assess_quality(
        docs.where("doc_id >= 100"), QualityRules(train_line_model(docs, labels))
    )
    assert_same_rows(
        held_out_df.select("doc_id", "kept"), [(i, i % 2 == 1) for i in range(100, 120)]
    )


def test_falls_back_to_prior_without_usable_labels_or_documents(spark):
    labels = create_df(
        spark,
        [(None, 1), (6, None), (1, 1), (1, 0), (999, 0)],
        "doc_id bigint, quality int",
    )
    for rows in (make_edge_case_rows(), []):
        assert np.array_equal(
            train_line_model(documents(spark, rows), labels).weights,
            PRIOR_MODEL.weights,
        )
    assert assess_quality(documents(spark, []), QualityRules()).collect() == []
