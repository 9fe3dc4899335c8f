"""Tests for license scanning using injected notices and an exact containment baseline. Filler text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from crewledger.llm.license_templates import TEMPLATES, LicenseTemplate
from crewledger.llm.licenses import (
    ROWS_PER_BAND,
    TemplateIndex,
    compute_num_bands,
    scan_licenses,
)
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def matches(texts: list[str], templates=TEMPLATES) -> list[list[tuple]]:
    return TemplateIndex(templates, 0.8, 1e-5).matches(pa.array(texts))


def shingles(words: list[str]) -> set[tuple]:
    return set(zip(words, words[1:], words[2:]))


def test_each_template_yields_exactly_one_match_at_any_offset():
    cases = [
        (template, offset) for template in TEMPLATES for offset in (0, 1, 7, 30, 63)
    ]
    texts = [
        f"{generate_text(offset, offset)} {template.text.upper()} {generate_text(1, 20)}"
        for template, offset in cases
    ]
    for (template, _), text, doc_matches in zip(
        cases, texts, matches(texts), strict=True
    ):
        ((license_id, containment, start, end),) = doc_matches
        assert (license_id, containment) == (template.license, 1.0)
        assert text.encode()[start:end].decode() == template.text.upper().rstrip(".")


def test_lsh_retrieval_matches_exact_containment():
    rng = random.Random(0)
    template_words = [
        [f"w{rng.randrange(3_000)}" for _ in range(rng.randint(8, 90))]
        for _ in range(150)
    ]
    doc_words = []
    for words in template_words * 3:
        perturbed_words = [
            f"x{i}" if rng.random() < 0.06 else word for i, word in enumerate(words)
        ]
        doc_words.append(
            [f"f{i}" for i in range(rng.randrange(200))]
            + perturbed_words
            + [f"g{i}" for i in range(200)]
        )
    templates = [
        LicenseTemplate(str(i), " ".join(words))
        for i, words in enumerate(template_words)
    ]
    results = matches([" ".join(words) for words in doc_words], templates)
    shingle_sets = list(map(shingles, template_words))
    for doc_shingles, doc_matches in zip(
        map(shingles, doc_words), results, strict=True
    ):
        scores = [
            (str(i), len(template_shingles & doc_shingles) / len(template_shingles))
            for i, template_shingles in enumerate(shingle_sets)
        ]
        assert [match[:2] for match in doc_matches] == [
            score for score in scores if score[1] >= 0.8
        ]
    assert 100 < sum(map(bool, results)) < 400


def test_num_bands_is_minimal_for_target_false_negative_rate():
    num_bands = compute_num_bands(10, 32, 0.8, 1e-5)
    similarity = 8 / 34
    assert (
        (1 - similarity**ROWS_PER_BAND) ** num_bands
        <= 1e-5
        < (1 - similarity**ROWS_PER_BAND) ** (num_bands - 1)
    )


def test_scans_edge_cases_and_adjacent_notices_without_shuffle(spark, capsys):
    multi_license_text = "Released under the MIT License. Parts are licensed under the GNU General Public License, version 3."
    notices = {
        20: (multi_license_text, ["GPL-3.0", "MIT"]),
        21: (
            generate_text(1, 50_000) + "\nLicensed under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0"],
        ),
        22: ("All rights reserved. " * 300, ["LicenseRef-All-Rights-Reserved"]),
        23: ("The MIT campus issued a license under the rules. All rights", []),
        24: ("reserved seats", []),
    }
    result_df = scan_licenses(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                *((doc_id, text) for doc_id, (text, _) in notices.items()),
            ],
        )
    )
    expected = [
        *((doc_id, []) for doc_id, _ in make_edge_case_rows()),
        *((doc_id, license_ids) for doc_id, (_, license_ids) in notices.items()),
    ]
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)
    assert "Exchange" not in get_executed_plan(result_df, capsys)


def test_handles_empty_inputs_and_rejects_short_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert matches(["All rights reserved."], []) == [[]]
    with pytest.raises(ValueError, match="needs 3 words"):
        matches([""], [LicenseTemplate("Short", "MIT License")])
