"""Tests for decontamination using injected benchmark leaks. The questions and their variants are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from crewledger.llm import decontamination
from crewledger.llm.corpus import read_table
from crewledger.llm.decontamination import build_contamination_report, drop_contaminated
from crewledger.session import temporary_settings
from crewledger.sources.scratch import stage
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, data_folder, create_df

QUESTION_TEMPLATE = "{} walks {} {} and then {} walks {} {} more before lunch."
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Mara", 3, "miles", "Mara", 5, "miles")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "who was the first keeper of the old lighthouse on the northern cape and why"),
    (3, "Name the largest moon of Neptune"),
    (4, "too short"),
    (5, None),
    (6, "Add 1 2 3 4 5 6 7 8 9 10 11 12"),
    (7, ORIGINAL_QUESTION),
    (None, "an item that has lost its number on the way"),
]
# (text, leaked item ids or None if clean, flags for verbatim / re-parameterised / inconsistent n-gram matches)
CASES = [
    (f"Try this: {ORIGINAL_QUESTION} Easy.", [1, 7], (True, False, False)),
    (ORIGINAL_QUESTION.upper().replace(" ", " ,\n"), [1, 7], (True, False, False)),
    (
        QUESTION_TEMPLATE.format("Émile", "1,250.5", "km", "Émile", "twelve", "km"),
        [1, 7],
        (False, True, False),
    ),
    (
        QUESTION_TEMPLATE.format("Joe", 1, "hour", "Joe", 2, "hours"),
        [1, 7],
        (False, True, False),
    ),
    (
        QUESTION_TEMPLATE.format("Joe", 1, "km", "Ann", 2, "km"),
        None,
        (False, False, True),
    ),
    (
        QUESTION_TEMPLATE.format("Joe", 4, "km", "Joe", 4, "km"),
        None,
        (False, False, True),
    ),
    (
        QUESTION_TEMPLATE.format("Joe", "some", "km", "Joe", 4, "km"),
        None,
        (False, False, False),
    ),
    (
        "Who was the first Keeper of the Old Lighthouse on the Northern Cape?",
        [2],
        (True, False, False),
    ),
    (
        "was the first keeper of the old lighthouse on the northern cape",
        None,
        (False, False, False),
    ),
    (
        generate_text(1, 30_000) + " Name the largest moon of Saturn",
        [3],
        (False, True, False),
    ),
    (
        "This is too short, as is the largest moon of Neptune",
        None,
        (False, False, False),
    ),
    ("Page 21 22 23 24 25 26 27 28 29 30 31 32", None, (False, False, False)),
    ("add 1 2 3 4 5 6 7 8 9 10 11 12", [6], (True, False, False)),
    ("an item that has lost its number on the way", [], (True, False, False)),
]
# doc_id 6 is shared by contaminated and clean rows.
ROWS = [
    *make_edge_case_rows(),
    *((100 + i, case[0]) for i, case in enumerate(CASES)),
    *[(6, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION)] * 2,
]


@pytest.fixture
def benchmark(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.usefixtures("as_if_huge")
def test_detects_verbatim_and_consistently_reparameterised_leaks(spark, benchmark):
    report_rows = build_contamination_report(
        documents(spark, ROWS), benchmark
    ).collect()
    expected = [
        *(
            (doc_id, False, [], False, False, False)
            for doc_id, _ in make_edge_case_rows()
        ),
        *(
            (100 + i, item_ids is not None, item_ids or [], *match_flags)
            for i, (_, item_ids, match_flags) in enumerate(CASES)
        ),
        *((doc_id, True, [1, 7], True, False, False) for doc_id in (6, None) * 2),
    ]
    assert_same_rows([(*row[:3], *map(bool, row[3:])) for row in report_rows], expected)


def test_drops_only_contaminated_rows_without_python_udfs(
    spark, benchmark, monkeypatch, capsys
):
    monkeypatch.setattr(decontamination, "stage", lambda df: df.explain() or stage(df))
    result_df = drop_contaminated(documents(spark, ROWS), benchmark)
    clean_rows = [
        *make_edge_case_rows(),
        *(
            (100 + i, text)
            for i, (text, item_ids, _) in enumerate(CASES)
            if item_ids is None
        ),
    ]
    assert_same_rows(result_df, [(*row, *COLLIDING_COLUMNS) for row in clean_rows])
    plans = capsys.readouterr().out
    assert "regexp_extract_all" in plans and not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", plans
    )


@pytest.mark.usefixtures("as_if_huge")
def test_duplicate_rows_are_spread_across_partitions(spark, benchmark):
    duplicates_df = spark.range(0, 600, 1, 30).select(
        lit(1).alias("doc_id"), lit(ORIGINAL_QUESTION).alias("text")
    )
    with temporary_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.minPartitionNum": "30",
        },
    ):
        report_rows = (
            build_contamination_report(duplicates_df, benchmark)
            .select("item_ids", spark_partition_id())
            .collect()
        )
    assert [row.item_ids for row in report_rows] == [[1, 7]] * 600
    assert (
        max(Counter(partition_id for _, partition_id in report_rows).values()) < 600 / 2
    )


def test_sample_corpus_matches_brute_force_ngram_overlap(spark):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W\d_]+|\d+(?:[.,]\d+)*", text.upper())
        return set(zip(*(words[offset:] for offset in range(13))))

    docs_df, benchmark_df = (
        read_table(spark, data_folder("sf0.01"), name)
        for name in ("documents", "benchmark")
    )
    ngrams_by_item = {
        row.item_id: extract_ngrams(row.text) for row in benchmark_df.collect()
    }
    ngrams_by_doc = {row.doc_id: extract_ngrams(row.text) for row in docs_df.collect()}
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id in sorted(ngrams_by_item)
                if ngrams_by_item[item_id] & doc_ngrams
            ],
        )
        for doc_id, doc_ngrams in ngrams_by_doc.items()
    ]
    assert_same_rows(
        build_contamination_report(docs_df, benchmark_df).select("doc_id", "item_ids"),
        expected,
    )
    assert any(item_ids for _, item_ids in expected)


def test_handles_empty_tables(spark, benchmark):
    assert build_contamination_report(documents(spark, []), benchmark).collect() == []
    report_df = build_contamination_report(
        documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
    )
    assert_same_rows(report_df, [(1, False, [], 0, 0, 0)])
