"""End-to-end tests of the jobs and the pipeline on source folders. The seeded documents are synthetic."""

from __future__ import annotations

import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from crewledger.llm import jobs
from crewledger.llm.corpus import read_table
from crewledger.sources.scratch import stage
from tests.llm.corpora import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, data_folder, create_df

ITEM = generate_text(30, 25)
PASSAGE = generate_text(31, 60)
SEEDED_ROWS = [
    (20, generate_text(20, 3_000)),
    (21, generate_text(20, 3_000) + " more"),
    (22, " | ".join(words_of(generate_text(22, 100)))),
    (23, f"{generate_text(23, 100)} {PASSAGE}"),
    (24, f"{PASSAGE} {generate_text(24, 100)}"),
    (25, f"{generate_text(25, 100)} {ITEM}"),
    (26, PASSAGE),
]
LEADING_COLUMNS = {
    "line_quality": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "coded_token_files": "doc_id start n_tokens ids_crc32",
    "packed_sequences": "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    "document_languages": "doc_id held_out lang_pred score",
    "license_notices": "doc_id licenses",
    "document_token_counts": "doc_id n_bytes n_tokens over_limit",
    "near_duplicates": "doc_id fingerprint component_id",
    "benchmark_contamination": "doc_id contaminated item_ids",
    "page_archives": "page_id payload_bytes payload_digest record_type refers_to",
    "repeated_passage_removal": "doc_id n_words n_removed kept_sha256",
}


def write_corpus(spark, folder, rows) -> str:
    docs = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(-1).cast("long")}
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, [(20, 1), (22, 0)], "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("planted"),
        [*make_edge_case_rows(), *SEEDED_ROWS],
    )


@pytest.mark.parametrize("job", jobs.__all__)
def test_job_output_has_expected_schema_and_all_source_ids(spark, job):
    folder = data_folder("sf0.001")
    columns = LEADING_COLUMNS[job].split()
    result = getattr(jobs, job)(spark, folder)
    source = read_table(
        spark, folder, "pages" if job == "page_archives" else "documents"
    )
    assert (
        result.columns[: len(columns)] == columns
        and "int" not in dict(result.dtypes).values()
    )
    assert {row[0] for row in result.collect()} == {row[0] for row in source.collect()}


def test_passage_removal_matches_reference_sql(spark, planted):
    sample_folder = data_folder("sf0.01")
    for folder, file_pattern in (
        (planted, "documents.parquet/*.parquet"),
        (sample_folder, "documents.parquet"),
    ):
        connection = duckdb.connect()
        connection.read_parquet(f"{folder}/{file_pattern}").create_view("documents")
        expected = connection.execute(jobs.REPEATED_PASSAGE_REMOVAL_SQL).fetchall()
        assert_same_rows(jobs.repeated_passage_removal(spark, folder), expected)


def test_each_stage_filters_previous_stage_output(spark, planted):
    docs = source = read_table(spark, planted, "documents")
    ids_by_stage = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, planted))
        assert docs.dtypes == source.dtypes
        ids_by_stage.append([row.doc_id for row in docs.orderBy("doc_id").collect()])
    min_id = -(2**63)
    assert ids_by_stage == [
        [None, min_id, 6, 6, 6, 7, 8, 9, 20, 21, 23, 24, 25, 26],
        [min_id, 6, 6, 8, 9, 20, 23, 24, 25, 26],
        [min_id, 6, 6, 8, 9, 20, 23, 24, 25],
        [min_id, 6, 6, 8, 9, 20, 23, 24],
    ]
    assert_same_rows(
        docs.filter("doc_id = 24").select("text", "n_chars"),
        [(generate_text(24, 100), len(generate_text(24, 100)))],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_stages_preserve_metadata_columns_of_any_type(spark, planted):
    metadata = {
        "headers": "map('id', string(doc_id))",
        "scores": "array(named_struct('name', 'made up', 'value', decimal(doc_id) / 8))",
        "fetched": "timestamp_seconds(doc_id)",
        "expires": "date'9999-01-01'",
        "raw": "X'00FF'",
        "loose": "parse_json(string(doc_id))",
        "`crawl.id`": "doc_id",
    }
    rows = [*SEEDED_ROWS[2:], *[(27, generate_text(27, 80))] * 60]
    columns = [f"{expr} AS {name}" for name, expr in metadata.items()]
    docs = source = stage(
        documents(spark, rows, clashing=False).selectExpr("*", *columns)
    )
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, planted))
    is_unchanged = " AND ".join(
        f"string({name}) = string({expr})" for name, expr in metadata.items()
    )
    assert docs.dtypes == source.dtypes
    assert_same_rows(
        docs.selectExpr("doc_id", is_unchanged), [(23, True), (24, True), (27, True)]
    )


def test_pipeline_packs_cleaned_texts(spark, planted):
    packed_df = corpus_pipeline.run(spark, planted)
    assert {row.doc_id for row in packed_df.collect()} == {
        -(2**63),
        6,
        8,
        9,
        20,
        23,
        24,
    }
    expected_ids = np.array(
        [
            *reference_token_ids(jobs.PACKING_TOKENIZER, generate_text(24, 100)),
            jobs.EOS_TOKEN_ID,
        ],
        "<u4",
    ).tobytes()
    assert_same_rows(
        packed_df.filter("doc_id = 24").select("ids", "ids_crc32"),
        [(expected_ids, zlib.crc32(expected_ids))],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
