"""Corpus jobs. Each takes a session and a source directory, and runs one operator on a full table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from crewledger.llm.corpus import read_table
from crewledger.llm.decontamination import build_contamination_report
from crewledger.llm.language import identify_languages, train_language_model
from crewledger.llm.licenses import scan_licenses
from crewledger.llm.packing import pack_documents
from crewledger.llm.quality import QualityRules, assess_quality, train_line_model
from crewledger.llm.simhash import find_near_duplicate_groups
from crewledger.llm.substrings import find_repeated_passages
from crewledger.llm.token_counts import count_tokens
from crewledger.llm.token_files import read_token_files, write_token_files
from crewledger.llm.tokenizing import get_tokenizer_path
from crewledger.llm.warc import read_archives, write_archives

__all__ = [
    "line_quality",
    "coded_token_files",
    "packed_sequences",
    "document_languages",
    "license_notices",
    "document_token_counts",
    "near_duplicates",
    "benchmark_contamination",
    "page_archives",
    "repeated_passage_removal",
]

EOS_TOKEN_ID = 2
CONTEXT_LENGTH = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"

# DuckDB reference query that defines the expected output of repeated_passage_removal.
REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 12 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM repeats
)
SELECT texts.doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (row_no)
GROUP BY row_no, texts.doc_id
"""


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assess each document using base rules and the fraction of its words in lines a model classifies as content."""
    docs = read_table(spark, source_dir, "documents")
    return assess_quality(
        docs,
        QualityRules(train_line_model(docs, read_table(spark, source_dir, "labels"))),
    )


def coded_token_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to range-coded files, then read them back and report each document's offset and checksum."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_files_dir = write_token_files(
        read_table(spark, source_dir, "documents"),
        tokenizer_path,
        EOS_TOKEN_ID,
        output_dir,
    )
    stored_tokens = read_token_files(spark, token_files_dir)
    return stored_tokens.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def packed_sequences(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and report each chunk's position and checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = pack_documents(
        read_table(spark, source_dir, "documents"),
        tokenizer_path,
        EOS_TOKEN_ID,
        CONTEXT_LENGTH,
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, using an 80/20 train/holdout split and flagging the holdout rows.

    Documents with a null id are excluded from both the training and holdout sets.
    """
    docs = read_table(spark, source_dir, "documents")
    is_held_out = expr("crc32(binary(string(doc_id))) % 5 = 0")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the licenses declared in each document and their locations."""
    return scan_licenses(read_table(spark, source_dir, "documents"))


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the 4,096-token context length."""
    tokenizer_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts = count_tokens(read_table(spark, source_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LENGTH)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates, including itself."""
    groups = find_near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with different numbers, names or units."""
    return build_contamination_report(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )


def page_archives(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to dictionary-compressed WARC archives, then read them back and report each record."""
    records = read_archives(
        spark, write_archives(read_table(spark, source_dir, "pages"), output_dir)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document, and report word counts and the remaining text's hash."""
    deduped_docs = find_repeated_passages(read_table(spark, source_dir, "documents"))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}+|[\t-\r]", " ")
    )
    return deduped_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
