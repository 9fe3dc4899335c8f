"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages but the last preserve their input columns, including extra
ones. Null text is treated as having no words, rows are identified by id and text even when ids are duplicated or null,
and empty input produces empty output. See the operators' docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from crewledger.llm.corpus import read_table
from crewledger.llm.decontamination import drop_contaminated
from crewledger.llm.jobs import CONTEXT_LENGTH, EOS_TOKEN_ID, PACKING_TOKENIZER
from crewledger.llm.packing import pack_documents
from crewledger.llm.quality import QualityRules, filter_by_quality, train_line_model
from crewledger.llm.simhash import drop_near_duplicates
from crewledger.llm.substrings import drop_repeated_passages
from crewledger.llm.tokenizing import get_tokenizer_path
from crewledger.sources.scratch import IterationScratch, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short, repetitive or mostly boilerplate documents, using a model trained on ``labels``."""
    return filter_by_quality(
        docs, QualityRules(train_line_model(docs, read_table(spark, sf_dir, "labels")))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row per group with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in a document with a smaller id, drop documents left empty, and recompute ``n_chars``."""
    deduped_docs = drop_repeated_passages(docs, window=13)
    if "n_chars" not in docs.columns:
        return deduped_docs
    return deduped_docs.withColumn("n_chars", length("text").cast("bigint"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids, checksum and sequence position."""
    chunks = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID, CONTEXT_LENGTH
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = IterationScratch(spark)
    for _, stage_fn in STAGES:
        with scratch.next():
            docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
