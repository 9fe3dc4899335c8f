"""Quality filtering by labelling lines as content or boilerplate.

Two base rules reject texts that are too short or too repetitive. A conditional random field (CRF) then labels each
line in the context of adjacent lines, and a document is kept if enough of its words are in content lines.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, posexplode, xxhash64

from crewledger.llm.chain_crf import ChainCrf
from crewledger.llm.corpus import select_id_and_text, select_text_results
from crewledger.llm.line_features import Lines
from crewledger.llm.tasks import per_text
from crewledger.llm.text_arrays import lengths_to_offsets

# Feature weights before any training. Positive values indicate content, negative values boilerplate.
_PRIOR_WEIGHTS = {
    "constant": 1.5,
    "length": 2.0,
    "fragment": -2.5,
    "symbols_per_word": -8.0,
    "extra_marks_per_word": -4.0,
    "digit_share": -5.0,
    "extra_capital_share": -5.0,
    "duplicate": -5.0,
    "repeated_share": -1.0,
}
PRIOR_MODEL = ChainCrf(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_RUN_LINES = 4
_SEQUENCE_LINES = 20
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


@dataclass(frozen=True)
class QualityRules:
    """The line model and the word count, repetition and content share thresholds that a document must pass."""

    model: ChainCrf = PRIOR_MODEL
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5

    def base_failures(self, lines: Lines) -> np.ndarray:
        num_words, num_repeated = (
            lines.per_text(lines.counts[name]) for name in ("words", "repeated")
        )
        return (num_words < self.min_words) | (
            100 * num_repeated > self.max_repeat_percent * num_words
        )

    def findings(self, texts: pa.Array) -> Iterable:
        lines = Lines(texts)
        is_content = self.model.decode(
            _build_feature_matrix(lines), lines.first.tolist()
        )
        totals = [
            lines.per_text(lines.counts[name])
            for name in ("words", "chars", "symbols", "duplicate", "repeated")
        ]
        base_failed = self.base_failures(lines)
        content_share = lines.per_text(lines.counts["words"] * is_content) / np.maximum(
            totals[0], 1
        )
        boilerplate = pa.ListArray.from_arrays(
            lengths_to_offsets(lines.per_text(~is_content)), lines.numbers[~is_content]
        )
        return (
            *totals,
            base_failed,
            ~base_failed & (content_share >= self.min_content_share),
            content_share,
            boilerplate,
        )

    def column(self, spark: SparkSession) -> Column:
        return per_text(spark, self.findings, _METRICS_SCHEMA)


def assess_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and filter result, computed from its full text without a shuffle.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; see ``Lines``.
    They are followed by ``base_failed``, ``kept``, ``content_share`` (the fraction of words in content lines) and
    ``boilerplate_lines`` (zero-based line numbers). A null or empty text has all-zero counts and fails. The output has
    one row per input row, including null or duplicate ids and duplicate rows; empty input gives empty output. Only
    ``doc_id`` and ``text`` are read.
    """
    return select_text_results(docs, rules.column(docs.sparkSession))


def filter_by_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all columns unchanged."""
    return docs.filter(rules.column(docs.sparkSession)["kept"])


def train_line_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    max_documents: int = 4_000,
    max_lines: int = 20_000,
) -> ChainCrf:
    """Train the line model on documents that have a ``quality`` label of 0 or 1 and pass the base ``rules``.

    A line is labelled as content if its document is labelled 1 and it does not duplicate an earlier line. Short runs of
    lines from different documents are concatenated into sequences so that the CRF also sees label transitions. Training
    uses a hash-based sample of at most ``max_lines`` lines from at most ``max_documents`` labelled ids. Null labels are
    ignored, and conflicting labels resolve to the lowest. ``rules.model`` serves as the prior and is also the result
    when there are no labels.
    """

    def extract_features(texts: pa.Array) -> Iterable:
        lines = Lines(texts)
        matrix = _build_feature_matrix(lines)
        rows = pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )
        return [
            pa.ListArray.from_arrays(
                lines.first, rows, mask=pa.array(rules.base_failures(lines))
            )
        ]

    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("min(int(quality)) > 0 good"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    line_features = per_text(
        docs.sparkSession, extract_features, "lines array<array<double>>"
    )["lines"]
    sample = (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64("doc_id", "text").alias("source"),
            "good",
            posexplode(line_features).alias("line", "features"),
        )
        .orderBy(expr(f"xxhash64(source, line DIV {_RUN_LINES})"), "line")
        .limit(max_lines)
        .toArrow()
    )
    sample = sample[: len(sample) - len(sample) % _SEQUENCE_LINES]
    shape = (-1, _SEQUENCE_LINES)
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(*shape, len(_PRIOR_WEIGHTS))
    )
    is_first_occurrence = features[..., list(_PRIOR_WEIGHTS).index("duplicate")] == 0
    return rules.model.fitted(
        features, sample["good"].to_numpy().reshape(shape) & is_first_occurrence
    )


def _build_feature_matrix(lines: Lines) -> np.ndarray:
    features = lines.features()
    return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])
