"""Language identification by sparse logistic regression on the TF-IDF of character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from crewledger.llm.corpus import select_text_results
from crewledger.llm.softmax import Ftrl, SparseRow, fit_temperature, softmax
from crewledger.llm.tasks import map_batches, per_text, split_text_batches
from crewledger.llm.text_arrays import mark_run_starts, flatten, lengths_to_offsets
from crewledger.sources.scratch import stage

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
# Keep slices small enough that a row index and a feature index can be packed into one 32-bit key.
_SLICE_BYTES = 1 << 18
# Digits, punctuation and whitespace carry little language signal, so they are replaced with spaces.
_NON_ALPHA_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_CALIBRATION_DIVISOR = 5
_EXCERPT_CHARS = 24


@dataclass(frozen=True)
class NgramCounts:
    """Hashed n-gram counts in CSR layout. Text ``t`` spans ``offsets[t]:offsets[t + 1]``, which is never empty."""

    offsets: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> NgramCounts:
        data, offsets = flatten(texts)
        data, offsets = data.translate(_NON_ALPHA_TO_SPACE), offsets.tolist()
        padded = [
            f" {data[start:end].decode(errors='replace').lower()} "
            for start, end in zip(offsets, offsets[1:])
        ]
        lengths = np.array([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        row_keys = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
        char_row_keys = np.repeat(row_keys[:-1], lengths)
        ends = np.cumsum(lengths)
        keys = np.empty((_MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
        hashes = np.zeros(len(code_points), np.uint32)
        for shift in range(_MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ (hashes >> 15)) + np.roll(code_points, -shift)
            ) * np.uint32(0x9E3779B1)
            keys[shift] = char_row_keys | (hashes >> (32 - _FEATURE_BITS))
            # Assign n-grams that cross a text boundary to a sentinel row after the last text.
            keys[shift, ends[:, None] - np.arange(1, shift + 1)] = row_keys[-1]
        keys = np.sort(keys, axis=None)
        run_starts = np.flatnonzero(mark_run_starts(keys))
        unique_keys = keys[run_starts[:-1]]
        return cls(
            np.searchsorted(unique_keys, row_keys),
            (unique_keys & (_NUM_FEATURES - 1)).astype(np.int64),
            np.diff(run_starts),
        )

    @classmethod
    def from_column(cls, column: pa.ChunkedArray) -> NgramCounts:
        features, counts = column.combine_chunks().flatten()
        return cls(
            lengths_to_offsets(features.value_lengths()),
            features.flatten().to_numpy(),
            counts.flatten().to_numpy(),
        )

    def as_columns(self) -> list[pa.ListArray]:
        return [
            pa.ListArray.from_arrays(self.offsets, values)
            for values in (self.features, self.counts)
        ]

    def tf_idf(self, idf: np.ndarray) -> list[SparseRow]:
        """Return one L2-normalized TF-IDF row per text, using sublinear (logarithmic) term frequencies."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        values /= np.repeat(
            np.sqrt(np.add.reduceat(values**2, self.offsets[:-1])),
            np.diff(self.offsets),
        )
        return [
            (self.features[start:end], values[start:end])
            for start, end in zip(self.offsets, self.offsets[1:])
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A sparse linear language classifier.

    Only features with a nonzero weight have a row in ``weights``; ``row_of`` maps all others to a shared zero row.
    """

    languages: list[str]
    idf: np.ndarray
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, rows: list[SparseRow]) -> np.ndarray:
        logits = [
            values @ self.weights.take(self.row_of[features], axis=0)
            for features, values in rows
        ]
        return (
            np.array(logits, np.float64).reshape(len(rows), len(self.languages))
            / self.temperature
        )

    def predict(self, texts: pa.Array) -> Iterable:
        probabilities = softmax(
            self.logits(NgramCounts.of_texts(texts).tf_idf(self.idf))
        )
        return pa.array(self.languages).take(
            probabilities.argmax(axis=1)
        ), probabilities.max(axis=1)


def train_language_model(
    docs: DataFrame,
    max_documents: int = 4_000,
    max_languages: int = 250,
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel | None:
    """Train a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The weights are fitted on a hash-based sample of at most
    ``max_documents`` distinct full texts, balanced across languages where the data allows, plus a short excerpt of
    each so that the model also handles short texts. One fifth of the sample is held out for temperature scaling.

    Returns None if no row qualifies. Raises ``ValueError`` if there are more than ``max_languages`` languages; this
    bounds the model size, which is up to about one megabyte per language.
    """
    spark = docs.sparkSession
    labelled = (
        docs.select(col("text").cast("string"), col("lang").cast("string"))
        .dropna()
        .filter(_has_letter())
    )
    labelled = labelled.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    hash_counts = stage(labelled.groupBy("lang", "draw").count())
    lang_counts = hash_counts.groupBy("lang").agg(
        F.sum("count").alias("texts"), count("*").alias("distinct")
    )
    lang_counts = lang_counts.limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not lang_counts:
        return None
    languages = sorted(row.lang for row in lang_counts)
    idf = _compute_idf(labelled, sum(row.texts for row in lang_counts))
    sampled_keys = _sample_per_language(
        hash_counts,
        {row.lang: row.distinct for row in lang_counts},
        max(1, max_documents // len(languages)),
    )

    schema = "features array<int>, counts array<int>"
    ngrams = per_text(
        spark,
        lambda texts: NgramCounts.of_texts(texts).as_columns(),
        schema,
        _SLICE_BYTES,
    )
    excerpt = expr(f"substring(text, length(text) DIV 2, {_EXCERPT_CHARS})")
    sample = (
        labelled.join(broadcast(sampled_keys), ["lang", "draw"])
        .distinct()
        .select(
            "lang", "place", posexplode(array("text", excerpt)).alias("excerpt", "text")
        )
        .select("lang", "place", "excerpt", ngrams.alias("ngrams"))
        .toArrow()
        .sort_by([(name, "ascending") for name in ("lang", "place", "excerpt")])
    )
    rows = NgramCounts.from_column(sample["ngrams"]).tf_idf(idf)
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    is_holdout = sample["place"].to_numpy() % _CALIBRATION_DIVISOR == 0
    train_idx = np.flatnonzero(~is_holdout)
    calibration_idx = np.flatnonzero(is_holdout & (sample["excerpt"].to_numpy() == 0))

    weights = optimizer.fit(
        [rows[i] for i in train_idx], labels[train_idx], _NUM_FEATURES, len(languages)
    )
    has_weight = weights.any(axis=1)
    feature_to_row = (np.cumsum(has_weight) * has_weight).astype(np.int32)
    model = LanguageModel(
        languages, idf, feature_to_row, np.pad(weights[has_weight], ((1, 0), (0, 0)))
    )
    temperature = fit_temperature(
        model.logits([rows[i] for i in calibration_idx]), labels[calibration_idx]
    )
    return replace(model, temperature=temperature)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of each full text, returning ``doc_id``, ``lang_pred`` and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts when ``model`` is None. Ties
    are broken by language name. The output has one row per input row, including null or duplicate ids and duplicate
    rows; empty input gives empty output. Predictions depend only on ``text`` and require no shuffle.
    """
    spark = docs.sparkSession
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if model is None:
        return select_text_results(docs, undetermined)
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction = per_text(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        _SLICE_BYTES,
    )
    return select_text_results(
        docs, when(_has_letter(), prediction).otherwise(undetermined)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            np.add.at(doc_counts, NgramCounts.of_texts(batch["text"]).features, 1)
        yield np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]

    partial_counts = map_batches(
        labelled.select("text"), count_doc_frequencies, "feature bigint, texts bigint"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), _NUM_FEATURES
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _sample_per_language(
    hashes: DataFrame, lang_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` smallest text hashes (``draw``) per language, with their rank as ``place``.

    Hashes are uniformly distributed, so a threshold filter leaves only about twice the sample size to be ranked.
    """
    lang_count = map_from_arrays(
        lit(list(lang_counts)), lit(list(lang_counts.values()))
    )[col("lang")]
    candidates = hashes.filter(
        col("draw") / 2.0**63 * lang_count <= 2 * sample_size + 50
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.select("lang", "draw", rank.alias("place")).filter(
        col("place") <= sample_size
    )
