"""Detect license notices anywhere in a text using MinHash LSH.

Texts and templates are compared as sets of three-word shingles, ignoring case and punctuation. Each text is scanned
with sliding windows that overlap by half, using one window size per template length bucket. A window's MinHash bands
retrieve candidate templates, and a candidate matches if the window contains enough of its shingles.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from crewledger.llm.corpus import select_text_results
from crewledger.llm.license_templates import TEMPLATES, LicenseTemplate
from crewledger.llm.tasks import per_text
from crewledger.llm.text_arrays import Words, combine_hashes, mix64

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
# Bound the size of the broadcast index, which takes about 10 KB per template in addition to its shingles.
MAX_TEMPLATES = 5_000
MAX_TEMPLATE_CHARS = 5_000_000

# Maximum notice-to-template length ratio (allowing for inserted words) that is guaranteed to fit in one window.
_MAX_SPAN_RATIO = 1.25
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_MATCHES_SCHEMA = "matches array<struct<license: string, containment: double, start_byte: bigint, end_byte: bigint>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Return each row's ``doc_id``, its sorted ``licenses``, and the supporting ``matches`` ordered by position.

    Each match has the ``license``, the ``containment`` (the fraction of the template's shingles found), and its byte
    range in the UTF-8 text. The number of LSH bands is chosen so that a notice at ``min_containment`` has a false
    negative rate of at most ``miss_probability``. Overlapping matches are resolved by highest containment, then
    longest template, then shortest span, then template order.

    Full texts are scanned without a shuffle, and only ``doc_id`` and ``text`` are read. Null or empty texts get empty
    lists. The output has one row per input row, including null or duplicate ids and duplicate rows; empty input gives
    empty output.
    """
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(
        TemplateIndex(templates, min_containment, miss_probability)
    )
    results = select_text_results(
        docs,
        per_text(spark, lambda texts: [index.value.matches(texts)], _MATCHES_SCHEMA),
    )
    return results.select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def compute_num_bands(
    template_size: int,
    window_size: int,
    min_containment: float,
    miss_probability: float,
) -> int:
    """Return the number of LSH bands needed to keep the false negative rate within ``miss_probability``.

    Assumes the worst-case Jaccard similarity: a full window that only just meets ``min_containment``.
    """
    overlap = min_containment * template_size
    jaccard = overlap / (window_size + template_size - overlap)
    return math.ceil(math.log(miss_probability) / math.log1p(-(jaccard**ROWS_PER_BAND)))


class _Match(NamedTuple):
    template: int
    containment: float
    start: int
    end: int


class _Shingles:
    """The shingles of a batch of texts, indexed across the batch. Text ``t`` spans ``first[t]:first[t + 1]``."""

    def __init__(self, texts: pa.Array):
        self._words = words = Words(texts, _SEPARATORS, lower=True)
        self._starts = words.window_starts(SHINGLE_WORDS)
        word_hashes = words.hashes()
        self.hashes = word_hashes[self._starts]
        for shift in range(1, SHINGLE_WORDS):
            self.hashes = combine_hashes(self.hashes, word_hashes[self._starts + shift])
        self.first, self.text_of = (
            np.searchsorted(self._starts, words.first),
            words.text_of[self._starts],
        )

    def windows_with(
        self, positions: np.ndarray, min_count: int, stride: int
    ) -> Iterator[tuple[int, int]]:
        """Return ``(start, end)`` for each window that contains at least ``min_count`` of the shingle ``positions``.

        Windows start every ``stride`` shingles and are two strides long.
        """
        text_starts = self.first[self.text_of[positions]]
        aligned_starts = positions - (positions - text_starts) % stride
        starts = np.union1d(
            aligned_starts, np.maximum(aligned_starts - stride, text_starts)
        )
        ends = np.minimum(starts + 2 * stride, self.first[self.text_of[starts] + 1])
        meets_threshold = (
            np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
            >= min_count
        )
        return zip(starts[meets_threshold].tolist(), ends[meets_threshold].tolist())

    def byte_range(self, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of a span of shingles, relative to the start of its text."""
        words = self._words
        text_offset = self._words.offsets[self.text_of[start]]
        last_word = self._starts[end - 1] + SHINGLE_WORDS - 1
        return (
            words.starts[self._starts[start]] - text_offset,
            words.ends[last_word] - text_offset,
        )


class _LshIndex:
    """An LSH index that maps MinHash band keys to template ids."""

    def __init__(
        self,
        templates: Mapping[int, np.ndarray],
        window_size: int,
        min_containment: float,
        miss_probability: float,
    ):
        self.smallest = min(map(len, templates.values()))
        num_bands = compute_num_bands(
            self.smallest, window_size, min_containment, miss_probability
        )
        self._seeds = mix64(
            np.arange(1, num_bands * ROWS_PER_BAND + 1, dtype=np.uint64)
        ).astype(np.uint32)
        keys = np.concatenate(
            [self._band_keys(shingles) for shingles in templates.values()]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._templates = np.repeat(list(templates), num_bands)[order]

    def candidates(self, shingles: np.ndarray) -> set[int]:
        keys = self._band_keys(shingles)
        starts = np.searchsorted(self._keys, keys)
        is_hit = self._keys.take(starts, mode="clip") == keys
        ranges = zip(
            starts[is_hit].tolist(),
            np.searchsorted(self._keys, keys[is_hit], "right").tolist(),
        )
        return set(
            self._templates[
                [i for start, end in ranges for i in range(start, end)]
            ].tolist()
        )

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        hashes = (shingles.astype(np.uint32)[:, None] ^ self._seeds) * np.uint32(
            0x9E3779B1
        )
        signature = (
            ((hashes ^ (hashes >> 15)) * (self._seeds | 1))
            .min(axis=0)
            .reshape(ROWS_PER_BAND, -1)
        )
        keys = np.arange(signature.shape[1], dtype=np.uint64)
        for row in signature:
            keys = combine_hashes(keys, row)
        return keys


class TemplateIndex:
    """License templates bucketed by window stride, with one LSH index per bucket. A window is two strides long."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_containment: float,
        miss_probability: float,
    ):
        if (
            len(templates) > MAX_TEMPLATES
            or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
        ):
            raise ValueError(
                f"at most {MAX_TEMPLATES} templates with {MAX_TEMPLATE_CHARS} characters in all"
            )
        shingles = _Shingles(
            pa.array([template.text for template in templates], pa.string())
        )
        self._licenses = [template.license for template in templates]
        self._min_containment = min_containment
        self._known = np.unique(shingles.hashes)
        self._sets = []
        self._bands = {}
        buckets = defaultdict(dict)
        for template_id, (start, end) in enumerate(
            zip(shingles.first, shingles.first[1:])
        ):
            if start == end:
                raise ValueError(
                    f"a template needs {SHINGLE_WORDS} words: {templates[template_id].text!r}"
                )
            stride = 1 << math.ceil(math.log2(_MAX_SPAN_RATIO * (end - start)))
            buckets[stride][template_id] = np.unique(shingles.hashes[start:end])
            self._sets.append(set(buckets[stride][template_id].tolist()))
        for stride, bucket in buckets.items():
            self._bands[stride] = _LshIndex(
                bucket, 2 * stride, min_containment, miss_probability
            )

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        shingles = _Shingles(texts)
        results = [[] for _ in range(len(texts))]
        for match in sorted(
            self._best_in_place(shingles),
            key=lambda match: (match.start, match.template),
        ):
            span = shingles.byte_range(match.start, match.end)
            results[shingles.text_of[match.start]].append(
                (self._licenses[match.template], match.containment, *span)
            )
        return results

    def _best_in_place(self, shingles: _Shingles) -> Iterator[_Match]:
        def sort_key(match: _Match) -> tuple:
            return (
                -match.containment,
                -len(self._sets[match.template]),
                match.end - match.start,
                match,
            )

        covered = np.zeros(len(shingles.hashes), bool)
        for match in sorted(set(self._verified(shingles)), key=sort_key):
            if covered[match.start : match.end].mean() < 0.5:
                covered[match.start : match.end] = True
                yield match

    def _verified(self, shingles: _Shingles) -> Iterator[_Match]:
        hit_positions = np.flatnonzero(pc.is_in(shingles.hashes, pa.array(self._known)))
        for stride, index in self._bands.items():
            # Windows with too few template shingles cannot match, so skip computing their MinHash signatures.
            for start, end in shingles.windows_with(
                hit_positions, int(self._min_containment * index.smallest), stride
            ):
                window = shingles.hashes[start:end]
                window_hashes = window.tolist()
                for template_id in index.candidates(window):
                    overlap = self._sets[template_id].intersection(window_hashes)
                    if (
                        containment := len(overlap) / len(self._sets[template_id])
                    ) >= self._min_containment:
                        length, offset = min(
                            _find_covering_spans(window_hashes, overlap)
                        )
                        yield _Match(
                            template_id,
                            containment,
                            start + offset,
                            start + offset + length,
                        )


def _find_covering_spans(
    values: list[int], targets: set[int]
) -> Iterable[tuple[int, int]]:
    """Yield ``(length, start)`` for spans of ``values`` that contain all ``targets``, including the shortest span."""
    positions = [i for i, value in enumerate(values) if value in targets]
    counts, left = Counter(), 0
    for position in positions:
        counts[values[position]] += 1
        while counts[values[positions[left]]] > 1:
            counts[values[positions[left]]] -= 1
            left += 1
        if len(counts) == len(targets):
            yield position + 1 - positions[left], positions[left]
