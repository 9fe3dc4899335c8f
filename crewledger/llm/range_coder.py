"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions: the frequencies of all ids so far (order 0),
the id that tends to follow the previous one (order 1), and the id that tends to follow the previous two (order 2).
The weights are learned from each predictor's hit rate in the same mixer context. Every block starts from the same
initial model and uses only integer arithmetic, so it decodes independently and identically on every machine.

A block is split into lanes of consecutive ids that advance in lockstep. The lanes share the model but each has its own
coding interval, so a step is a few vectorized operations over thousands of ids.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

from crewledger.llm.text_arrays import lengths_to_offsets

MAX_VOCABULARY_SIZE = 1 << 19

_IDS_PER_LANE = 512
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 7
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_ORDER2_CONTEXTS = 1 << 18
_CONFIDENCE_BITS = 3
_CONFIDENCE_LEVELS = 1 << _CONFIDENCE_BITS
_REFRESH_STEPS = (1, 3, 9, 27, 81, 243)
# A lane's code is a base-2**32 number. Renormalization adds a digit whenever the interval width drops below the threshold.
_DIGIT_BITS = 32
_RENORMALIZE_THRESHOLD = 1 << 31


def encode_ids(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode token ids as a header of per-lane digit counts, followed by the digits."""
    steps, lanes = _compute_lane_shape(len(ids))
    ids_by_step = np.ascontiguousarray(
        np.pad(ids, (0, steps * lanes - len(ids))).reshape(lanes, steps).T
    )
    model = _MixtureModel(vocabulary_size, lanes)
    low = np.zeros(lanes, np.int64)
    width = np.full(lanes, 1 << _DIGIT_BITS)
    digits = np.zeros((steps + 1, lanes), np.int64)
    write_pos = np.zeros(lanes, np.int64)
    for step in range(steps):
        model.predict()
        start, size = model.observe(ids_by_step[step].astype(np.int64))
        scale = width >> _TOTAL_BITS
        low += scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < _RENORMALIZE_THRESHOLD)
        digits[write_pos[renorm_lanes], renorm_lanes] = low[renorm_lanes]
        write_pos[renorm_lanes] += 1
        low[renorm_lanes] = 0
        width[renorm_lanes] <<= _DIGIT_BITS
    digits[write_pos, np.arange(lanes)] = low
    # A digit may have overflowed 32 bits, so propagate the carry into the previous digit.
    digits = digits[: write_pos.max() + 1]
    for pos in range(len(digits) - 1, 0, -1):
        digits[pos - 1] += digits[pos] >> _DIGIT_BITS
    is_used = np.arange(len(digits)) <= write_pos[:, None]
    return (write_pos + 1).astype("<u2").tobytes() + digits.T[is_used].astype(
        "<u4"
    ).tobytes()


def decode_ids(encoded: bytes, count: int, vocabulary_size: int) -> np.ndarray:
    """Decode ``count`` token ids from the output of ``encode_ids``."""
    steps, lanes = _compute_lane_shape(count)
    digits = np.frombuffer(encoded[2 * lanes :], "<u4").astype(np.int64)
    read_pos = lengths_to_offsets(
        np.frombuffer(encoded, "<u2", lanes).astype(np.int64)
    )[:-1]
    model = _MixtureModel(vocabulary_size, lanes)
    code_offset = digits[read_pos]
    width = np.full(lanes, 1 << _DIGIT_BITS)
    ids_by_step = np.empty((steps, lanes), "<u4")
    for step in range(steps):
        model.predict()
        scale = width >> _TOTAL_BITS
        ids_by_step[step] = ids = model.ids_at(code_offset // scale)
        start, size = model.observe(ids)
        code_offset -= scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < _RENORMALIZE_THRESHOLD)
        read_pos[renorm_lanes] += 1
        code_offset[renorm_lanes] = (code_offset[renorm_lanes] << _DIGIT_BITS) | digits[
            read_pos[renorm_lanes]
        ]
        width[renorm_lanes] <<= _DIGIT_BITS
    return ids_by_step.T.ravel()[:count]


def _compute_lane_shape(count: int) -> tuple[int, int]:
    steps = min(_IDS_PER_LANE, isqrt(count) + 1)
    return steps, max(1, -(-count // steps))


class _ContextPredictor:
    """Tracks a predicted next id and a confidence counter for each context.

    A hit increments the counter and a miss halves it. The prediction is replaced only when the counter is zero.
    """

    _NEXT = np.array(
        [
            [level // 2, min(level + 1, _CONFIDENCE_LEVELS - 1)]
            for level in range(_CONFIDENCE_LEVELS)
        ],
        np.int32,
    )

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        entries = self._entries.take(contexts)
        self._contexts = contexts
        self.expected, self.confidence = entries >> _CONFIDENCE_BITS, entries & (
            _CONFIDENCE_LEVELS - 1
        )

    def observe(self, ids: np.ndarray) -> np.ndarray:
        """Update the predictor and return a per-lane hit mask. If lanes share a context, the last write wins."""
        hit = self.expected == ids
        next_expected = self.expected + (ids - self.expected) * (self.confidence == 0)
        self._entries[self._contexts] = (
            next_expected << _CONFIDENCE_BITS
        ) | self._NEXT.take(2 * self.confidence + hit)
        return hit


class _MixtureModel:
    """The mixture distribution of each lane's next id, represented as intervals within ``2 ** _TOTAL_BITS``.

    An id's interval size is its weighted order-0 frequency plus the weight of each higher order that predicts it.
    Weights are selected by mixer context (``_situation``): the two confidences, and whether the two orders agree.
    """

    def __init__(self, vocabulary_size: int, lanes: int):
        self._order1 = _ContextPredictor(vocabulary_size)
        self._order2 = _ContextPredictor(_ORDER2_CONTEXTS)
        self._last = self._before_last = np.zeros(lanes, np.int64)
        self._id_counts = np.zeros(vocabulary_size, np.int64)
        # Hit counts per mixer context: neither order, only order 1, only order 2, or both.
        self._outcome_counts = np.zeros((2 * _CONFIDENCE_LEVELS**2, 4), np.int64)
        self._new_ids = []
        self._new_outcomes = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(
            (self._before_last * 0x9E3779B1 + self._last) & (_ORDER2_CONTEXTS - 1)
        )
        self._situation = (
            order1.confidence * _CONFIDENCE_LEVELS + order2.confidence
        ) * 2 + (order1.expected == order2.expected)
        mixer_context = self._situation.astype(np.int64)
        self._weights = [
            weights.take(mixer_context) for weights in self._weights_by_situation
        ]

    def ids_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target cumulative frequency.

        Subtracting the order-1 and order-2 contributions reduces this to an order-0 lookup.
        """
        targets = targets.astype(np.int32)
        (weight0, weight1, weight2), expected1, expected2 = (
            self._weights,
            self._order1.expected,
            self._order2.expected,
        )
        offset1 = (
            targets
            - weight0 * self._starts.take(expected1)
            - weight2 * (expected2 < expected1)
        )
        offset2 = (
            targets
            - weight0 * self._starts.take(expected2)
            - weight1 * (expected1 <= expected2)
        )
        targets -= np.minimum(offset1 * (offset1 > 0), weight1) + np.minimum(
            offset2 * (offset2 > 0), weight2
        )
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        return self._id_at.take(targets // weight0).astype(np.int64)

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size of each observed id, and update the model for the next step."""
        (weight0, weight1, weight2), order1, order2 = (
            self._weights,
            self._order1,
            self._order2,
        )
        observed = ids.astype(np.int32)
        hit1 = order1.observe(observed)
        hit2 = order2.observe(observed)
        start = (
            weight0 * self._starts.take(ids)
            + weight1 * (order1.expected < observed)
            + weight2 * (order2.expected < observed)
        )
        size = weight0 * self._sizes.take(ids) + weight1 * hit1 + weight2 * hit2
        self._before_last, self._last = self._last, ids
        self._steps += 1
        if self._steps <= _REFRESH_STEPS[-1]:
            self._new_ids.append(ids)
            self._new_outcomes.append((self._situation * 2 + hit2) * 2 + hit1)
        if self._steps in _REFRESH_STEPS:
            self._refresh()
        return start, size

    def _refresh(self) -> None:
        """Recompute frequencies and weights from the counts. Called each time the number of observations triples."""
        for counts, pending in (
            (self._id_counts, self._new_ids),
            (self._outcome_counts.ravel(), self._new_outcomes),
        ):
            if pending:
                counts += np.bincount(np.concatenate(pending), minlength=len(counts))
                pending.clear()
        smoothed = 256 * self._id_counts + 1
        self._sizes = (
            1 + smoothed * ((1 << _FREQUENCY_BITS) - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self._starts, self._id_at = lengths_to_offsets(self._sizes, np.int32), None
        _, order1_hits, order2_hits, both_hits = self._outcome_counts.T
        total = self._outcome_counts.sum(axis=1) + 1
        weight1, weight2 = (
            ((hits + both_hits // 2) << _WEIGHT_BITS) // total
            for hits in (order1_hits, order2_hits)
        )
        weights = [
            (1 << _WEIGHT_BITS) - weight1 - weight2,
            weight1 << _FREQUENCY_BITS,
            weight2 << _FREQUENCY_BITS,
        ]
        self._weights_by_situation = np.array(weights, np.int32)
