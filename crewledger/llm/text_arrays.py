"""Vectorized operations on batches of texts stored as flat arrays, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 128

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices of about ``slice_bytes`` bytes each. A text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    slice_starts = np.flatnonzero(
        mark_run_starts((np.cumsum(sizes) - sizes) // slice_bytes)
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first value and wherever a value differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the prefix sums of ``lengths``, with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, dtype)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sum_ranges(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets. Empty ranges sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def mark_covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hashes into one. The result depends on argument order."""
    return mix64(left * np.uint64(0x9E3779B97F4A7C15) + right)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and 64-bit byte offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offset. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def is_byte_in(data: bytes, members: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that are in ``members``."""
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


class Words:
    """A batch of texts tokenized into words (maximal runs of non-separator bytes), indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words in ``[first[t], first[t + 1])``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ):
        self.data, self.offsets = flatten(texts)
        self.separators = separators
        if lower:
            self.data = self.data.lower()
        is_word_byte = ~is_byte_in(self.data, separators)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encoded(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        word_bytes = self.data.translate(None, self.separators)
        return to_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word.

        Hashing is vectorized eight bytes at a time. The few words longer than 32 bytes are hashed individually.
        """
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            blocks = uint64_view[
                self.starts[long_words] + offset
            ] & _LOW_BYTE_MASKS.take(lengths[long_words] - offset, mode="clip")
            hashes[long_words] = combine_hashes(hashes[long_words], blocks)
            long_words = long_words[lengths[long_words] > offset + 8]
        for word_index in long_words:
            hashes[word_index] = xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        end_rows = self.text_of[width - 1 :]
        return np.flatnonzero(self.text_of[: len(end_rows)] == end_rows)
