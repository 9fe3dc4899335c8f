"""Per-line word, symbol and repetition features for a batch of texts."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from crewledger.llm.text_arrays import (
    WHITE_SPACE,
    Words,
    to_binary_array,
    mark_run_starts,
    mark_covered,
    is_byte_in,
    sum_ranges,
)

REPEAT_NGRAM_SIZE = 3
_SYMBOLS = b"#*$%&|<>"
_BYTE_CLASSES = {
    # In UTF-8, each code point has exactly one byte outside 0x80 to 0xBF.
    "chars": bytes(
        byte for byte in range(256) if byte not in WHITE_SPACE and byte >> 6 != 2
    ),
    "symbols": _SYMBOLS,
    "marks": string.punctuation.encode().translate(None, _SYMBOLS),
    "digits": string.digits.encode(),
    "capitals": string.ascii_uppercase.encode(),
}


class Lines:
    """The non-blank lines of a batch of texts, indexed across the batch. Text ``t`` spans ``first[t]:first[t + 1]``.

    ``numbers`` holds each line's zero-based line number within its text, counting blank lines. ``counts`` holds the
    per-line counts of ``words``, non-whitespace ``chars``, ``symbols``, other punctuation ``marks``, ``digits`` and
    ``capitals``. It also holds a ``duplicate`` flag for lines that repeat an earlier line of the same text, and the
    number of ``repeated`` words: those in a word trigram that occurs more than once in the text.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        split_lines = pc.split_pattern(to_binary_array(words.data, words.offsets), "\n")
        word_line_ids = (
            np.searchsorted(np.flatnonzero(is_byte_in(words.data, b"\n")), words.starts)
            + words.text_of
        )
        first_words = np.flatnonzero(mark_run_starts(word_line_ids))
        line_ids = word_line_ids[first_words]
        text_ids = words.text_of[first_words]
        word_offsets = np.append(first_words, len(words))
        byte_offsets = np.append(words.starts[first_words], len(words.data))

        self.first = np.searchsorted(first_words, words.first)
        self.numbers = line_ids - split_lines.offsets.to_numpy()[text_ids]
        self.counts = {
            "words": np.diff(word_offsets),
            "duplicate": pd.Index(
                _encode_pairs(
                    text_ids,
                    _get_dictionary_indices(split_lines.values.dictionary_encode())[
                        line_ids
                    ],
                )
            ).duplicated(),
            "repeated": sum_ranges(_mark_repeated_words(words), word_offsets),
            **{
                name: sum_ranges(is_byte_in(words.data, byte_class), byte_offsets)
                for name, byte_class in _BYTE_CLASSES.items()
            },
        }
        self._last_bytes = np.frombuffer(words.data, np.uint8)[
            words.ends[word_offsets[1:] - 1] - 1
        ].tobytes()

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return sum_ranges(values, self.first)

    def features(self) -> dict[str, np.ndarray]:
        """Return vocabulary-independent features that distinguish content from boilerplate.

        A long line is stronger evidence than a short one, so every feature is scaled by the log of the word count. A
        paragraph is therefore classified mostly by its own features, while a fragment depends more on adjacent lines.
        """
        counts = self.counts
        num_words = counts["words"]
        num_chars = np.maximum(counts["chars"], 1)
        unscaled = {
            "constant": 1,
            "length": np.minimum(np.log2(num_words) / 6, 1),
            "fragment": ~is_byte_in(self._last_bytes, b".?!")
            * np.minimum(5 / num_words, 1),
            "symbols_per_word": np.minimum(2 * counts["symbols"] / num_words, 1),
            "extra_marks_per_word": np.clip(
                (counts["marks"] - 1) / num_words - 0.5, 0, 1
            ),
            "digit_share": counts["digits"] / num_chars,
            "extra_capital_share": np.maximum(counts["capitals"] - 1, 0) / num_chars,
            "duplicate": counts["duplicate"],
            "repeated_share": counts["repeated"] / num_words,
        }
        return {
            name: value * np.log10(1 + num_words) for name, value in unscaled.items()
        }


def _mark_repeated_words(words: Words) -> np.ndarray:
    word_ids = _get_dictionary_indices(words.encoded())
    starts = words.window_starts(REPEAT_NGRAM_SIZE)
    ngram_ids = words.text_of[starts]
    for shift in range(REPEAT_NGRAM_SIZE):
        ngram_ids = _encode_pairs(ngram_ids, word_ids[starts + shift])
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return mark_covered(repeat_starts, repeat_starts + REPEAT_NGRAM_SIZE, len(words))


def _get_dictionary_indices(encoded: pa.DictionaryArray) -> np.ndarray:
    return encoded.indices.to_numpy()


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct ``(left, right)`` pair."""
    return pd.factorize(left * (right.max(initial=0) + 1) + right)[0]
