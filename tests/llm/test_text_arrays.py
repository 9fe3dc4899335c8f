from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm.text_arrays import ROW_BYTES, Words, iter_slices
from tests.llm.corpora import words_of

TEXTS = st.lists(st.none() | st.text("ab\0é \n\x0b\x1c\xa0", max_size=30), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_windows_do_not_cross_text_boundaries(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = list(map(words_of, texts))
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert [
        actual[start:end] for start, end in zip(words.first, words.first[1:])
    ] == expected
    assert len(words.window_starts(3)) == sum(
        max(len(text_words) - 2, 0) for text_words in expected
    )


def test_word_hash_depends_on_every_byte_and_ignores_context():
    variants = {
        filler * position + replacement + filler * (length - position)
        for length in range(40)
        for position in range(length + 1)
        for filler, replacement in ("aa", "ab", "a\0", "\0\0", "\0a")
    }
    separate_hashes, joined_hashes = (
        Words(pa.array(texts)).hashes().tolist()
        for texts in (list(variants), [" ".join(variants)])
    )
    assert separate_hashes == joined_hashes and len(set(separate_hashes)) == len(
        variants
    )


def test_slices_are_bounded_for_empty_texts_and_do_not_split_long_texts():
    texts = pa.array([None] * 5 + ["x" * 10_000, ""], pa.string())
    assert [
        (row_slice.start, row_slice.stop)
        for row_slice in iter_slices(texts, 3 * ROW_BYTES)
    ] == [(0, 3), (3, 6), (6, 7)]
    assert list(iter_slices(texts[:0])) == []
