"""Batch tokenization that matches the underlying library exactly, with a cache to avoid re-encoding words.

Text is split into pre-tokens before each space or newline that follows a visible character, and before each period
or comma that follows a letter from a to z. No token crosses these boundaries, so a text's token ids are the
concatenation of its pre-tokens' ids, and most pre-tokens are cache hits.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel
from xxhash import xxh3_128_hexdigest

from crewledger.llm.text_arrays import (
    to_binary_array,
    flatten,
    lengths_to_offsets,
    iter_slices,
)

# Larger batches contain more duplicate pre-tokens, so they need fewer lookups.
TOKENIZE_BATCH_BYTES = 4 << 20
MAX_CACHE_ENTRIES = 500_000
MAX_CACHED_LENGTH = 48

# Non-ASCII characters that a tokenizer may merge with a following space: Unicode whitespace and SentencePiece's
# space marker.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
]
_PROBE_TEXT = (
    "One of the  words.\nIt's 12 345,\n\n 6 km; \tand  (so) on…\r\n  in the end "
)
_PLAIN_WORD_PATTERN = re.compile(" [A-Za-zÀ-ÖØ-öø-ž]+")
# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# This process's most recently used encoder, keyed by the digest of its tokenizer file.
_encoder_cache: dict[str, CachingEncoder] = {}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A ``tokenizers`` file (``.json``) or SentencePiece model, read once and broadcast to the executors.

    No BOS, EOS or other special tokens are added, and truncation and padding are disabled. Tokenizers whose tokens
    cross pre-token boundaries are rejected.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_bytes()
        self._library = (
            _TokenizersBackend if str(path).endswith(".json") else _SentencePieceBackend
        )
        backend = self._library(content)
        if (
            CachingEncoder(backend).encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != backend.probe_ids
        ):
            raise ValueError(
                f"{path} does not encode a text as the sequence of its words"
            )
        self.size = backend.size
        self._digest = xxh3_128_hexdigest(content)
        self._content = spark.sparkContext.broadcast(content)

    def encoder(self) -> CachingEncoder:
        """Return this worker's encoder, whose cache is reused across tasks."""
        if self._digest not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self._digest] = CachingEncoder(
                self._library(self._content.value)
            )
        return _encoder_cache[self._digest]


class CachingEncoder:
    """Encoder with a bounded LFU cache of short pre-tokens. On overflow, it evicts down to 75% of capacity."""

    def __init__(
        self,
        backend: _TokenizersBackend | _SentencePieceBackend,
        capacity: int = MAX_CACHE_ENTRIES,
    ):
        self._library, self.capacity = backend, capacity
        self._keys = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    @property
    def cached(self) -> int:
        return len(self._keys)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offset into it. Null text has no pre-tokens."""
        data, offsets = flatten(texts)
        if self._library.leading_space:
            is_non_empty = np.diff(offsets) > 0
            data = np.insert(
                np.frombuffer(data, np.uint8), offsets[:-1][is_non_empty], ord(" ")
            ).tobytes()
            offsets = offsets + lengths_to_offsets(is_non_empty)
        is_boundary = _mark_pre_token_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def lookup(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token. The input must not contain duplicates."""
        input_indices = (
            pc.index_in(self._keys, value_set=pre_tokens).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        take_indices = np.full(len(pre_tokens), -1)
        take_indices[input_indices[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))
        new_keys = pre_tokens.take(misses)
        ids = pa.concat_arrays(
            [
                self._ids.take(hits),
                *(self._encode_anew(new_keys[rows]) for rows in iter_slices(new_keys)),
            ]
        )
        self._remember(new_keys, ids[len(hits) :])
        return ids.take(take_indices)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset, appending ``end_id`` to each text if given."""
        pre_tokens, text_offsets = self.split(texts)
        encoded = pre_tokens.dictionary_encode()
        id_lists = self.lookup(encoded.dictionary).take(encoded.indices)
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()[text_offsets].astype(np.int64)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_anew(self, keys: pa.Array) -> pa.ListArray:
        ids = self._library.encode(
            [
                key.decode(errors="replace")
                for key in keys.to_numpy(zero_copy_only=False)
            ]
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, ids), np.int32, len(ids)), np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1])
        )

    def _remember(self, keys: pa.Array, ids: pa.ListArray) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(keys).to_numpy() <= MAX_CACHED_LENGTH
        )
        self._keys = pa.concat_arrays([keys.take(cacheable), self._keys])
        self._ids = pa.concat_arrays([ids.take(cacheable), self._ids])
        self._uses = np.concatenate([np.zeros(len(cacheable), np.int32), self._uses])
        if self.cached > self.capacity:
            retained = np.sort(
                np.argsort(-self._uses, kind="stable")[: self.capacity * 3 // 4]
            )
            self._keys, self._ids, self._uses = (
                self._keys.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )


class _TokenizersBackend:
    """Hugging Face backend. With a byte-level tokenizer, plain words need no preprocessing and go to the model directly."""

    leading_space = False

    def __init__(self, content: bytes):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.size = tokenizer.get_vocab_size()
        self.probe_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._takes_plain_words = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and not any(
                token.content.strip().isalpha()
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        return [
            (
                [token.id for token in tokenize(_to_byte_alphabet(pre_token))]
                if self._takes_plain_words and _PLAIN_WORD_PATTERN.fullmatch(pre_token)
                else encode(pre_token, add_special_tokens=False).ids
            )
            for pre_token in pre_tokens
        ]


class _SentencePieceBackend:
    """SentencePiece backend. The library prepends a space to every input, but only the full text should get one, so
    each pre-token is encoded with a newline prefix whose ids are then stripped."""

    def __init__(self, content: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=content)
        self.size = processor.get_piece_size()
        if any(
            map(
                re.compile("[^▁]▁|\n|[a-z][.,]").search,
                processor.id_to_piece(list(range(self.size))),
            )
        ):
            raise ValueError(
                "the model has pieces that span the cuts between pre-tokens"
            )
        self.probe_ids = processor.encode(_PROBE_TEXT)
        self.leading_space = processor.normalize("a") != "a"
        self._shield_ids = len(processor.encode("\n"))

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        prefixed_ids = self._processor.encode(
            ["\n" + pre_token for pre_token in pre_tokens], num_threads=1
        )
        return [ids[self._shield_ids :] for ids in prefixed_ids]


def _to_byte_alphabet(word: str) -> str:
    if word.isascii():
        return word.replace(" ", _BYTE_ALPHABET[ord(" ")])
    return charmap_decode(word.encode(), "strict", _BYTE_ALPHABET)[0]


def _mark_pre_token_starts(data: bytes) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking the byte offsets where a pre-token starts."""
    values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = values[:-1], values[1:]
    is_space = (after == ord(" ")) | (after == ord("\n"))
    is_punctuation = (after == ord(".")) | (after == ord(","))
    is_boundary[1:-1] = is_space & (before > ord(" ")) | is_punctuation & (
        before >= ord("a")
    ) & (before <= ord("z"))
    ambiguous = np.flatnonzero(is_space & (before >= 0x80)) + 1
    prev_bytes = sum(
        values.take(ambiguous - 1 - i, mode="clip").astype(np.int64) << 8 * i
        for i in range(3)
    )
    utf8_spaces = [
        int.from_bytes(chr(code_point).encode(), "big")
        for code_point in _UNICODE_SPACES
    ]
    is_boundary[
        ambiguous[
            np.isin(prev_bytes, utf8_spaces) | np.isin(prev_bytes & 0xFFFF, utf8_spaces)
        ]
    ] = False
    return is_boundary
