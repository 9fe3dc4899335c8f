"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crewledger.llm.tokenizing import get_tokenizer_path

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMNS = "key row others chunk place group rank kept good findings fingerprint n_words digest tokens".split()
_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zü", "an"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text of random pseudo-words, with punctuation and line breaks."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for remaining in range(num_words, 0, -1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = (
            "."
            if remaining == 1
            else rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        )
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts)


def make_edge_case_rows() -> Rows:
    """Return rows with null, empty, short and very long texts, null and extreme ids, and duplicate ids, texts and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two  WORDS\n"),
        (6, generate_text(6, 80)),
        (6, generate_text(6, 80)),
        (6, generate_text(7, 60)),
        (7, generate_text(6, 80)),
        (None, generate_text(8, 70)),
        (None, None),
        (8, generate_text(8, 70)),
        (-(2**63), generate_text(9, 55)),
        (2**63 - 1, "İß ǅ  😀 漢字 \x00\x1c\x85 ▁ <|endoftext|> <s> " * 9),
        (9, generate_text(10, 40_000) + " " + generate_text(9, 55)),
        (10, "x" * 30_000),
        (11, "again " * 3_000),
        (12, "12 345 !!! ###"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, adding ``COLLIDING_COLUMNS`` unless ``clashing`` is false."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    docs_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return docs_df.coalesce(2).withColumns(
        {name: lit(name) for name in COLLIDING_COLUMNS if clashing}
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token ids from encoding the full text directly with the underlying tokenizer library."""
    if name.endswith(".json"):
        return _library(name).encode(text or "", add_special_tokens=False).ids
    return _library(name).encode(text or "")


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@cache
def _library(name: str) -> Tokenizer | SentencePieceProcessor:
    path = get_tokenizer_path(name)
    return (
        Tokenizer.from_file(path)
        if name.endswith(".json")
        else SentencePieceProcessor(model_file=path)
    )
