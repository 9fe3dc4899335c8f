"""Detect benchmark questions in a corpus, including variants with different numbers, names or units.

Each text has two representations: verbatim, ignoring case and punctuation, and a template in which numbers, names and
units are replaced by typed placeholders (slots). Token windows of both are hash-joined to those of the benchmark. A
template window matches only if its slots are filled consistently: values repeated in the question are repeated in the
document, and distinct values stay distinct. Everything is implemented with DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    regexp_extract_all,
    rtrim,
    size,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from crewledger.llm.corpus import document_key, select_id_and_text, to_keyed_rows
from crewledger.operators.joins import lookup_join, salted_join
from crewledger.sources.scratch import stage, stage_and_count

# A token is a word, a number, a unit symbol, or a single character of Chinese or Japanese, which do not use spaces.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}"
_TOKEN_PATTERN = (
    r"[\p{L}\p{M}&&[^"
    + _CJK_RANGES
    + r"]]++|\p{N}++(?:[.,]\p{N}++)*+|[%°\p{Sc}"
    + _CJK_RANGES
    + "]"
)

# English words for numbers, and for units of length, mass, volume, time, money and proportion.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".upper().split()
_UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro degree
""".upper().split()
_OTHER_UNITS = "mm cm km inch inches foot feet ft mph mg kg oz lb lbs ml sec hr hrs percent".upper().split()
_UNITS = [*_UNIT_NOUNS, *(f"{noun}S" for noun in _UNIT_NOUNS), *_OTHER_UNITS]

# The corpus is prefiltered with a Bloom filter of the benchmark's windows. The filter has at most this many 64-bit
# rows regardless of benchmark size, so it can be broadcast.
_BLOOM_FILTER_ROWS = 1 << 20


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_tokens: int = 6
) -> DataFrame:
    """Find document windows that match a window of ``benchmark`` (``item_id``, ``text``), verbatim or as a template.

    Returns the document's ``key``, the window's 1-based token ``position`` and its ``width``, the ``item_ids``,
    whether the match is ``verbatim``, and whether its slots are ``consistent``. An item with fewer than ``window``
    tokens must match in full, and one with fewer than ``min_tokens`` or no text is ignored. A window in which more
    than half the tokens are slots is too generic as a template, and can only match verbatim.
    """
    items = stage(
        _tokenize_and_hash(
            benchmark.select(col("item_id").alias("key"), col("text").cast("string"))
        )
    )
    items = items.filter(size("tokens") >= min_tokens).withColumn(
        "width", least(size("tokens"), lit(window))
    )
    widths = sorted(row.width for row in items.select("width").distinct().collect())
    item_windows = stage(
        _encode_slots(_slice_window_tokens(_hash_windows(items)))
        .filter("2 * size(slots) <= width")
        .groupBy("digest", col("slots").alias("item_slots"))
        .agg(collect_set("key").alias("item_ids"))
    )
    candidates = stage(
        _slice_window_tokens(
            _apply_bloom_filter(_build_document_windows(docs, widths), item_windows)
        )
    )
    return salted_join(
        _encode_slots(candidates), item_windows, ["digest"], skewed_like=candidates
    ).select(
        "key",
        "position",
        "width",
        "item_ids",
        "verbatim",
        expr("slots = item_slots AS consistent"),
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_tokens: int = 6
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the sorted matching ``item_ids``, and window counts.

    A document is contaminated if ``find_matching_windows`` finds a consistent match in it. The counts are the number
    of positions where a window matches verbatim, only with different slot values, or only with inconsistent ones.
    Texts are searched in full. Null and empty texts are clean, as is every document if the benchmark is empty. Rows
    with null or duplicate ids and duplicate rows are each evaluated on their own text, and empty input returns no
    rows. An item with a null id flags a document but is not listed. Only ``doc_id`` and ``text`` are read.
    """

    def count_positions(condition: str) -> Column:
        return expr(f"bigint(size(collect_set(position) FILTER (WHERE {condition})))")

    counts = {
        "n_verbatim_windows": count_positions("verbatim"),
        "n_reparameterised_windows": count_positions("consistent")
        - count_positions("verbatim"),
        "n_inconsistent_windows": count_positions("true")
        - count_positions("consistent"),
    }
    match_summary = (
        find_matching_windows(docs, benchmark, window, min_tokens)
        .groupBy("key")
        .agg(
            bool_or("consistent").alias("contaminated"),
            expr(
                "array_sort(array_distinct(flatten(collect_set(item_ids) FILTER (WHERE consistent)))) AS item_ids"
            ),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    return (
        salted_join(stage(docs.select(document_key())), match_summary, ["key"], "left")
        .select(
            "key.doc_id",
            "contaminated",
            coalesce("item_ids", array()).alias("item_ids"),
            *counts,
        )
        .fillna({"contaminated": False, **dict.fromkeys(counts, 0)})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_tokens: int = 6
) -> DataFrame:
    """Drop the rows that ``build_contamination_report`` would flag, returning the rest unchanged with all columns."""
    matches = find_matching_windows(docs, benchmark, window, min_tokens)
    contaminated_keys, key_count = stage_and_count(
        matches.filter("consistent").select("key").distinct()
    )
    return lookup_join(
        to_keyed_rows(docs), contaminated_keys, ["key"], "left_anti", key_count
    ).select("row.*")


def get_slot_type(token: Column, upper_token: Column) -> Column:
    """Return the slot type of a token, given the token and its uppercase form; null for an ordinary word.

    Any capitalized word is treated as a name. The rule needs no context, so a passage produces the same template
    wherever it appears.
    """
    type_from_pattern = (
        when(token.rlike(r"^\p{Lu}\p{Ll}"), "<name>")
        .when(token.rlike(r"^\p{N}"), "<number>")
        .when(token.rlike(r"^[%°\p{Sc}]"), "<unit>")
    )
    starts_with_ascii_lowercase = token.between("a", "{")
    return (
        when(upper_token.isin(_NUMBER_WORDS), "<number>")
        .when(upper_token.isin(_UNITS), "<unit>")
        .when(~starts_with_ascii_lowercase, type_from_pattern)
    )


def _tokenize_and_hash(texts: DataFrame) -> DataFrame:
    """Split each text into ``tokens`` and hash them in both the ``literal`` and ``template`` representations."""
    return (
        texts.select(
            "key",
            regexp_extract_all(coalesce("text", lit("")), lit(_TOKEN_PATTERN), 0).alias(
                "tokens"
            ),
        )
        .withColumn("folded", transform("tokens", lambda token: upper(token)))
        .select(
            "key",
            "tokens",
            transform("folded", lambda upper_token: xxhash64(upper_token)).alias(
                "literal"
            ),
            zip_with(
                "tokens",
                "folded",
                lambda token, upper_token: xxhash64(
                    coalesce(get_slot_type(token, upper_token), upper_token)
                ),
            ).alias("template"),
        )
    )


def _build_document_windows(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    tokenized = _tokenize_and_hash(
        select_id_and_text(docs).select(document_key(), "text")
    )
    return _hash_windows(
        tokenized.withColumn("width", explode(lit(list(widths)).cast("array<int>")))
    )


def _hash_windows(tokenized: DataFrame) -> DataFrame:
    """Return one row per window and representation, with its ``digest``. Tokens are passed through, not yet copied."""
    positions = when(
        expr("size(tokens) >= width"), expr("sequence(1, size(tokens) - width + 1)")
    )
    return (
        tokenized.withColumn("verbatim", explode(lit([True, False])))
        .withColumn("position", explode(positions))
        .withColumn(
            "digest",
            expr(
                "xxhash64(verbatim, slice(if(verbatim, literal, template), position, width))"
            ),
        )
    )


def _apply_bloom_filter(windows: DataFrame, wanted: DataFrame) -> DataFrame:
    bucket = expr(f"digest & {_BLOOM_FILTER_ROWS - 1}")
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(digest, 58)))")
    bloom_filter = wanted.groupBy(bucket.alias("filter_row")).agg(
        bit_or(bit_mask).alias("bits")
    )
    return windows.join(
        broadcast(bloom_filter),
        (bucket == col("filter_row")) & (bit_mask.bitwiseAND(col("bits")) != 0),
    )


def _slice_window_tokens(windows: DataFrame) -> DataFrame:
    window_tokens = F.slice("tokens", "position", "width").alias("tokens")
    return windows.select(
        "key", "position", "width", "verbatim", "digest", window_tokens
    )


def _encode_slots(windows: DataFrame) -> DataFrame:
    """Replace a window's tokens with ``slots``, encoding each as the position of the first slot with the same value."""
    slot_tokens = F.filter(
        "tokens",
        lambda token: ~col("verbatim") & get_slot_type(token, upper(token)).isNotNull(),
    )
    return (
        windows.withColumn("fillers", transform(slot_tokens, _normalize_slot_value))
        .withColumn(
            "slots",
            expr("transform(fillers, filler -> array_position(fillers, filler))"),
        )
        .drop("tokens", "fillers")
    )


def _normalize_slot_value(token: Column) -> Column:
    """Uppercase the token, stripping the trailing "S" from units so that singular and plural compare equal."""
    upper_token = upper(token)
    return when(upper_token.isin(_UNITS), rtrim(upper_token, lit("S"))).otherwise(
        upper_token
    )
