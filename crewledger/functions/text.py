"""String helpers for names, genders, backslash escapes and strict type parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    when,
)

from crewledger.functions.columns import ColumnOrName, as_column

# The export format's null marker and its backslash escape sequences for control characters.
NULL_MARKER = "\\N"
CONTROL_ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "0": "\0", "b": "\b", "Z": "\x1a"}

# Patterns a string must match to be parsed as each type. A plain cast would also accept surrounding whitespace,
# timestamps without a time part, and similar input.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def full_name(
    first: ColumnOrName = "first_name", last: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name with a space; null if either is null."""
    return concat(first, lit(" "), last)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for case-insensitive matching."""
    return lower(trim(text))


def is_gender(code: str, gender: ColumnOrName = "gender") -> Column:
    """Return whether the gender equals ``code``, ignoring case. Uses ``isin`` to allow predicate pushdown."""
    return as_column(gender).isin(code.upper(), code.lower())


def gender_group(gender: ColumnOrName = "gender") -> Column:
    """Normalize the gender to ``F``, ``M`` or ``other``."""
    return (
        when(is_gender("F", gender), "F")
        .when(is_gender("M", gender), "M")
        .otherwise("other")
    )


def decode_field(field: ColumnOrName) -> Column:
    """Unescape one field of a tab-separated export, returning null for the null marker.

    Escapes are processed from left to right. A backslash followed by a character not in ``CONTROL_ESCAPES``
    decodes to that character, and a lone trailing backslash is preserved.
    """
    field = as_column(field)
    # A field cannot contain a raw tab, so a tab plus a letter is a safe placeholder for a decoded backslash or tab.
    # Restore them only after all escapes are processed, so that they are not decoded twice.
    placeholders = {"\\": "\tB", "\t": "\tT"}
    text = field
    for escape_code, character in {"\\": "\\", **CONTROL_ESCAPES}.items():
        text = replace(
            text, lit("\\" + escape_code), lit(placeholders.get(character, character))
        )
    text = regexp_replace(text, r"(?s)\\(.)", "$1")
    for character, placeholder in placeholders.items():
        text = replace(text, lit(placeholder), lit(character))
    return when(~field.contains("\\"), field).when(field != NULL_MARKER, text)


def parse_strict(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as ``data_type``, returning null if it is malformed, invalid or out of range."""
    text = as_column(text)
    if data_type not in _TYPE_PATTERNS:
        return text.try_cast(data_type)
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
