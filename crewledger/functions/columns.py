"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def any_condition(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns a false literal if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def quoted(*parts: str) -> str:
    """Backtick-quote an identifier, or each part of a qualified identifier, for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
