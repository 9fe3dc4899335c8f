"""Rounding and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from crewledger.functions.columns import ColumnOrName, as_column

DECIMAL_SCALE = 10
DECIMAL_TYPE = f"decimal(30,{DECIMAL_SCALE})"


def round_half_up(value: ColumnOrName, places: int) -> Column:
    """Round half away from zero and return a decimal.

    The value is first cast to ten decimal places. This removes floating-point representation error, so the
    double nearest to 30.0015 rounds up just as the exact value would.
    """
    return F.round(as_column(value).cast(DECIMAL_TYPE), places)


def pct_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the signed change from ``base`` to ``value`` as a percentage of ``|base|``; null if ``base`` is zero."""
    base = as_column(base).cast("double")
    return try_divide((as_column(value) - base) * 100, F.abs(base))


def pct_difference(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the symmetric percentage difference of two values relative to their mean; null if the mean is zero."""
    first = as_column(first).cast("double")
    second = as_column(second)
    return F.abs(try_divide((first - second) * 200, first + second))
