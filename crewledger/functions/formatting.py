"""Number formatting for reports, available in the DataFrame API and in SQL.

Every formatter rounds half away from zero, includes thousands separators and trailing zeros, never outputs
negative zero, and returns null for null input.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, format_number, lit

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.functions.numbers import DECIMAL_TYPE, DECIMAL_SCALE, round_half_up

REPORT_DECIMAL_PLACES = 3


def format_with_commas(
    value: ColumnOrName, places: int = REPORT_DECIMAL_PLACES
) -> Column:
    """Format ``1234.5`` as ``1,234.500``. Rounds first, because ``format_number`` alone rounds half to even."""
    return format_number(round_half_up(value, places), places)


def to_currency(value: ColumnOrName, places: int = REPORT_DECIMAL_PLACES) -> Column:
    """Format ``-1234.5`` as ``$-1,234.500``."""
    return concat(lit("$"), format_with_commas(value, places))


def to_percent(
    value: ColumnOrName, places: int = REPORT_DECIMAL_PLACES, factor: int = 1
) -> Column:
    """Format ``12.3456`` as ``12.346%``. Pass ``factor=100`` if the value is a fraction."""
    return concat(
        format_with_commas(as_column(value).cast(DECIMAL_TYPE) * factor, places),
        lit("%"),
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Define ``to_currency(x, places)`` and ``to_percent(x, places, factor)`` for SQL in this session.

    Earlier definitions are replaced. These are SQL functions, which Spark inlines into the calling query.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION to_currency(x {DECIMAL_TYPE}, places INT) "
        f"RETURNS STRING RETURN '$' || {_format_with_commas_sql('x')}"
    )
    # Seven digits is the highest precision the factor can have without the product losing any of its ten decimals.
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION to_percent(x {DECIMAL_TYPE}, places INT, factor INT) "
        f"RETURNS STRING RETURN {_format_with_commas_sql('x * CAST(factor AS DECIMAL(7,0))')} || '%'"
    )


def _format_with_commas_sql(value_expr: str) -> str:
    """Build the SQL equivalent of ``format_with_commas``.

    ``round`` requires a constant scale, so there is one CASE branch per scale. When ``places`` is a literal,
    constant folding reduces them to a single branch.
    """
    branches = " ".join(
        f"WHEN places <= {scale} THEN format_number(round({value_expr}, {scale}), {scale})"
        for scale in range(DECIMAL_SCALE)
    )
    return f"CASE {branches} ELSE format_number({value_expr}, places) END"
