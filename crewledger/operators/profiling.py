"""Column profiling with exact row, null and distinct counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, expr, isnull, lit, posexplode
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructField

from crewledger.functions.columns import quoted
from crewledger.operators.reshape import union_with_labels

# Any integer with up to this many digits fits in a bigint.
_BIGINT_DIGITS = 18


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its 1-based position and its row, null and distinct non-null counts.

    Each table is scanned once and all columns share one shuffle, with partial aggregation reducing frequent values
    to counts beforehand. Integers, dates and low-precision decimals are compared as numbers, and all other values
    as strings. Columns of an empty table are reported with zero counts.
    """
    spark = next(iter(tables.values())).sparkSession
    columns_by_table = create_map(
        *(lit(item) for name, df in tables.items() for item in (name, df.columns))
    )
    columns_df = (
        spark.range(1, numPartitions=1)
        .select(posexplode(columns_by_table).alias("table_no", "table_name", "names"))
        .select(
            "table_no", "table_name", posexplode("names").alias("place", "column_name")
        )
    )
    cells_df = union_with_labels(
        {index: _unpivot_cells(df) for index, df in enumerate(tables.values())},
        "table_no",
    )
    counts_df = (
        cells_df.groupBy("table_no", "place", "number", "text")
        .agg(count("*").alias("copies"))
        .withColumn("is_null", isnull("number") & isnull("text"))
        .groupBy("table_no", "place")
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(copies) FILTER (WHERE is_null) AS null_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
        )
    )
    return (
        columns_df.join(counts_df, ["table_no", "place"], "left")
        .withColumn("column_position", col("place") + 1)
        .select(
            "table_name",
            "column_name",
            "column_position",
            "row_count",
            "null_count",
            "distinct_count",
        )
        .fillna(0)
        .orderBy("table_name", "column_position")
    )


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with the column index in ``place`` and the value in ``number`` or ``text``."""
    stack_args = ", ".join(
        f"{index}, {_number_and_text_sql(field)}"
        for index, field in enumerate(df.schema)
    )
    return df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (place, number, text)"
    )


def _number_and_text_sql(field: StructField) -> str:
    """Build the SQL for a field's ``number`` and ``text`` values.

    String formatting is expensive, so it is used only for types that cannot be encoded exactly as a bigint.
    """
    column = quoted(field.name)
    data_type = field.dataType
    number_sql = text_sql = "NULL"
    if isinstance(data_type, IntegralType):
        number_sql = column
    elif isinstance(data_type, DateType):
        number_sql = f"unix_date({column})"
    elif isinstance(data_type, DecimalType) and data_type.precision <= _BIGINT_DIGITS:
        number_sql = f"{column} * {10**data_type.scale}"
    else:
        text_sql = column
    return f"bigint({number_sql}), string({text_sql})"
