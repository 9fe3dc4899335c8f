"""Helpers for selecting, labelling, unioning and unpivoting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, explode, lit


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``column_mapping``, in order, and rename them to the mapped names."""
    return df.select(*column_mapping).toDF(*column_mapping.values())


def prepend_label_column(df: DataFrame, name: str, value: str | int = "") -> DataFrame:
    """Prepend a literal column. Its name may be arbitrary text."""
    return df.select(lit(value).alias(name), "*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    dfs: Mapping[str | int, DataFrame], label_column: str
) -> DataFrame:
    """Union the DataFrames by column name, prepending each one's mapping key as ``label_column``."""
    return union_by_name(
        prepend_label_column(df, label_column, label) for label, df in dfs.items()
    )


def combine_scalars(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with distinct column names into one row, without a join."""
    unioned_df = union_by_name(dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def unpivot_measures(df: DataFrame, measures: Mapping[str | int, Column]) -> DataFrame:
    """Unpivot the non-null values of each measure into ``measure`` and ``value`` rows in a single scan.

    Each measure also gets a placeholder row with a null value, which aggregates ignore, so that a measure with no
    values still forms a group.
    """
    values_df = (
        df.select(
            explode(
                create_map(
                    *(item for name in measures for item in (lit(name), measures[name]))
                )
            )
        )
        .toDF("measure", "value")
        .filter("value IS NOT NULL")
    )
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(measures))).alias("measure")
    )
    return union_by_name([values_df, placeholders_df])
