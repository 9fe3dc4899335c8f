"""Exact medians, percentiles and ranks for groups of any size.

Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This module instead counts rows
per value, with partial aggregation before the shuffle, and assigns the values to narrow buckets. Only the bucket totals
go to a single task per group. They identify the buckets containing the requested ranks, and only those are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when

from crewledger.functions.columns import quoted
from crewledger.operators.reshape import unpivot_measures

# Buckets per factor of e in magnitude: at 128, a bucket's width is 0.8% of its values. Ratios have far higher
# cardinality than amounts, so they need finer buckets.
AMOUNT_BUCKETS = 128
RATIO_BUCKETS = 4096
# For 32-bit integers, this width limit caps both the distinct values per bucket and the buckets per group
# at about 70,000.
_MAX_BUCKET_WIDTH = 65536

# In the output of ``compute_value_ranks``, the number of non-null values that sort before the row's value.
_VALUES_BEFORE_SQL = "(rows_before - (row_count - value_count))"


def compute_value_ranks(
    df: DataFrame,
    column: str,
    group_by: Sequence[str] = (),
    weight: str | None = None,
    wanted: str = "true",
    bands: int = AMOUNT_BUCKETS,
) -> DataFrame:
    """Return one row per group and distinct ``value`` of a numeric column, including null.

    ``frequency`` is the number of rows with the value and ``rows_before`` the number that sort before it, nulls
    first. ``row_count``, ``value_count`` (excluding nulls), ``mean`` and sample ``stddev`` describe the whole group.
    ``weight`` optionally names a column of frequency weights.

    ``wanted`` is a SQL predicate on the four counts that tests whether a range of rows contains a position of interest,
    such as ``build_percentile_filter(0.5)``. It is applied to whole buckets first, so pruned buckets are never sorted.
    """
    linear_bucket_sql = f"rint(double(value) / {_MAX_BUCKET_WIDTH})"
    log_bucket_sql = f"floor(nanvl(signum(value) * log1p(abs(double(value))), double('inf')) * {bands})"
    bucket_key_sql = ", ".join(
        [
            *map(quoted, group_by),
            f"{log_bucket_sql} AS _magnitude",
            f"floor({linear_bucket_sql}) AS _step",
        ]
    )
    counts_df = (
        df.groupBy(*group_by, col(column).alias("value"))
        .agg(F.sum(weight or lit(1)).alias("frequency"))
        # Nulls compare as equal inside a struct, so groups with null keys survive the join below.
        .selectExpr(f"struct({bucket_key_sql}) AS _band", "value", "frequency")
        .repartition("_band")
    )
    selected_buckets_df = (
        _compute_bucket_totals(counts_df, group_by).filter(wanted).drop("frequency")
    )
    return (
        counts_df.join(selected_buckets_df.hint("shuffle_hash"), "_band")
        .selectExpr(
            *(quoted("_band", name) for name in group_by),
            "value",
            "frequency",
            "rows_before + sum(frequency) OVER (PARTITION BY _band ORDER BY value) - frequency AS rows_before",
            *("row_count", "value_count", "mean", "stddev"),
        )
        .filter(wanted)
    )


def build_percentile_filter(*fractions: float) -> str:
    """Build the ``wanted`` predicate for the values adjacent to these percentiles. All-null groups keep their row."""
    predicates = (
        f"{_VALUES_BEFORE_SQL} <= ceil({position_sql}) AND floor({position_sql}) < {_VALUES_BEFORE_SQL} + frequency"
        for position_sql in map(_place, fractions)
    )
    return " OR ".join(["value_count = 0", *predicates])


def summarise_ranks(
    ranks_df: DataFrame,
    group_by: Sequence[str] = (),
    percentiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Aggregate the output of ``compute_value_ranks`` into the columns of ``compute_grouped_stats``.

    The ranks may be complete or already filtered to the percentiles with ``build_percentile_filter``.
    """
    return ranks_df.groupBy(*group_by).agg(
        *(
            expr(f"coalesce(max({name}), 0) AS {name}")
            for name in ("row_count", "value_count")
        ),
        expr("max(mean) AS mean"),
        _compute_percentile(0.5).alias("median"),
        expr("max(stddev) AS stddev"),
        *(
            _compute_percentile(fraction).alias(name)
            for name, fraction in (percentiles or {}).items()
        ),
    )


def compute_grouped_stats(
    df: DataFrame,
    column: str,
    group_by: Sequence[str] = (),
    weight: str | None = None,
    percentiles: Mapping[str, float] | None = None,
    bands: int = AMOUNT_BUCKETS,
) -> DataFrame:
    """Compute a column's ``row_count``, ``value_count``, ``mean``, exact ``median`` and sample ``stddev`` per group.

    Null values are ignored and null keys form groups. Without ``group_by`` the result is always one row.
    ``percentiles`` maps additional output column names to fractions, computed with linear interpolation.
    """
    rank_filter = build_percentile_filter(0.5, *(percentiles or {}).values())
    return summarise_ranks(
        compute_value_ranks(df, column, group_by, weight, rank_filter, bands),
        group_by,
        percentiles,
    )


def compute_subset_stats(
    df: DataFrame, column: str, subsets: Mapping[str, Column]
) -> DataFrame:
    """Return ``compute_grouped_stats`` for each subset, labelled in ``measure``. Subsets may overlap or be empty."""
    measures = {
        name: when(condition, col(column)) for name, condition in subsets.items()
    }
    return compute_grouped_stats(
        unpivot_measures(df, measures), "value", ["measure"]
    ).drop("row_count")


def get_middle_values(ranks_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return each group's middle one or two non-null values, with ``row_position``, from ``compute_value_ranks``."""
    return (
        ranks_df.withColumn(
            "row_position",
            expr("explode(sequence((value_count + 1) div 2, value_count div 2 + 1))"),
        )
        .filter(
            f"value IS NOT NULL AND row_position - {_VALUES_BEFORE_SQL} BETWEEN 1 AND frequency"
        )
        .select(*group_by, "row_position", "value")
    )


def compute_positional_median(
    middle_values_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the median by averaging the output of ``get_middle_values``, which makes it easy to verify by hand."""
    return middle_values_df.groupBy(*group_by).agg(
        avg("value").alias("positional_median")
    )


def _compute_bucket_totals(counts_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute per bucket the same statistics that ``compute_value_ranks`` returns per value.

    For numerical stability with large, closely spaced values, sums of squares are centred on a round number near
    the bucket and then on the group's mean.
    """
    anchor_sql = f"_band._step * {_MAX_BUCKET_WIDTH}D"
    partition_clause = (
        "PARTITION BY " + ", ".join(quoted("_band", name) for name in group_by)
        if group_by
        else ""
    )
    running_window = f"{partition_clause} ORDER BY _band._magnitude, _band._step"
    full_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    sum_of_squares_sql = (
        f"sum(_scatter + _values * pow(_mean - mean, 2)) OVER ({full_window})"
    )
    return (
        counts_df.selectExpr("*", f"value - {anchor_sql} AS _offset")
        .groupBy("_band")
        .agg(
            expr("sum(frequency) AS frequency"),
            expr("sum(if(value IS NULL, 0, frequency)) AS _values"),
            expr("sum(frequency * _offset) AS _offsets"),
            expr("sum(frequency * _offset * _offset) AS _squares"),
            expr("count(value) > 1 AS _varies"),
        )
        .selectExpr(
            "_band",
            "frequency",
            "_values",
            f"{anchor_sql} + try_divide(_offsets, _values) AS _mean",
            "if(_varies, greatest(_squares - _offsets * _offsets / _values, 0), 0) AS _scatter",
            f"sum(frequency) OVER ({running_window}) - frequency AS rows_before",
            f"sum(frequency) OVER ({full_window}) AS row_count",
            f"sum(_values) OVER ({full_window}) AS value_count",
            f"try_divide(sum({anchor_sql} * _values + _offsets) OVER ({full_window}), sum(_values) OVER ({full_window})) AS mean",
        )
        .selectExpr(
            *("_band", "frequency", "rows_before", "row_count", "value_count", "mean"),
            f"sqrt(try_divide({sum_of_squares_sql}, value_count - 1)) AS stddev",
        )
    )


def _place(fraction: float) -> str:
    """Build the SQL for a percentile's 0-based position among the sorted non-null values."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a percentile needs a fraction from 0 to 1, not {fraction}")
    return f"{float(fraction)}D * (value_count - 1)"


def _compute_percentile(fraction: float) -> Column:
    """Linearly interpolate a percentile between the values on either side of its position.

    The value at a given position is the largest one whose first row is at or before that position.
    """
    position_sql = _place(fraction)
    lower_sql, upper_sql = (
        f"max(if({_VALUES_BEFORE_SQL} <= {round_fn}({position_sql}), double(value), NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(
        f"{lower_sql} + ({upper_sql} - {lower_sql}) * max({position_sql} - floor({position_sql}))"
    )
