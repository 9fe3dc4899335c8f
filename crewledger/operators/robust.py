"""Iterative statistics that are robust to outliers.

Both operators pre-aggregate the input to counts per distinct value and iterate over those counts. The iteration
state is one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct

from crewledger.operators.joins import lookup_join
from crewledger.operators.reshape import union_by_name, union_with_labels
from crewledger.operators.statistics import compute_grouped_stats
from crewledger.sources.scratch import IterationScratch, stage, stage_and_count

# A pass over a converged group is a no-op, so several passes can be chained into one plan between checkpoints.
_CHECKPOINT_INTERVAL = 3


def sigma_clip(
    df: DataFrame, column: str, group_by: Sequence[str], sigma: float = 3.0
) -> DataFrame:
    """Iteratively remove values more than ``sigma`` sample standard deviations from their group's mean.

    Returns the ``kept`` and ``removed`` counts, the number of ``passes`` that removed values, and the ``mean`` and
    ``stddev`` of the kept values. The kept values always form a contiguous range, so a group's state is that range
    and its sums. Groups drop out of the iteration once they converge.
    """
    if sigma < 1:
        raise ValueError(
            "below one deviation, a pass could remove every value of a group"
        )
    counts_df = stage(
        df.filter(isnotnull(column))
        .groupBy(*group_by, column)
        .count()
        .select(
            struct(*group_by).alias("_group"),
            col(column).cast("double").alias("value"),
            "count",
        )
    )
    state_df, pending_count = stage_and_count(
        counts_df.groupBy("_group").agg(
            expr("sum(count) AS total"),
            expr("sum(count) AS kept"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("rint(sum(value * count) / sum(count)) AS pivot"),
            expr("0D AS offsets"),
            expr("0D AS squares"),
            expr("0 AS passes"),
            expr("false AS settled"),
            expr("false AS measured"),
        )
    )
    scratch = IterationScratch(df.sparkSession)
    while pending_count:
        clipped_df = state_df.filter("NOT settled")
        with scratch.next():
            for _ in range(_CHECKPOINT_INTERVAL):
                clipped_df = _clip_once(
                    lookup_join(
                        counts_df, clipped_df, ["_group"], at_most=pending_count
                    ),
                    sigma,
                )
            state_df, pending_count = stage_and_count(
                union_by_name([clipped_df, state_df.filter("settled")]), "NOT settled"
            )
    return state_df.selectExpr(
        "_group.*",
        "kept",
        "total - kept AS removed",
        "passes",
        "pivot + offsets / kept AS mean",
        "sqrt(try_divide(greatest(squares - offsets * offsets / kept, 0), kept - 1)) AS stddev",
    )


def median_polish(
    df: DataFrame, column: str, first_factor: str, second_factor: str, num_passes: int
) -> DataFrame:
    """Decompose a column into the additive effects of two factors. Skips rows with a null value or factor.

    Each pass sets the first factor's effects to the exact medians of the residuals left by the second, and then
    vice versa. Returns ``factor``, ``factor_value``, ``headcount`` and ``effect``.
    """
    if num_passes < 1:
        raise ValueError("median polish needs at least one pass")
    counts_df = stage(
        df.dropna(subset=[first_factor, second_factor, column])
        .groupBy(first_factor, second_factor, column)
        .count()
    )
    residuals_df = counts_df.withColumn("residual", col(column).cast("double"))
    effects = {}
    scratch = IterationScratch(df.sparkSession)
    for _ in range(num_passes):
        with scratch.next():
            for factor in (first_factor, second_factor):
                stats_df = compute_grouped_stats(
                    residuals_df, "residual", [factor], weight="count"
                )
                medians_df, level_count = stage_and_count(
                    stats_df.select(factor, "row_count", "median")
                )
                effects[factor] = medians_df.toDF("factor_value", "headcount", "effect")
                joined_df = lookup_join(
                    counts_df, medians_df, [factor], "left", level_count
                )
                residuals_df = joined_df.select(
                    *counts_df.columns, (col(column) - col("median")).alias("residual")
                )
    return union_with_labels(effects, "factor")


def _clip_once(counts_with_state: DataFrame, sigma: float) -> DataFrame:
    """Run one sigma-clipping pass and return the updated state.

    Sums are centred on ``pivot``, an integer near the mean, and the threshold test is cross-multiplied. This avoids
    rounding for integer amounts, so a value exactly on the threshold is kept. A pass only recomputes the sums, without
    removing values, if there are no sums yet or if an outlier shifted the pivot so far that they lost precision.
    """
    deviation_sql = "(kept * (value - pivot) - offsets)"
    scaled_variance_sql = "kept * greatest(kept * squares - offsets * offsets, 0)"
    return (
        counts_with_state.filter("value BETWEEN low AND high")
        .filter(
            f"NOT measured OR {deviation_sql} * {deviation_sql} * (kept - 1) <= {float(sigma) ** 2}D * {scaled_variance_sql}"
        )
        .withColumn("pivot", expr("rint(pivot + offsets / kept)"))
        .groupBy("_group")
        .agg(
            expr("max(total) AS total"),
            expr("sum(count) AS kept"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
            expr("max(pivot) AS pivot"),
            expr("sum(count * (value - pivot)) AS offsets"),
            expr("sum(count * (value - pivot) * (value - pivot)) AS squares"),
            expr("max(passes) + int(sum(count) < max(kept)) AS passes"),
            expr("sum(count) = max(kept) AND max(measured) AS settled"),
        )
        .withColumn(
            "measured",
            expr("abs(offsets) <= kept OR offsets * offsets <= 0.99 * kept * squares"),
        )
    )
