"""Range joins and overlap resolution for effective-dated rows.

Most keys have only a few periods, which are compared directly. A skewed key's timeline is first split into blocks,
each containing a bounded number of distinct start and end dates. Its rows are then compared only within a block,
which spreads the work across tasks and avoids quadratic growth in the key's row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    row_number,
)

from crewledger.operators.joins import lookup_join, salted_join
from crewledger.operators.periods import NON_EMPTY_PERIOD
from crewledger.sources.scratch import stage_and_count

# A key with more periods than this is skewed, and each of its blocks holds this many distinct start and end dates.
BLOCK_SIZE = 100


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    combine: Sequence[Column] = (),
    skewed_like: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Join rows with the same key and overlapping periods; ``from_date`` and ``to_date`` become the intersection.

    Pass the larger history as ``left``, where skewed keys are salted. See ``salted_join`` for ``skewed_like``.

    Callers that only aggregate the left values per day can pass those aggregates as ``combine``, one per value
    column and aliased to that column's name. A skewed key's left rows are then split at block boundaries, and
    segments with identical dates are pre-aggregated before the join.
    """
    blocks = _TimeBlocks.of(right, key, block_size)
    value_columns = [
        name
        for name in (*left.columns, *right.columns)
        if name not in (key, "from_date", "to_date")
    ]
    skewed_like = blocks.spread(left if skewed_like is None else skewed_like)
    if combine and blocks.count:
        skewed_df, non_skewed_df = (
            blocks.match(left, how) for how in ("left_semi", "left_anti")
        )
        left = non_skewed_df.unionByName(
            blocks.pieces(skewed_df, combine).drop("_block")
        )
    right = (
        blocks.spread(right)
        .drop("_block_from", "_block_to")
        .withColumnsRenamed({"from_date": "_right_from", "to_date": "_right_to"})
    )
    return (
        salted_join(
            blocks.spread(left), right, [key, "_block"], skewed_like=skewed_like
        )
        .withColumns(
            {
                "from_date": greatest("from_date", "_right_from"),
                "to_date": least("to_date", "_right_to"),
            }
        )
        # Two rows can match in several blocks. Deduplicate by keeping the block where their overlap starts.
        .filter(
            f"{NON_EMPTY_PERIOD} AND (_block_from IS NULL OR from_date >= _block_from)"
        )
        .select(key, *value_columns, "from_date", "to_date")
    )


def resolve_overlaps(
    df: DataFrame,
    key: str,
    precedence_column: str,
    with_ends: bool = False,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Split a history into non-overlapping periods, each with the minimum ``precedence_column`` of its active rows.

    Returns the key, the precedence column, which must not be null, and the two dates. Adjacent periods may have the
    same precedence. ``with_ends`` adds a row with a null precedence on each date from which no row is active, unless
    another row starts on that date.
    """
    segments_df = _TimeBlocks.of(df, key, block_size).pieces(
        df, [F.min(precedence_column).alias("claim")]
    )
    active_sql = (
        "filter(pieces, piece -> piece.from_date <= day AND day < piece.to_date)"
    )
    period_sql = f"struct(array_min({active_sql}.claim) AS claim, day AS from_date, get(days, place + 1) AS to_date)"
    # Segments are unique by date range and a block has a bounded number of dates, so the collected list is bounded.
    return (
        segments_df.groupBy(key, "_block")
        .agg(expr("collect_list(struct(from_date, to_date, claim)) AS pieces"))
        .withColumn(
            "days", expr("sort_array(array_union(pieces.from_date, pieces.to_date))")
        )
        .selectExpr(key, f"inline(transform(days, (day, place) -> {period_sql}))")
        .filter(isnotnull("claim") | with_ends)
        .withColumnRenamed("claim", precedence_column)
    )


@dataclass(frozen=True)
class _TimeBlocks:
    """Time blocks for a history's skewed keys. Each key's blocks cover all dates; a null bound is open-ended."""

    key: str
    table: DataFrame | None
    count: int

    @classmethod
    def of(cls, df: DataFrame, key: str, block_size: int) -> _TimeBlocks:
        df = df.filter(NON_EMPTY_PERIOD)
        skewed_keys, key_count = stage_and_count(
            df.groupBy(key).count().filter(f"count > {block_size}").select(key)
        )
        if not key_count:
            return cls(key, None, 0)
        window = Window.partitionBy(key).orderBy("day")
        blocks_df = (
            lookup_join(df, skewed_keys, [key], "left_semi", key_count)
            .select(key, explode(array("from_date", "to_date")).alias("day"))
            .distinct()
            .withColumn("_block", row_number().over(window) - 1)
            .groupBy(key, expr(f"_block div {block_size} AS _block"))
            .agg(F.min("day").alias("day"))
            .select(
                key,
                "_block",
                expr("if(_block > 0, day, NULL) AS _block_from"),
                lead("day").over(window).alias("_block_to"),
            )
        )
        return cls(key, *stage_and_count(blocks_df))

    def match(self, df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, self.table, [self.key], how, self.count)

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate each non-empty period once per block it overlaps. Non-skewed keys get one unbounded block, 0."""
        df = df.filter(NON_EMPTY_PERIOD)
        if not self.count:
            return df.selectExpr(
                "*",
                "0L AS _block",
                "date(NULL) AS _block_from",
                "date(NULL) AS _block_to",
            )
        return (
            self.match(df, "left")
            .filter("greatest(from_date, _block_from) < least(to_date, _block_to)")
            .fillna({"_block": 0})
        )

    def pieces(self, df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        """Split periods at block boundaries and aggregate the segments that have identical dates."""
        start = greatest("from_date", "_block_from")
        end = least("to_date", "_block_to")
        grouped = self.spread(df).groupBy(
            self.key, "_block", start.alias("from_date"), end.alias("to_date")
        )
        return grouped.agg(*aggregates)
