"""Operators on effective-dated rows, whose period runs from ``from_date`` (inclusive) to ``to_date`` (exclusive).

Before any window over a key, its rows are pre-aggregated to one per start date. This distributes a hot key across
dates and limits each window partition to a few thousand rows, regardless of the key's original row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    struct,
)

from crewledger.functions.dates import ReportingCalendar
from crewledger.operators.gathering import reduce_by_key
from crewledger.operators.reshape import union_by_name

NON_EMPTY_PERIOD = "from_date < to_date"


def add_previous_max_end(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``reach``, the maximum ``to_date`` of the key's earlier rows. Expects one row per key and ``from_date``."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("from_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn("reach", F.max("to_date").over(preceding_window))


def merge_periods(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping, nested and adjacent periods into continuous spells (gaps and islands).

    Returns the keys, a 1-based ``spell_no``, ``from_date``, ``to_date`` and ``period_rows``, the number of rows merged.
    Empty periods are ignored. The bounds may be calendar ticks instead of dates.
    """
    starts_df = (
        df.filter(NON_EMPTY_PERIOD)
        .groupBy(*keys, "from_date")
        .agg(F.max("to_date").alias("to_date"), count("*").alias("period_rows"))
    )
    is_new_spell = expr("if(from_date <= reach, 0, 1)")
    return (
        add_previous_max_end(starts_df, keys)
        .withColumn(
            "spell_no",
            F.sum(is_new_spell)
            .over(Window.partitionBy(*keys).orderBy("from_date"))
            .cast("int"),
        )
        .groupBy(*keys, "spell_no")
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            F.sum("period_rows").alias("period_rows"),
        )
    )


def build_value_steps(
    df: DataFrame, key: str, column: str, aggregate: Column
) -> DataFrame:
    """Return one row per key and start date with a non-null value, using ``aggregate`` to choose the value.

    ``previous_value`` and ``previous_date`` come from the key's previous step and are null for its first step.
    """
    window = Window.partitionBy(key).orderBy("from_date")
    return (
        df.filter(isnotnull("from_date") & isnotnull(column))
        .groupBy(key, "from_date")
        .agg(aggregate.alias(column))
        .withColumns(
            {
                "previous_value": lag(column).over(window),
                "previous_date": lag("from_date").over(window),
            }
        )
    )


def count_active_rows(histories: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Count each history's active rows for every key and ``from_date`` on which a period starts or ends."""
    periods_df = union_by_name(
        history_df.filter(NON_EMPTY_PERIOD).selectExpr(
            key, "from_date", "to_date", f"1L AS {name}"
        )
        for name, history_df in histories.items()
    )
    deltas_df = reduce_by_key(
        periods_df, key, lambda df: _compute_daily_deltas(df, key, list(histories))
    )
    running_window = Window.partitionBy(key).orderBy("from_date")
    return deltas_df.drop("to_date").withColumns(
        {name: F.sum(name).over(running_window) for name in histories}
    )


def _compute_daily_deltas(
    periods_df: DataFrame, key: str, count_columns: Sequence[str]
) -> DataFrame:
    """Compute the net change in ``count_columns`` per key and day. Each delta is itself an open-ended period."""
    return (
        periods_df.selectExpr(
            key,
            *count_columns,
            "stack(2, from_date, 1, to_date, -1) AS (from_date, _sign)",
        )
        .filter("from_date IS NOT NULL")
        .groupBy(key, "from_date")
        .agg(
            *(
                expr(f"coalesce(sum(_sign * {name}), 0) AS {name}")
                for name in count_columns
            )
        )
        .withColumn("to_date", lit(None).cast("date"))
    )


def collapse_unchanged_states(
    states_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Collapse consecutive states with identical ``columns`` into periods.

    Expects one state per key and ``from_date``. Each key's last period has a null ``to_date``.
    """
    window = Window.partitionBy(key).orderBy("from_date")
    state = struct(*columns)
    return (
        states_df.withColumn("_repeats", state.eqNullSafe(lag(state).over(window)))
        .filter("NOT _repeats")
        .select(
            key, *columns, "from_date", lead("from_date").over(window).alias("to_date")
        )
    )


def explode_by_year(df: DataFrame, end: date, start: date | None = None) -> DataFrame:
    """Explode each row into one row per calendar ``year`` in which it is active, with its ``days`` in that year.

    Periods are clipped to ``end`` (exclusive) and, if given, ``start`` (inclusive). Days are counted by date
    subtraction instead of generating a row per day.
    """
    years_sql = "sequence(year(from_date), year(to_date - 1))"
    days_sql = "datediff(least(to_date, make_date(year + 1, 1, 1)), greatest(from_date, make_date(year, 1, 1)))"
    return (
        df.filter(NON_EMPTY_PERIOD)
        .withColumn("from_date", greatest("from_date", lit(start)))
        .withColumn("to_date", least("to_date", lit(end)))
        .withColumn("year", expr(f"explode(if({NON_EMPTY_PERIOD}, {years_sql}, NULL))"))
        .withColumn("days", expr(days_sql))
    )


def convert_dates_to_ticks(df: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Replace ``from_date`` and ``to_date`` with ticks, keeping only rows active on at least one reporting date."""
    return (
        df.filter(NON_EMPTY_PERIOD)
        .withColumns(
            {name: calendar.next_tick(name) for name in ("from_date", "to_date")}
        )
        .filter(NON_EMPTY_PERIOD)
    )


def explode_by_tick(df: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Explode each row into one row per calendar ``tick`` on which it is active."""
    return (
        df.filter(NON_EMPTY_PERIOD)
        .withColumns(
            {
                "_first": calendar.next_tick("from_date"),
                "_after": calendar.next_tick("to_date"),
            }
        )
        .withColumn(
            "tick",
            expr("explode(if(_first < _after, sequence(_first, _after - 1), NULL))"),
        )
        .drop("_first", "_after")
    )


def compute_active_totals(
    periods_df: DataFrame,
    group_by: Sequence[str],
    amount: Column,
    calendar: ReportingCalendar,
) -> DataFrame:
    """Compute the ``total`` of ``amount`` over active periods, and its ``change``, for each group and ``tick``.

    Period bounds must be ticks. Each period adds its amount at its start and subtracts it at its end, so cost is
    independent of period length. A group whose periods all have null bounds gets zeros.
    """
    deltas_df = (
        periods_df.withColumn("_amount", amount.cast("bigint"))
        .select(
            *group_by,
            expr("stack(2, from_date, _amount, to_date, -_amount) AS (tick, change)"),
        )
        .groupBy(*group_by, expr("coalesce(tick, -1) AS tick"))
        .agg(F.sum("change").alias("change"))
    )
    return (
        deltas_df.groupBy(*group_by)
        .agg(
            map_from_entries(collect_list(struct("tick", "change"))).alias(
                "_change_by_tick"
            )
        )
        .select(*group_by, "_change_by_tick", explode(calendar.ticks()).alias("tick"))
        .select(*group_by, "tick", expr("coalesce(_change_by_tick[tick], 0) AS change"))
        .withColumn(
            "total", F.sum("change").over(Window.partitionBy(*group_by).orderBy("tick"))
        )
    )
