"""Compare the period operators with brute-force, day-by-day reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from crewledger.functions.dates import ReportingCalendar
from crewledger.operators.overlaps import overlap_join, resolve_overlaps
from crewledger.operators.periods import (
    convert_dates_to_ticks,
    merge_periods,
    count_active_rows,
    compute_active_totals,
    collapse_unchanged_states,
)
from tests.support import assert_same_rows, create_df, collect_rows


def schema(value_col):
    return f"key int, {value_col} int, from_date date, to_date date"


def make_random_history(seed, num_rows):
    """Generate random periods with about half of the rows on key 0. Some are empty, reversed or have null dates."""
    rng = random.Random(seed)
    rows = []
    for _ in range(num_rows):
        start = date(2020, 1, 1) + timedelta(rng.randrange(-40, 400))
        end = start + timedelta(rng.choice([-3, 0, 1, 1, 2, 5, 9, 30, 200]))
        dates = [None if rng.random() < 0.04 else day for day in (start, end)]
        rows.append((rng.choice([0, rng.randrange(1, 30)]), rng.randrange(50), *dates))
    return rows + rows[:10]


def days_in_period(start, end):
    return (
        [start + timedelta(offset) for offset in range((end - start).days)]
        if start and end
        else []
    )


def explode_by_day(rows):
    return [
        (key, day, value)
        for key, value, start, end in rows
        for day in days_in_period(start, end)
    ]


def test_merged_periods_preserve_coverage_and_are_not_adjacent(spark):
    rows = make_random_history(1, 200)
    merged_periods = sorted(
        collect_rows(merge_periods(create_df(spark, rows, schema("pay")), ["key"]))
    )
    covered_days = [
        (key, day)
        for key, _, start, end, _ in merged_periods
        for day in days_in_period(start, end)
    ]
    assert covered_days == sorted({(key, day) for key, day, _ in explode_by_day(rows)})
    assert not {(key, end) for key, _, _, end, _ in merged_periods} & set(covered_days)
    assert sum(period[-1] for period in merged_periods) == sum(
        bool(days_in_period(*row[2:])) for row in rows
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_overlap_join_finds_each_pair_once(spark, block_size):
    left = make_random_history(2, 200)
    right = make_random_history(3, 100)
    expected = [
        (key, pay, assignment, max(start, other_start), min(end, other_end))
        for key, pay, start, end in left
        for other_key, assignment, other_start, other_end in right
        if key == other_key
        and set(days_in_period(start, end))
        & set(days_in_period(other_start, other_end))
    ]
    input_dfs = create_df(spark, left, schema("pay")), create_df(
        spark, right, schema("post")
    )
    assert_same_rows(overlap_join(*input_dfs, "key", block_size=block_size), expected)


def test_overlap_join_preaggregation_preserves_totals(spark):
    input_dfs = create_df(spark, make_random_history(2, 200), schema("pay")), create_df(
        spark, make_random_history(3, 100), schema("post")
    )

    def aggregate_cost(joined_df):
        return joined_df.groupBy("key", "post").agg(
            expr("sum(pay * datediff(to_date, from_date))")
        )

    preaggregated_df = overlap_join(
        *input_dfs, "key", combine=[F.sum("pay").alias("pay")], block_size=5
    )
    assert_same_rows(
        aggregate_cost(preaggregated_df),
        collect_rows(aggregate_cost(overlap_join(*input_dfs, "key"))),
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_resolve_overlaps_keeps_minimum_value_per_key_and_day(spark, block_size):
    rows = make_random_history(4, 300)
    min_values = {
        (key, day): value
        for key, day, value in sorted(explode_by_day(rows), reverse=True)
    }
    resolved_df = resolve_overlaps(
        create_df(spark, rows, schema("claim")), "key", "claim", block_size=block_size
    )
    assert_same_rows(
        explode_by_day(collect_rows(resolved_df)),
        [(*key_day, value) for key_day, value in min_values.items()],
    )


def test_active_counts_collapse_into_maximal_periods(spark):
    rows = make_random_history(5, 150)
    counts_df = count_active_rows(
        {"posts": create_df(spark, rows, schema("post"))}, "key"
    )
    periods = collect_rows(
        collapse_unchanged_states(counts_df, "key", ["posts"]).filter("posts > 0")
    )
    expected = Counter((key, day) for key, day, _ in explode_by_day(rows))
    assert_same_rows(
        explode_by_day(periods),
        [(*key_day, count) for key_day, count in expected.items()],
    )
    assert all(expected[key, end] != count for key, count, _, end in periods)


def test_active_totals_on_reporting_days(spark):
    rows = make_random_history(6, 200)
    calendar = ReportingCalendar(2020, 2020)
    totals_df = compute_active_totals(
        convert_dates_to_ticks(create_df(spark, rows, schema("pay")), calendar),
        ["key"],
        col("pay"),
        calendar,
    )
    expected_totals = Counter()
    for key, day, pay in explode_by_day(rows):
        if day.day == 1 and day.year == 2020:
            expected_totals[key, day.month - 1] += pay
    expected_rows = [
        (key, tick, expected_totals[key, tick])
        for key in {key for key, _ in expected_totals}
        for tick in range(12)
    ]
    assert_same_rows(totals_df.select("key", "tick", "total"), expected_rows)
