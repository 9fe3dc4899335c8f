from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from crewledger.operators.ordering import (
    get_ordered_slice,
    sort_with_positions,
    get_top_ranks,
)
from crewledger.operators.reshape import combine_scalars
from crewledger.operators.robust import median_polish, sigma_clip
from crewledger.operators.statistics import (
    build_percentile_filter,
    compute_subset_stats,
    compute_grouped_stats,
    get_middle_values,
    compute_positional_median,
    compute_value_ranks,
)
from crewledger.session import temporary_settings
from tests.datasets import INT_MAX
from tests.support import assert_same_rows, create_df, collect_rows

SCHEMA = "team string, amount double"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        None: [3, None, 1],
        "only nulls": [None, None],
        "single": [-7],
        "constant": [INT_MAX] * 999,
        "large and close": [INT_MAX, INT_MAX - 1, INT_MAX - 1],
        "far apart": [-INT_MAX, INT_MAX],
        "one value dominates": [50_000] * 400
        + [rng.randrange(-100, 200_000) for _ in range(800)]
        + [None] * 30,
        "fractions": [rng.gauss(0, 10 ** rng.randrange(-3, 7)) for _ in range(500)],
    }


def flatten_groups(groups):
    return [(team, amount) for team, amounts in groups.items() for amount in amounts]


def expected_stats(amounts, quantiles):
    values = [amount for amount in amounts if amount is not None]
    if not values:
        return len(amounts), 0, *[None] * (3 + len(quantiles))
    stddev = statistics.stdev(values) if len(values) > 1 else None
    mean_and_median = statistics.mean(values), statistics.median(values)
    return (
        len(amounts),
        len(values),
        *mean_and_median,
        stddev,
        *np.quantile(values, quantiles),
    )


def test_grouped_stats_are_exact(spark, groups):
    percentiles = {"lowest": 0, "p10": 0.1, "p75": 0.75, "highest": 1}
    stats_df = compute_grouped_stats(
        create_df(spark, flatten_groups(groups), SCHEMA),
        "amount",
        ["team"],
        percentiles=percentiles,
    )
    quantiles = list(percentiles.values())
    assert_same_rows(
        stats_df,
        [
            (team, *expected_stats(amounts, quantiles))
            for team, amounts in groups.items()
        ],
    )


def test_weighted_stats_match_stats_of_repeated_rows(spark, groups):
    weighted_rows = [
        (*row, count) for row, count in Counter(flatten_groups(groups)).items()
    ]
    stats_df = compute_grouped_stats(
        create_df(spark, weighted_rows, f"{SCHEMA}, copies bigint"),
        "amount",
        ["team"],
        weight="copies",
    )
    assert_same_rows(
        stats_df,
        [(team, *expected_stats(amounts, [])) for team, amounts in groups.items()],
    )


def test_empty_input_returns_one_row_of_null_stats(spark):
    assert collect_rows(
        compute_grouped_stats(create_df(spark, [], SCHEMA), "amount")
    ) == [(0, 0, None, None, None)]


def test_subsets_may_overlap_or_be_empty(spark):
    subsets = {"all": lit(True), "high": col("id") > 2, "none": col("id") > 9}
    assert_same_rows(
        compute_subset_stats(spark.range(5), "id", subsets),
        [
            ("all", 5, 2, 2, 2.5**0.5),
            ("high", 2, 3.5, 3.5, 0.5**0.5),
            ("none", 0, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("size", "middle"), [(300_024, [150_012, 150_013]), (7, [4]), (1, [1])]
)
def test_positional_and_exact_median_agree(spark, size, middle):
    numbers_df = spark.range(1, size + 1).union(spark.sql("VALUES (NULL), (NULL)"))
    middle_df = get_middle_values(
        compute_value_ranks(numbers_df, "id", wanted=build_percentile_filter(0.5))
    )
    assert_same_rows(middle_df, zip(middle, middle))
    medians_df = combine_scalars(
        compute_positional_median(middle_df),
        compute_grouped_stats(numbers_df, "id").select("median"),
    )
    assert collect_rows(medians_df) == [(statistics.mean(middle),) * 2]


@pytest.mark.parametrize(
    ("offset", "limit"), [(0, 2), (31, 5), (1000, 700), (2738, 10), (5000, 2), (3, 0)]
)
def test_ordered_slice_matches_slice_of_sorted_values(spark, groups, offset, limit):
    rows = flatten_groups(groups)
    sorted_amounts = sorted(
        (amount for _, amount in rows), key=lambda amount: (amount is not None, amount)
    )
    expected = list(enumerate(sorted_amounts, 1))[offset : offset + limit]
    assert_same_rows(
        get_ordered_slice(create_df(spark, rows, SCHEMA), "amount", offset, limit),
        expected,
    )


def test_top_ranks_count_ties(spark):
    df = create_df(
        spark, flatten_groups({"a": [9, 9, 8, 8, 8, 7, None], "b": [1]}), SCHEMA
    )
    assert_same_rows(
        get_top_ranks(df, "amount", ["team"], 3),
        [("a", 9, 1), ("a", 8, 3), ("b", 1, 1)],
    )


def test_sort_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(9000).selectExpr(
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN id ELSE 4000 END AS amount"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sorted_rows = (
            sort_with_positions(df, ["amount"])
            .withColumn("part", spark_partition_id())
            .collect()
        )
    assert [row.row_position for row in sorted_rows] == list(range(1, 9001))
    assert [row.amount for row in sorted_rows] == [None] * 1500 + sorted(
        [*range(1, 9000, 6)] + [4000] * 6000
    )
    assert max(Counter(row.part for row in sorted_rows).values()) < 2000


def test_sigma_clip_iterates_until_convergence(spark):
    amounts = {
        "on the limit": [100] * 17 + [99, 101],
        "one by one": [100] * 30 + [10**power for power in range(3, 10)],
        "dwarfed": [50_000, 50_001] * 6 + [INT_MAX],
        None: [5, None],
    }
    assert_same_rows(
        sigma_clip(
            create_df(spark, flatten_groups(amounts), SCHEMA), "amount", ["team"]
        ),
        [
            ("on the limit", 19, 0, 0, 100, 1 / 3),
            ("one by one", 30, 7, 7, 100, 0),
            ("dwarfed", 12, 1, 1, 50_000.5, (3 / 11) ** 0.5),
            (None, 1, 0, 0, 5, None),
        ],
    )


def test_median_polish_recovers_additive_effects_despite_an_outlier(spark):
    teams = {"a": 100, "b": 200, "c": 400}
    grades = {"low": -10, "mid": 0, "top": 30}
    rows = [
        (team, grade, teams[team] + grades[grade]) for team in teams for grade in grades
    ] * 3
    rows += [("a", "top", 1e9), (None, "top", 5), ("a", "low", None)]
    effects_df = median_polish(
        create_df(spark, rows, "team string, grade string, pay double"),
        "pay",
        "team",
        "grade",
        2,
    )
    effects = defaultdict(dict)
    for row in effects_df.collect():
        effects[row.factor][row.factor_value] = row.effect
    assert effects == {"team": teams, "grade": grades}
