from __future__ import annotations

import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from crewledger.operators import first_come
from crewledger.operators.chains import build_ancestor_paths
from crewledger.operators.first_come import find_rejected_rows
from crewledger.operators.joins import enrich, fits_broadcast, salted_join
from crewledger.operators.latest import (
    get_group_max,
    deduplicate_by_key,
    filter_to_group_max,
)
from crewledger.session import BROADCAST_ROWS_KEY, SLICE_ROWS_KEY, temporary_settings
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture
def skewed(spark):
    return spark.range(0, 3000, 1, 40).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS code", "id"
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_df(
        spark,
        [(7, "a"), (7, "b"), (1, "c"), (None, "d"), (999, "e")],
        "code bigint, label string",
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["code"], how),
        collect_rows(skewed.join(lookup_df, "code", how)),
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "columns", [["code", "id"], ["code"]], ids=["different rows", "exact copies"]
)
def test_salted_join_distributes_skewed_key_across_partitions(spark, skewed, columns):
    skewed = skewed.select(*columns)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            skewed, spark.range(50).toDF("code"), ["code"]
        ).withColumn("part", spark_partition_id())
        partition_sizes = Counter(
            row.part for row in joined_df.collect() if row.code == 7
        )
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 3


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_distributes_null_keys_across_partitions(spark, skewed):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed, spark.range(50).toDF("code"), ["code"], "left")
        partition_sizes = Counter(
            partition_id
            for code, partition_id in joined_df.select(
                "code", spark_partition_id()
            ).collect()
            if code is None
        )
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 3


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_supports_complex_types_and_dotted_column_names(spark, skewed):
    df = skewed.selectExpr(
        "*",
        "struct(map('id', id)) AS nested",
        "parse_json(string(id)) AS loose",
        "id AS `a.b`",
    )
    lookup_df = spark.range(50).toDF("code")
    comparable_exprs = ["code", "to_json(nested)", "string(loose)", "`a.b`"]
    expected = collect_rows(df.join(lookup_df, "code").selectExpr(*comparable_exprs))
    assert_same_rows(
        salted_join(df, lookup_df, ["code"]).selectExpr(*comparable_exprs), expected
    )


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["code"], "full")


def test_fits_broadcast_checks_row_limit(spark):
    with temporary_settings(spark, {BROADCAST_ROWS_KEY: "10"}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(spark.range(11))
        assert not fits_broadcast(spark.range(1), at_most=spark.range(11))


def test_enrich_accepts_join_key_from_earlier_lookup(spark):
    assignments_df = create_df(spark, [(0, "d1"), (1, "d9")], "id bigint, dept string")
    departments_df = create_df(spark, [("d1", "Sales")], "dept string, name string")
    enriched_df = enrich(
        spark.range(3), [(assignments_df, "id"), (departments_df, "dept")]
    ).select("id", "dept", "name")
    assert_same_rows(
        enriched_df, [(0, "d1", "Sales"), (1, "d9", None), (2, None, None)]
    )


def test_group_max_and_deduplication(spark):
    rows = [
        ("tied", 1, 5),
        ("tied", 2, 5),
        ("tied", 2, 5),
        ("split", 1, 9),
        ("split", 2, 3),
        ("open", 1, None),
    ]
    history_df = create_df(spark, rows, "key string, start int, stop int")
    max_cols = ["start", "stop"]
    assert_same_rows(
        get_group_max(history_df, ["key"], max_cols),
        [("tied", 2, 5), ("split", 2, 9), ("open", 1, None)],
    )
    assert_same_rows(
        filter_to_group_max(history_df, ["key"], max_cols), [("tied", 2, 5)] * 2
    )
    assert_same_rows(
        deduplicate_by_key(history_df, ["key"], [desc("start")]),
        [rows[1], rows[4], rows[5]],
    )


def reference_key_rejections(rows, keys):
    accepted_values = [set() for _ in keys]
    for row in sorted(rows):
        values = [tuple(row[col_index] for col_index in key) for key in keys]
        conflicts = [
            index
            for index, value in enumerate(values)
            if value in accepted_values[index]
        ]
        if conflicts:
            yield row[0], conflicts[0]
        else:
            for index, value in enumerate(values):
                accepted_values[index].add(value)


@pytest.mark.parametrize("slice_rows", ["150", "50000"])
def test_find_rejected_rows_handles_long_chains_skew_and_composite_keys(
    spark, slice_rows
):
    rng = random.Random(3)
    chain_keys = [(1000 + link // 2, 1000 + (link + 1) // 2, 0) for link in range(300)]
    random_keys = [(5, rng.randrange(40), 0) for _ in range(200)]
    random_keys += [
        (rng.randrange(60), rng.randrange(30), rng.randrange(2)) for _ in range(120)
    ]
    rows = [
        (seq, *keys)
        for seq, keys in enumerate(
            rng.sample(random_keys, len(random_keys)) + chain_keys
        )
    ]
    candidates_df = create_df(
        spark, rng.sample(rows, len(rows)), "turn int, a int, b int, c int"
    )
    with temporary_settings(spark, {SLICE_ROWS_KEY: slice_rows}):
        rejected_df = find_rejected_rows(candidates_df, [["a"], ["b", "c"]], ["turn"])
    assert_same_rows(rejected_df, reference_key_rejections(rows, [[1], [2, 3]]))


def test_independent_conflict_chains_resolve_in_one_pass(spark):
    keys = [
        (100 * chain + link // 2, 100 * chain + (link + 1) // 2)
        for link in range(40)
        for chain in range(60)
    ]
    rows = [(seq, *pair) for seq, pair in enumerate(keys)]
    admit_patch = mock.patch.object(
        first_come, "_admit_in_order", wraps=first_come._admit_in_order
    )
    with temporary_settings(spark, {SLICE_ROWS_KEY: "50"}), admit_patch as admit_spy:
        rejected_df = find_rejected_rows(
            create_df(spark, rows, "turn int, a int, b int"), [["a"], ["b"]], ["turn"]
        )
    assert_same_rows(rejected_df, reference_key_rejections(rows, [[1], [2]]))
    assert admit_spy.call_count == 1


def test_ancestor_paths_handle_long_chains_and_cycles(spark):
    rng = random.Random(5)
    parents = {node: rng.choice([None, *range(40)]) for node in range(40)}
    parents |= {node: node + 1 for node in range(100, 250)} | {
        250: 180,
        300: 300,
        301: 999,
    }

    def build_expected_path(node):
        path = [node]
        while parents.get(path[-1]) not in (None, *path):
            path.append(parents[path[-1]])
        return path

    paths_df = build_ancestor_paths(
        create_df(spark, parents.items(), "node int, parent int"), "node", "parent"
    )
    assert dict(collect_rows(paths_df)) == {
        node: build_expected_path(node) for node in parents
    }
