"""Tests that the skew-aware window operators match standard window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc_nulls_last, row_number

from crewledger.operators.joins import salt_skewed_keys
from crewledger.operators.split_windows import mark_first_per_key, add_next_row
from crewledger.session import temporary_settings
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.mark.usefixtures("as_if_huge")
def test_marks_one_first_row_among_duplicates_of_salted_key(spark):
    rows = [(0, 7)] * 400 + [(key % 40, key % 7 or None) for key in range(200)]
    df = create_df(spark, rows, "key int, value int").repartition(8)
    assert (
        salt_skewed_keys(df, ["key"], "slice").filter("value = 7").distinct().count()
        > 1
    )
    order = [desc_nulls_last("value")]
    expected_df = df.withColumn(
        "first", row_number().over(Window.partitionBy("key").orderBy(*order)) == 1
    )
    assert_same_rows(
        mark_first_per_key(df, ["key"], order, "first"), collect_rows(expected_df)
    )


@pytest.mark.parametrize("size", [0, 1, 12, 500])
def test_finds_next_row_across_range_partitions(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.choice([0, rng.randrange(30)]), rng.randrange(3), serial)
        for serial in range(size)
    ]
    df = create_df(spark, rows, "key int, time int, serial int")
    sorted_rows = sorted(rows)
    successors = {
        row: next_row[1:]
        for row, next_row in zip(sorted_rows, sorted_rows[1:])
        if row[0] == next_row[0]
    }
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = add_next_row(df, ["key"], ["time", "serial"], "next")
        assert_same_rows(result_df, [(*row, successors.get(row)) for row in rows])
