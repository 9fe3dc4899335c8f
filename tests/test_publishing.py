"""Tests for publishing the workforce tables to a catalog and profiling their columns."""

from __future__ import annotations

import pytest

from crewledger.jobs import load_reference_sql
from crewledger.operators.profiling import profile_columns
from crewledger.plans.batch import workforce_catalog_publish
from tests.support import assert_matches_sql, assert_same_rows, create_df, query

CAPTIONS = {
    "captioned_salary_by_department": "Exercise:  2.4.a.iv",
    "captioned_manager_vs_department": "Exercise:  2.4.b",
    "captioned_manager_salaries": "Exercise:  2.4.a.iv By Manager",
}


@pytest.fixture
def dropped_namespace(spark):
    """Drop the published namespace on teardown, since the session catalog is shared between tests."""
    yield
    spark.sql("DROP NAMESPACE IF EXISTS published CASCADE")


def reference_column_counts(folder, table):
    result = query(folder, load_reference_sql(table.removeprefix("captioned_")))
    column_names, rows = [column[0] for column in result.description], result.fetchall()
    if table in CAPTIONS:
        column_names, rows = [CAPTIONS[table], *column_names], [
            ("", *row) for row in rows
        ]
    for index, name in enumerate(column_names):
        values = [row[index] for row in rows]
        yield table, name, index + 1, len(values), values.count(None), len(
            set(values) - {None}
        )


def test_profile_counts_are_exact_with_special_column_names(spark):
    df = create_df(
        spark,
        [("a", 1), ("A", 1), ("a ", None), ("", None), (None, None)],
        "text string, number int",
    )
    df = df.toDF("a.b `c`", "value")
    assert_same_rows(
        profile_columns({"full": df, "empty": df.limit(0)}),
        [
            ("full", "a.b `c`", 1, 5, 1, 4),
            ("full", "value", 2, 5, 3, 1),
            ("empty", "a.b `c`", 1, 0, 0, 0),
            ("empty", "value", 2, 0, 0, 0),
        ],
    )


def test_profile_does_not_cast_numbers_or_dates_to_string(spark, tmp_path, capsys):
    df = create_df(spark, [(1, "2020-01-01")], "id bigint, since date").selectExpr(
        "*", "cast(id AS decimal(9,3)) AS age"
    )
    df.write.parquet(str(tmp_path / "rows"))
    profile_columns({"people": spark.read.parquet(str(tmp_path / "rows"))}).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == 1
    assert "as string)" not in plan and "hashpartitioning(table_name" not in plan


def test_profile_distinguishes_close_values_duplicates_and_nulls_across_types(spark):
    value_pairs_by_type = {
        "tinyint": ("0", "-128"),
        "bigint": ("9223372036854775807", "9223372036854775806"),
        "date": ("1970-01-01", "9999-01-01"),
        "decimal(9,3)": ("-0.001", "0.001"),
        "decimal(18,18)": ("0.999999999999999999", "0.999999999999999998"),
        "decimal(19,2)": ("99999999999999999.99", "99999999999999999.98"),
        "double": ("0.0", "-0.0"),
        "timestamp_ntz": ("2020-01-01 00:00:00", "2020-01-01 00:00:00.000001"),
        "boolean": ("true", "false"),
        "string": ("", "NULL"),
        "string collate utf8_lcase": ("a", "A"),
    }
    df = spark.range(5).selectExpr(
        *(
            f"cast(CASE WHEN id < 2 THEN '{first}' WHEN id = 2 THEN '{second}' END AS {dtype}) AS `{dtype}`"
            for dtype, (first, second) in value_pairs_by_type.items()
        )
    )
    expected = [
        ("all", dtype, position, 5, 2, 2)
        for position, dtype in enumerate(value_pairs_by_type, 1)
    ]
    assert_same_rows(profile_columns({"all": df}), expected)


@pytest.mark.usefixtures("dropped_namespace")
def test_republishing_replaces_only_its_own_tables(spark, empty, awkward, tmp_path):
    for source in (empty, awkward):
        profile = [
            tuple(row)
            for row in workforce_catalog_publish(
                spark, source, tmp_path, "published"
            ).collect()
        ]
        tables = {row[0] for row in profile}
        assert len(tables) == 15
        assert_same_rows(
            profile,
            [row for table in tables for row in reference_column_counts(source, table)],
        )
        if source == empty:
            spark.sql("CREATE VIEW published.unrelated AS SELECT 1 AS one")
    assert spark.table("published.unrelated").count() == 1
    for table, caption in CAPTIONS.items():
        report_df = spark.sql(
            f"SELECT * EXCEPT (`{caption}`) FROM published.{table} WHERE `{caption}` = ''"
        )
        assert_matches_sql(report_df, awkward, table.removeprefix("captioned_"))
