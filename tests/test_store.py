from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from crewledger.operators.constraints import (
    ColumnSpec,
    ConstraintError,
    TableSpec,
    column_violations,
    find_key_violations,
)
from crewledger.plans.quality import table_census
from crewledger.plans.records import latest_salary
from crewledger.sources.catalog import count_tables, publish_store, scan_table
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import (
    IterationScratch,
    get_checkpoint_folder,
    stage,
    temporary_scratch,
)
from crewledger.sources.store import KEY_VIOLATIONS, Store
from crewledger.sources.typed_tables import (
    append_rows,
    recreate_table,
    write_typed_table,
)
from tests.datasets import make_small_company
from tests.support import assert_matches_sql, assert_same_rows, create_df, collect_rows

NOTES_SPEC = TableSpec(
    (
        ColumnSpec("id", "int"),
        ColumnSpec("text", max_length=3),
        ColumnSpec("tag", required=False),
    ),
    primary_key=("id",),
    unique_keys=(("tag",),),
)


@pytest.fixture
def table(spark, tmp_path):
    return Store(spark, tmp_path)["numbers"]


def test_replace_and_append_persist_across_runs(spark, tmp_path, table):
    assert not table.exists()
    table.append(spark.range(50, 60))
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 1 AS id"))
    table.append(spark.range(7, 8))
    assert_same_rows(Store(spark, tmp_path)["numbers"].read(), [(1,), (2,), (7,)])


def test_interrupted_write_preserves_existing_data(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(KeyboardInterrupt), table.writing(replace=True) as writer:
        writer.put(spark.range(100))
        raise KeyboardInterrupt
    assert table.read().count() == 2
    assert len(table.unused_paths()) == 1
    assert table.replace(spark.range(3)).count() == table.read().count() == 3


def test_writer_removes_only_its_own_old_versions(spark, tmp_path, table):
    table.replace(spark.range(1))
    earlier_run_path = Path(table.paths()[0])
    later_run_table = Store(spark, tmp_path)["numbers"]
    for size in range(2, 6):
        later_run_table.replace(spark.range(size))
    assert earlier_run_path.exists()
    assert len(later_run_table.unused_paths()) == 2


def test_key_violations_raise_when_strict_and_are_reported_otherwise(spark, table):
    df = create_df(spark, zip([1, 1, 2, None]), "id bigint")
    with pytest.raises(ConstraintError):
        table.replace(df, key=["id"])
    assert not table.exists()
    assert table.replace(df, key=["id"], strict=False).count() == 4
    assert_same_rows(
        table.read(KEY_VIOLATIONS), [(1, "repeated_key", 2), (None, "null_key", 1)]
    )


def test_unique_key_allows_nulls(spark):
    df = create_df(spark, zip([1, 1, None, None]), "id bigint")
    assert collect_rows(find_key_violations(df, ["id"], primary=False)) == [
        (1, "repeated_key", 2)
    ]


def test_typed_table_resolves_columns_by_name_and_by_position(spark, table):
    write_typed_table(
        table, create_df(spark, [("abc", "1")], "text string, id string"), NOTES_SPEC
    )
    append_rows(
        table,
        create_df(spark, [(2, "", None)], "a bigint, b string, c string"),
        NOTES_SPEC,
    )
    assert table.read().dtypes == [("id", "int"), ("text", "string"), ("tag", "string")]
    assert_same_rows(table.read(), [(1, "abc", None), (2, "", None)])
    recreate_table(table, NOTES_SPEC)
    assert table.read().isEmpty()


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        (("1", "a", "new"), r"\(id\) is not a key"),
        (("2", "a", "old"), r"\(tag\) is not a key"),
        (("2", "abcd", None), "max_length of text"),
        (("2", None, None), "not_null of text"),
        (("two", "a", None), "type of id"),
    ],
)
def test_typed_table_rejects_constraint_violations(spark, table, row, complaint):
    schema = "id string, text string, tag string"
    table.replace(
        create_df(spark, [(1, "a", "old")], "id int, text string, tag string")
    )
    with pytest.raises(ConstraintError, match=complaint):
        append_rows(table, create_df(spark, [row], schema), NOTES_SPEC)
    assert collect_rows(table.read()) == [(1, "a", "old")]


def test_column_violations_include_zero_counts(spark):
    df = create_df(spark, [(2**40, "😀😀😀"), (None, "abcd")], "id bigint, text string")
    expected = [
        ("id", "not_null", 1),
        ("id", "type", 1),
        ("text", "not_null", 0),
        ("text", "max_length", 1),
    ]
    assert collect_rows(column_violations(df, NOTES_SPEC)) == expected


def test_stage_writes_to_checkpoint_folder(spark):
    assert all(
        get_checkpoint_folder(spark).path in uri
        for uri in stage(spark.range(3)).inputFiles()
    )


def test_temporary_scratch_deletes_only_files_staged_in_its_scope(spark):
    outer_df = stage(spark.range(3))
    with temporary_scratch(spark):
        files = [Path(urlparse(uri).path) for uri in stage(outer_df).inputFiles()]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_iteration_scratch_retains_only_last_iteration(spark):
    scratch = IterationScratch(spark)
    df = spark.range(3)
    files = []
    for _ in range(3):
        with scratch.next():
            df = stage(df)
        files.append(Path(urlparse(df.inputFiles()[0]).path))
    assert [file.exists() for file in files] == [False, False, True] and df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_table_census_counts_rows_across_two_namespaces(spark, small):
    spark.range(1).createOrReplaceTempView("not_a_table")
    rows_by_table = {
        row.table_name: row for row in table_census(spark, small).collect()
    }
    expected_counts = {
        name: len(rows) for name, rows in make_small_company().items()
    } | {"titles": 0, "statement_lines": 0}
    assert {
        name: row.row_count for name, row in rows_by_table.items()
    } == expected_counts
    statements_namespace = rows_by_table.pop("statement_lines").namespace_name
    (personnel_namespace,) = {row.namespace_name for row in rows_by_table.values()}
    assert personnel_namespace != statements_namespace
    assert not any(
        map(spark.catalog.databaseExists, (personnel_namespace, statements_namespace))
    )
    assert Extracts(spark, small)["employees"].count() == expected_counts["employees"]


def test_catalog_source_matches_folder_source(spark, small, tmp_path):
    store = Store(spark, tmp_path)
    downcast_df = Extracts(spark, small)["salaries"].selectExpr(
        "to_date", "from_date", "salary", "int(emp_no) AS emp_no"
    )
    store["salaries"].replace(downcast_df)
    publish_store(store, "personnel")
    assert_matches_sql(
        latest_salary(spark, "catalog:spark_catalog.personnel"), small, "latest_salary"
    )


def test_published_store_can_be_queried_by_name(spark, tmp_path):
    store = Store(spark, tmp_path / "with space")
    store["numbers"].replace(spark.range(2))
    publish_store(store, "published")
    store["numbers"].append(spark.range(2, 3))
    publish_store(store, "published")
    assert_same_rows(scan_table(spark, "published", "numbers"), [(0,), (1,), (2,)])
    assert collect_rows(count_tables(spark, ["published"])) == [
        ("published", "numbers", 3)
    ]


def test_tiered_compaction_of_appends_preserves_all_parts_across_runs(spark, tmp_path):
    Store(spark, tmp_path)["log"].replace(spark.range(1))
    for number in range(1, 9):
        if number % 3 == 1:
            table = Store(spark, tmp_path)["log"]
        with table.writing(replace=False) as writer:
            writer.put(spark.range(number, number + 1))
            if number % 2:
                writer.put(spark.range(number, number + 1), "odd")
        table.merge_appends(2)
        assert len(table.paths()) == 1 + number.bit_count()
        assert sorted(collect_rows(table.read())) == [
            (value,) for value in range(number + 1)
        ]
    assert_same_rows(
        Store(spark, tmp_path)["log"].read("odd"), [(1,), (3,), (5,), (7,)]
    )
