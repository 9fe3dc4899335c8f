"""Test the keyed load's scan pruning and its handling of null and skewed keys. All rows are synthetic."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql.functions import asc

from crewledger.operators.constraints import ConstraintError, column_violations
from crewledger.operators.joins import salt_skewed_keys
from crewledger.operators.split_windows import mark_first_per_key
from crewledger.plans.upkeep.keyed_load import (
    QUARANTINE,
    build_table_spec,
    keyed_source_load,
    load_with_quarantine,
)
from crewledger.sources.extracts import SCHEMAS, Extracts
from crewledger.sources.store import ROWS, Store, PendingWrite
from crewledger.sources.typed_tables import write_typed_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    write_extracts,
)


def test_table_and_quarantine_writes_use_partition_pruning(
    spark, awkward, tmp_path, monkeypatch, capsys
):
    salaries_df = Extracts(spark, awkward)["salaries"]
    original_put = PendingWrite.put
    input_files = set()
    partition_filters = {}

    def put_and_capture_plan(write, rows, part=ROWS):
        rows.explain()
        partition_filters[part] = re.findall(
            r"PartitionFilters: \[(.*?)\]", capsys.readouterr().out
        )
        input_files.update(rows.inputFiles())
        return original_put(write, rows, part)

    monkeypatch.setattr(PendingWrite, "put", put_and_capture_plan)
    load_with_quarantine(
        Store(spark, tmp_path)["salaries"], salaries_df, build_table_spec("salaries")
    )
    assert input_files.isdisjoint(salaries_df.inputFiles())
    for part in (ROWS, QUARANTINE):
        assert partition_filters[part] and all(
            "_loads" in scan_filter for scan_filter in partition_filters[part]
        )


def test_not_null_check_is_pushed_down_to_scan(spark, tmp_path, capsys):
    df = create_df(
        spark,
        [(1, None, "2020-01-01", None), (2, 5, None, None), (3, 5, None, None)],
        SCHEMAS["salaries"],
    )
    with (
        mock.patch(
            "crewledger.sources.typed_tables.column_violations", wraps=column_violations
        ) as violations_spy,
        pytest.raises(ConstraintError, match="^2 rows break not_null of from_date$"),
    ):
        write_typed_table(
            Store(spark, tmp_path)["salaries"], df, build_table_spec("salaries")
        )
    violations_spy.call_args.args[0].explain()
    assert (
        "PushedFilters: [Or(IsNull(emp_no),IsNull(from_date))]"
        in capsys.readouterr().out
    )


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_null_key_is_salted_and_has_one_first_row(spark):
    df = create_df(spark, [(None, value) for value in range(200)], "key int, value int")
    assert salt_skewed_keys(df, ["key"], "slice").select("slice").distinct().count() > 1
    marked_df = mark_first_per_key(df, ["key"], [asc("value")], "first")
    assert_same_rows(marked_df, [(None, value, value == 0) for value in range(200)])


@pytest.mark.usefixtures("as_if_huge")
def test_load_handles_skewed_null_and_duplicate_keys_and_empty_tables(spark, tmp_path):
    keys = (
        [(1, "2020-01-01"), (1, None), (None, None)] * 60
        + [(2, "2020-01-01"), (3, None)] * 2
        + [(4, "2020-01-01")]
    )
    tables = {
        "salaries": [
            (emp_no, index % 7 or None, start, "open")
            for index, (emp_no, start) in enumerate(keys)
        ],
        "titles": [(1, None, "2020-01-01", None)],
        "dept_emp": [(1, "d001", None, None)] * 60,
        "departments": [("", None), (None, "")],
    }
    source = write_extracts(tmp_path / "in", tables)
    original_conf = spark.conf.getAll
    assert_matches_sql(
        keyed_source_load(spark, source, tmp_path / "out"), source, "keyed_source_load"
    )
    assert Store(spark, tmp_path / "out")["departments"].read(QUARANTINE).columns == [
        "reason",
        "dept_no",
        "dept_name",
    ]
    assert spark.conf.getAll == original_conf
