"""Helpers for building small source folders and for comparing results."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crewledger.functions.dates import OPEN_END_DATE
from crewledger.jobs import load_reference_sql
from crewledger.sources.extracts import SCHEMAS
from crewledger.sources.folders import Folder, OwnedPath

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at_commit(table: str, number: int = 1, after: bool = False) -> Iterator[None]:
    """Raise ``Stopped`` just before (or ``after``) the ``number``-th commit to ``table`` within the block."""
    original_mark = Folder.mark
    commit_counter = itertools.count(1)

    def mark_or_crash(folder: Folder, name: str, content: bytes = b"") -> OwnedPath:
        should_crash = (
            folder.path.endswith(f"/{table}/_commits")
            and next(commit_counter) == number
        )
        if not should_crash:
            return original_mark(folder, name, content)
        if after:
            original_mark(folder, name, content)
        raise Stopped

    with mock.patch.object(Folder, "mark", mark_or_crash):
        yield


def day(text: str) -> date:
    return OPEN_END_DATE if text == "open" else date.fromisoformat(text)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Rows under a schema such as ``"id bigint, since date"``. Dates may be given as text."""
    fields = [field.split() for field in schema.split(", ")]
    records = [
        {
            name: day(value) if dtype == "date" and isinstance(value, str) else value
            for (name, dtype), value in pairs
        }
        for pairs in (zip(fields, row, strict=True) for row in rows)
    ]
    return pa.Table.from_pylist(
        records, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_extracts(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the given tables to a source folder as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def query(folder: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a 1e-9 tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str, name: str) -> None:
    """Assert that the result has the same column names, types and rows as the named reference SQL query."""
    expected = query(folder, load_reference_sql(name))
    duckdb_types = [
        (column, str(dtype).lower()) for column, dtype, *_ in expected.description
    ]
    assert result.dtypes == [
        (column, _SPARK_TYPE_NAMES.get(dtype, dtype)) for column, dtype in duckdb_types
    ]
    assert_same_rows(result, expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> list:
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]
