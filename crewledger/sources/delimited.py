"""Load tab-separated exports into a table defined by a ``TableSpec``.

The format has a header line, no quoting, backslash escapes, and fields in the order of the table's columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    split,
    transform,
    when,
)

from crewledger.functions.columns import any_condition, quoted
from crewledger.functions.text import decode_field, parse_strict
from crewledger.operators.constraints import TableSpec
from crewledger.operators.first_come import find_rejected_rows
from crewledger.operators.joins import broadcast_if_small
from crewledger.operators.reshape import union_by_name
from crewledger.sources.scratch import stage_and_count, temporary_scratch
from crewledger.sources.store import ROWS, Table
from crewledger.sources.text_files import add_line_numbers, scan_text

IS_RECORD = "line_no <> 1"
LINE_KEY = ("file_name", "line_no")
REJECT_COLUMNS = (*LINE_KEY, "raw_line", "reason")

# Additional table parts that a load commits together with the rows.
REJECTS = "rejects"
LOAD_COUNTS = "accounts"

# Reject reason for each column constraint, in order of precedence.
_REJECT_REASON_BY_RULE = {
    "not_null": "null_value",
    "type": "bad_type",
    "max_length": "too_long",
}


def split_fields(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``field_count`` and a decoded string column per declared column, null if the field count is wrong."""
    line = expr(
        "if(endswith(raw_line, chr(13)), left(raw_line, length(raw_line) - 1), raw_line)"
    )
    # Wrap the fields in a generator so they are decoded only once, regardless of filter pushdown.
    fields = explode(array(transform(split(line, "\t"), decode_field)))
    is_complete = f"size(_fields) = {len(spec.columns)}"
    return lines.withColumn("_fields", fields).selectExpr(
        *lines.columns,
        "size(_fields) AS field_count",
        *(
            f"if({is_complete}, _fields[{i}], NULL) AS {quoted(name)}"
            for i, name in enumerate(spec.names)
        ),
    )


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``field_count``, the typed columns, and a reject ``reason`` that is null for valid lines.

    Unparseable values become null. Invalid lines are retained and never fail the job.
    """
    fields = split_fields(lines, spec).withColumns(
        {
            f"_typed_{column.name}": parse_strict(column.name, column.data_type)
            for column in spec.columns
        }
    )
    typed_columns = {name: col(f"_typed_{name}") for name in spec.names}
    violations_by_rule = defaultdict(list)
    for column in spec.columns:
        for rule, is_violated in column.breaches(
            col(column.name), typed_columns[column.name]
        ).items():
            violations_by_rule[rule].append(is_violated)
    reason = when(col("field_count") != len(spec.columns), "field_count")
    for rule, name in _REJECT_REASON_BY_RULE.items():
        reason = reason.when(any_condition(violations_by_rule[rule]), name)
    return fields.select(
        *lines.columns,
        "field_count",
        *(value.alias(name) for name, value in typed_columns.items()),
        reason.alias("reason"),
    )


def read_delimited(
    spark: SparkSession, paths: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Return the numbered, parsed lines of export files, including headers. Each file is read and parsed once."""
    return add_line_numbers(spark, parse_lines(scan_text(spark, paths), spec), paths)


def flag_duplicate_keys(
    parsed_df: DataFrame, spec: TableSpec, existing_df: DataFrame | None = None
) -> DataFrame:
    """Set ``reason`` on valid lines that duplicate a key of an earlier accepted line or a row in ``existing_df``.

    ``parsed_df`` is read several times, so it should be staged. Only its key columns are shuffled.
    """
    if not spec.keys:
        return parsed_df
    if any(
        not column.required and column.name in key
        for column in spec.columns
        for key in spec.keys
    ):
        raise ValueError("the key columns of a loaded table must be required")
    candidates = parsed_df.filter(f"{IS_RECORD} AND reason IS NULL")
    if existing_df is not None:
        # Existing rows have a null file name, so they sort first and take precedence over new lines.
        candidates = union_by_name([candidates, existing_df])
    duplicates, count = stage_and_count(
        find_rejected_rows(candidates, spec.keys, LINE_KEY)
    )
    reasons = [
        "duplicate_primary" if key == spec.primary_key else "duplicate_unique"
        for key in spec.keys
    ]
    return (
        parsed_df.join(broadcast_if_small(duplicates, count), list(LINE_KEY), "left")
        .withColumn("reason", coalesce("reason", get(lit(reasons), "taken_key")))
        .drop("taken_key")
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the non-header lines that have no reject ``reason``."""
    return validated_df.filter(f"{IS_RECORD} AND reason IS NULL")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected non-header lines with their raw text and ``reason``."""
    return validated_df.filter(f"{IS_RECORD} AND reason IS NOT NULL").select(
        *REJECT_COLUMNS
    )


def load_delimited(
    table: Table, paths: Sequence[str], spec: TableSpec, replace: bool = True
) -> None:
    """Load export files in file name and line order, either overwriting or appending to the table.

    The accepted rows, the ``REJECTS`` with their reasons, and the per-file ``LOAD_COUNTS`` are committed atomically.
    """
    existing_df = table.read() if not replace and table.exists() else None
    with temporary_scratch(table.spark), table.writing(replace=replace) as write:
        validated_df = flag_duplicate_keys(
            read_delimited(table.spark, paths, spec), spec, existing_df
        )
        accepted_df = get_accepted_rows(validated_df).select(*spec.names)
        write.put_all(
            {
                ROWS: accepted_df,
                REJECTS: get_rejected_lines(validated_df),
                LOAD_COUNTS: _count_records_by_file(validated_df),
            }
        )


def append_new_files(
    table: Table, paths_by_name: Mapping[str, str], spec: TableSpec
) -> None:
    """Append only the files not yet recorded in ``LOAD_COUNTS``, so that reruns are idempotent."""
    if not table.exists():
        load_delimited(table, list(paths_by_name.values()), spec)
        return
    names_df = table.spark.createDataFrame(
        pa.table({"file_name": pa.array(list(paths_by_name), pa.string())})
    )
    new_paths = [
        paths_by_name[name]
        for (name,) in names_df.join(
            table.read(LOAD_COUNTS), "file_name", "left_anti"
        ).collect()
    ]
    if new_paths:
        load_delimited(table, new_paths, spec, replace=False)


def _count_records_by_file(validated_df: DataFrame) -> DataFrame:
    return validated_df.groupBy("file_name").agg(
        expr(f"count_if({IS_RECORD}) AS records"),
        expr(f"count_if({IS_RECORD} AND reason IS NULL) AS loaded"),
        expr(f"count_if({IS_RECORD} AND startswith(reason, 'duplicate')) AS skipped"),
        expr(
            f"count_if({IS_RECORD} AND NOT startswith(reason, 'duplicate')) AS invalid"
        ),
    )
