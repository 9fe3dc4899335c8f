"""The statement table's schema and load jobs.

The ``statement_lines`` extract archives the export files, one row per line. The load jobs read text files from
``export_dir`` if it is given; otherwise they write the archive back out to scratch files and read those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.constraints import ColumnSpec, TableSpec, column_violations
from crewledger.sources.delimited import (
    LOAD_COUNTS,
    IS_RECORD,
    LINE_KEY,
    REJECT_COLUMNS,
    append_new_files,
    flag_duplicate_keys,
    load_delimited,
    parse_lines,
    get_rejected_lines,
    split_fields,
)
from crewledger.sources.extracts import Extracts
from crewledger.sources.folders import Folder
from crewledger.sources.scratch import new_scratch_folder, stage
from crewledger.sources.store import Store
from crewledger.sources.text_files import list_text_files, write_text_files

# Schema of an export line in field order, with column constraints and the table's primary and unique keys.
STATEMENT_TABLE = TableSpec(
    columns=(
        ColumnSpec("key_primary", "bigint"),
        ColumnSpec("key_second_01", max_length=50, required=False),
        ColumnSpec("key_second_02", max_length=50, required=False),
        ColumnSpec("xls_row_seq", "bigint"),
        ColumnSpec("sql_statement", max_length=320),
        ColumnSpec("sql_source", max_length=50),
        ColumnSpec("chapter", "int"),
        ColumnSpec("sql_statement_root", max_length=57),
        ColumnSpec("input_src", max_length=50),
        ColumnSpec("input_src_dttm", "timestamp_ntz"),
    ),
    primary_key=("key_primary",),
    unique_keys=(("xls_row_seq",),),
)


def statement_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse non-header export lines into typed columns. Unparseable values become null, and no lines are dropped."""
    parsed = parse_lines(_read_archived_records(spark, source_dir), STATEMENT_TABLE)
    return parsed.select(*LINE_KEY, "field_count", *STATEMENT_TABLE.names)


def statement_column_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count required-field, type and length violations per column and rule, for export lines with exactly ten fields."""
    fields = split_fields(_read_archived_records(spark, source_dir), STATEMENT_TABLE)
    return column_violations(
        fields.filter(f"field_count = {len(STATEMENT_TABLE.columns)}"), STATEMENT_TABLE
    )


def statement_load_rejects(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every export line that a load rejects, with the rejection reason, so that it can be corrected."""
    parsed = parse_lines(_read_archived_records(spark, source_dir), STATEMENT_TABLE)
    staged = stage(
        parsed.select(
            *REJECT_COLUMNS, *(name for key in STATEMENT_TABLE.keys for name in key)
        )
    )
    return Store(spark, output_dir)["statement_quarantine"].replace(
        get_rejected_lines(flag_duplicate_keys(staged, STATEMENT_TABLE))
    )


def statement_file_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Overwrite the typed statement table with the contents of the export files, keeping the first line for each key.

    Invalid and duplicate lines are written alongside the table with their rejection reasons.
    """
    table = Store(spark, output_dir)["statement_file_load"]
    load_delimited(
        table,
        [_resolve_export_folder(spark, source_dir, export_dir).path],
        STATEMENT_TABLE,
    )
    return table.read()


def statement_append_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Incrementally append new export files, skipping keys already in the table, and return line counts per file.

    Files are loaded in name order, split into ``runs`` batches that are committed separately. The load is
    idempotent, and a restart loads only the unfinished batches.
    """
    table = Store(spark, output_dir)["statement_append_load"]
    files = list(
        list_text_files(_resolve_export_folder(spark, source_dir, export_dir)).items()
    )
    batch_size = -(-len(files) // runs)
    for batch_index in range(runs):
        append_new_files(
            table,
            dict(files[batch_index * batch_size : (batch_index + 1) * batch_size]),
            STATEMENT_TABLE,
        )
    return table.read(LOAD_COUNTS)


def _read_archived_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return Extracts(spark, source_dir)["statement_lines"].filter(IS_RECORD)


def _resolve_export_folder(
    spark: SparkSession, source_dir: str, export_dir: str | None
) -> Folder:
    if export_dir:
        return Folder(spark, str(export_dir))
    folder = new_scratch_folder(spark)
    write_text_files(Extracts(spark, source_dir)["statement_lines"], folder.path)
    return folder
