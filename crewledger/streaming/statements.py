"""Ingest statement export files into a staging table as they arrive in a folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from crewledger.operators.reshape import union_by_name
from crewledger.plans.statements.loading import STATEMENT_TABLE
from crewledger.sources.delimited import (
    LINE_KEY,
    REJECTS,
    get_accepted_rows,
    parse_lines,
    get_rejected_lines,
)
from crewledger.sources.extracts import Extracts
from crewledger.sources.folders import Folder
from crewledger.sources.scratch import stage, temporary_scratch
from crewledger.sources.store import Store, Table
from crewledger.sources.text_files import (
    add_line_numbers,
    scan_text,
    read_text_stream,
    write_text_files,
)
from crewledger.streaming.runner import compute_files_per_batch, start_stream

# Each batch adds a folder that readers must list, so compact them once there are this many.
_MERGE_STAGING_AFTER = 100


def start_statement_ingest(
    folder: str,
    staging: Table,
    max_files_per_batch: int = 100,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid lines from each new file in ``folder`` to ``staging``, and invalid lines to its ``REJECTS``.

    Both are written in a single commit per batch. Key constraints are not checked, as files may arrive out of order.
    """
    parsed = parse_lines(
        read_text_stream(staging.spark, folder, max_files_per_batch), STATEMENT_TABLE
    )
    return start_stream(
        parsed, staging, partial(_stage_lines, staging, folder), interval
    )


def stream_statement_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Stream export files into a typed staging table and a quarantine, and return valid and invalid counts per file.

    Files are read from ``export_dir`` if given, and otherwise recreated from the archive.
    """
    store = Store(spark, output_dir)
    staging = store["statement_staging"]
    folder = str(
        export_dir
        or _export_archived_lines(
            Extracts(spark, source_dir), store.folder / "statement_inbox"
        )
    )
    raw_lines_df = scan_text(spark, [folder])
    if raw_lines_df.inputFiles():
        start_statement_ingest(
            folder, staging, compute_files_per_batch(spark, folder)
        ).awaitTermination()
    elif not staging.exists():
        _stage_lines(staging, folder, parse_lines(raw_lines_df, STATEMENT_TABLE))
    return (
        union_by_name([staging.read(), staging.read(REJECTS)])
        .groupBy("file_name")
        .agg(
            expr("count_if(reason IS NULL) AS valid_lines"),
            count("reason").alias("invalid_lines"),
            F.max("input_src_dttm").alias("latest_entry"),
        )
    )


def _stage_lines(
    staging: Table, folder: str, parsed: DataFrame, batch_id: int | None = None
) -> None:
    lines_df = add_line_numbers(staging.spark, parsed, [folder])
    staging.merge_appends(_MERGE_STAGING_AFTER)
    with staging.writing(replace=False, batch_id=batch_id) as writer:
        writer.put(
            get_accepted_rows(lines_df).select(*LINE_KEY, *STATEMENT_TABLE.names)
        )
        writer.put(get_rejected_lines(lines_df), REJECTS)


def _export_archived_lines(tables: Extracts, inbox: Folder) -> str:
    """Write the archived lines missing from ``inbox`` to it as text files, and return its path."""
    spark = tables.spark
    lines_df = tables["statement_lines"]
    with temporary_scratch(spark):
        if inbox.data_names():
            existing_df = add_line_numbers(
                spark, scan_text(spark, [inbox.path]), [inbox.path]
            )
            lines_df = stage(lines_df.join(existing_df, list(LINE_KEY), "left_anti"))
        write_text_files(lines_df, inbox.path)
    return inbox.path
