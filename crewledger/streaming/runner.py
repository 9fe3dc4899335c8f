"""Start streaming queries that write to stored tables, and process source tables incrementally."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from crewledger.session import (
    SHUFFLE_PARTITIONS_KEY,
    STATE_STORE_SETTINGS,
    get_max_batch_bytes,
    temporary_settings,
)
from crewledger.sources.extracts import Extracts
from crewledger.sources.folders import Folder
from crewledger.sources.scratch import temporary_scratch
from crewledger.sources.store import Store, Table

# Split even a small backlog into this many micro-batches, provided there are enough files.
_MIN_BATCHES = 3
# Minimum files per batch for a copied source, so that batches are evenly sized and read in parallel.
_FILES_PER_BATCH = 4
_ROWS_PER_COPIED_FILE = 5_000_000
_ROWS_PER_STATE_PARTITION = 1_000_000


def start_stream(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``write_batch``.

    ``write_batch`` must commit the batch to ``table`` as its final step. With an ``interval`` such as ``"1 minute"``
    the query runs until stopped; otherwise it stops once all available data is processed. The checkpoint is stored in
    the table's folder, so neither can be paired with the table or checkpoint of another stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds_batch(batch_id):
            # Already committed, but the batch must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_scratch(table.spark):
                write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (table.folder / "_checkpoint").path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def process_available_data(
    tables: Extracts,
    table_name: str,
    store: Store,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Process a source table's new rows in bounded micro-batches, using the query created by ``start_query``.

    A directory source is read in place, and the checkpoint tracks which files are new. Modifying a previously seen
    file raises an error. A single file or a catalog table cannot be monitored, so its new rows are copied to an inbox
    directory in ``store``. Deletes in the source are not propagated. The query must tolerate duplicate delivery of
    a row.
    """
    spark = tables.spark
    source_df = tables[table_name]
    folder = Folder(tables.spark, tables.path(table_name))
    row_count = source_df.count()
    if not tables.namespace and folder.is_folder():
        _require_unchanged_files(folder.path, store[f"_{table_name}_files"])
    else:
        folder = _copy_new_rows(
            source_df, row_count, store.folder / f"{table_name}_inbox"
        )
    options = {
        "maxFilesPerTrigger": compute_files_per_batch(spark, folder.path),
        "maxFileAge": "36500d",
    }
    stream_df = (
        spark.readStream.schema(source_df.schema)
        .options(**options)
        .parquet(folder.path)
    )
    # A query captures the session config at startup, so the overrides can be reverted once it has started.
    with temporary_settings(spark, _state_partition_settings(spark, row_count)):
        query = start_query(stream_df)
    query.awaitTermination()


def compute_files_per_batch(spark: SparkSession, folder: str) -> int:
    """Return the largest file count that fits the batch byte limit and still yields several batches (minimum 1)."""
    file_count, max_file_bytes = (
        _list_files(spark, folder).agg(count("*"), F.max("length")).first()
    )
    files_per_batch = math.ceil(file_count / _MIN_BATCHES)
    if files_per_batch * (_MIN_BATCHES - 1) >= file_count:
        files_per_batch -= 1
    return max(
        1, min(files_per_batch, get_max_batch_bytes(spark) // (max_file_bytes or 1))
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .drop("content")
    )


def _require_unchanged_files(folder: str, manifest: Table) -> None:
    files_df = _list_files(manifest.spark, folder)
    if manifest.exists() and (
        changed_file := files_df.join(manifest.read(), "path", "left_semi")
        .subtract(manifest.read())
        .first()
    ):
        raise RuntimeError(
            f"{changed_file.path} has changed since it was streamed; deliver new rows in new files"
        )
    manifest.replace(files_df)


def _copy_new_rows(df: DataFrame, row_count: int, inbox: Folder) -> Folder:
    """Append the rows missing from ``inbox``. Diffing against the inbox lets a rerun complete an interrupted copy."""
    if inbox.data_names():
        df = df.subtract(inbox.spark.read.schema(df.schema).parquet(inbox.path))
        if df.isEmpty():
            return inbox
    rows_per_file = min(
        math.ceil(row_count / (_MIN_BATCHES * _FILES_PER_BATCH)), _ROWS_PER_COPIED_FILE
    )
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        inbox.path
    )
    return inbox


def _state_partition_settings(spark: SparkSession, row_count: int) -> dict[str, str]:
    """Return state store settings with no more shuffle partitions than needed.

    Every partition writes state in every batch, and Spark never coalesces small state partitions.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_STATE_PARTITION
    )
    settings = {
        key: spark.conf.get(key, None) or default
        for key, default in STATE_STORE_SETTINGS.items()
    }
    return {
        **settings,
        SHUFFLE_PARTITIONS_KEY: str(
            min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
        ),
    }
