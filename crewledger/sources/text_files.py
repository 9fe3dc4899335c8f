"""Read and write text files as rows of ``file_name``, ``line_no`` and ``raw_line``.

A file in an export folder is either a plain file, which Spark reads in parallel splits, or a folder of parts
partitioned as ``file=<id>/first_line=<n>/``, so that a large file can also be written and delivered in parallel. The id
is used as the file name and lines are numbered consecutively from ``first_line``, unless the folder's ``_labels``
metadata table overrides them. Only a line feed terminates a line, so carriage returns are preserved.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    row_number,
    substring_index,
    url_decode,
)

from crewledger.operators.joins import broadcast_if_small
from crewledger.sources.folders import Folder
from crewledger.sources.scratch import stage, stage_and_count

LINES_PER_PART = 500_000

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_SCAN_COLUMNS = (
    "value AS raw_line",
    "_metadata.file_path AS _path",
    "_metadata.file_block_start AS _split",
)
_PART_PREFIX = "file="
_PART_PATH_PATTERN = f"/{_PART_PREFIX}([^/]+)/first_line=(-?[0-9]+)/[^/]*$"
# One row for each part's first line, plus one per line whose ``line_no`` differs from its sequential ``_counted``.
_PART_METADATA_PATH = "_labels/rows"
_PART_METADATA_SCHEMA = (
    "file string, first_line bigint, _counted bigint, file_name string, line_no bigint"
)


def write_text_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append numbered lines to an export folder, splitting each file into parts of bounded size.

    The part metadata preserves arbitrary file names and gaps in line numbers. It is written first, so that a streaming
    reader never sees a part without its metadata.
    """
    window = Window.partitionBy(
        "file_name", expr(f"floor((line_no - 1) / {int(lines_per_part)})")
    ).orderBy("line_no")
    partitioned_df = lines.withColumns(
        {"file": md5("file_name"), "first_line": first("line_no").over(window)}
    )
    metadata = partitioned_df.withColumn(
        "_counted", col("first_line") + row_number().over(window) - 1
    )
    metadata = metadata.filter("line_no = first_line OR line_no <> _counted").drop(
        "raw_line"
    )
    metadata.write.mode("append").parquet(f"{folder}/{_PART_METADATA_PATH}")
    (
        partitioned_df.sortWithinPartitions("file", "first_line", "line_no")
        .select("file", "first_line", "raw_line")
        .write.partitionBy("file", "first_line")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(folder)
    )


def list_text_files(folder: Folder) -> dict[str, str]:
    """Return a mapping of file name to path for an export folder, sorted by name."""
    metadata = _read_part_metadata(folder.spark, [folder.path]).select(
        concat(lit(_PART_PREFIX), "file"), "file_name"
    )
    names = {entry: entry.removeprefix(_PART_PREFIX) for entry in folder.data_names()}
    names |= {
        entry: name for entry, name in metadata.distinct().collect() if entry in names
    }
    return dict(sorted((name, (folder / entry).path) for entry, name in names.items()))


def scan_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files at or under ``paths`` as ``raw_line``, with the internal columns ``add_line_numbers`` needs."""
    return (
        spark.read.options(**_READ_OPTIONS)
        .text([_escape_glob(path) for path in paths])
        .selectExpr(*_SCAN_COLUMNS)
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the files that arrive in ``folder``, with the same columns as ``scan_text``."""
    reader = spark.readStream.options(
        **_READ_OPTIONS, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.text(_escape_glob(folder)).selectExpr(*_SCAN_COLUMNS)


def add_line_numbers(
    spark: SparkSession, scanned_df: DataFrame, paths: Sequence[str]
) -> DataFrame:
    """Stage the lines scanned from ``paths`` and add their ``file_name`` and ``line_no``.

    ``scanned_df`` may have extra columns, but must still contain every line in read order. Lines are numbered within
    each split and offset by the cumulative split sizes, so no file has to be processed by a single task.
    """
    lines = stage(scanned_df.withColumn("_id", monotonically_increasing_id()), spark)
    decoded_path = url_decode(replace("_path", lit("+"), lit("%2B")))
    file_id, first_line = (
        nullif(regexp_extract(decoded_path, _PART_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("_path").orderBy("_split")
    )
    metadata = _read_part_metadata(
        spark, {re.sub(f"/{_PART_PREFIX}[^/]+$", "", path) for path in paths}
    )
    split_offsets, split_count = stage_and_count(
        lines.groupBy("_path", "_split")
        .agg(count("*").alias("_lines"), F.max("_id").alias("_last_id"))
        .select(
            "_path",
            "_split",
            coalesce(file_id, substring_index(decoded_path, "/", -1)).alias("_file"),
            coalesce(first_line.cast("bigint"), lit(1)).alias("_first"),
            (cumulative_lines - 1 - col("_last_id")).alias("_shift"),
        )
        .join(
            metadata.selectExpr("file AS _file", "file_name").distinct(),
            "_file",
            "left",
        )
        .withColumn("file_name", coalesce("file_name", "_file"))
    )
    overrides = metadata.filter("line_no <> _counted").selectExpr(
        "struct(file, first_line, _counted) _place", "line_no"
    )
    joined_df = lines.join(
        broadcast_if_small(split_offsets, split_count), ["_path", "_split"]
    )
    line_no_expr = "_first + _id + _shift"
    if override_count := overrides.count():
        join_key = expr(
            f"struct(_file AS file, _first AS first_line, {line_no_expr} AS _counted)"
        )
        override_lookup = broadcast_if_small(overrides.distinct(), override_count)
        joined_df = joined_df.withColumn("_place", join_key).join(
            override_lookup, "_place", "left"
        )
        line_no_expr = f"coalesce(line_no, {line_no_expr})"
    internal_columns = "_path", "_split", "_id", "_shift", "_file", "_first", "_place"
    return joined_df.withColumn("line_no", expr(line_no_expr)).drop(*internal_columns)


def _read_part_metadata(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    tables = (Folder(spark, folder) / _PART_METADATA_PATH for folder in folders)
    return spark.read.schema(_PART_METADATA_SCHEMA).parquet(
        *(_escape_glob(table.path) for table in tables if table.names())
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
