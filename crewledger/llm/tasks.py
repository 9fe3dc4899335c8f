"""Helpers for running this package's Python code in Spark tasks: Arrow UDFs, text batching and file I/O."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crewledger.llm.text_arrays import SLICE_BYTES, iter_slices
from crewledger.session import SHUFFLE_PARTITIONS_KEY
from crewledger.shipping import ship_package
from crewledger.sources.folders import Folder
from crewledger.sources.scratch import new_scratch_folder

# Keep batches small, since the executor and its Python worker hold several off-heap copies of each.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"

# Takes a slice of texts and returns one column per output field, each with one value per text.
TextFunction = Callable[[pa.Array], Iterable]


def per_text(
    spark: SparkSession,
    func: TextFunction,
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column in size-bounded slices of whole texts, returning a ``schema_ddl`` struct."""
    _prepare_session(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def to_struct_array(columns: Iterable) -> pa.Array:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            to_struct_array(func(texts[row_slice]))
            for row_slice in iter_slices(texts, slice_bytes)
        ]
        _release_arrow_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply, schema)(col("text").cast("string"))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Iterable]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each output batch as plain columns, in ``schema_ddl`` order."""
    _prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = pa.schema(list(to_arrow_type(schema)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], slice_bytes):
            yield batch[row_slice]
        _release_arrow_memory()


def spread(df: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using the session's shuffle partition count or ``min_partitions`` if that is larger."""
    if min_partitions > int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)):
        return df.repartition(min_partitions, *keys)
    return df.repartition(*keys)


def resolve_output_folder(spark: SparkSession, path: str | None) -> str:
    """Return the fully qualified output folder: ``path``, which must be empty, or a new scratch folder by default."""
    folder = Folder(spark, str(path)) if path else new_scratch_folder(spark)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    return folder.absolute()


@contextmanager
def publish_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file from a task to a temporary path and rename it on completion. A retry replaces the whole file."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for reading from a task."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already configured.

    The setting is not restored afterwards because DataFrames are evaluated lazily.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_arrow_memory() -> None:
    """Release unused Arrow pool memory. Workers are reused across tasks, so later operators would otherwise lose it."""
    pa.default_memory_pool().release_unused()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
