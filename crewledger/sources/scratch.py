"""Stage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crewledger.session import temporary_settings
from crewledger.sources.folders import Folder, OwnedPath

# A flag has three partition values: true, false and null. Tasks skip the sort while below this many open writers.
PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
# Split the default row group size three ways, so the three writers buffer no more than a single one would.
_FLAG_ROW_GROUP_BYTES = (128 << 20) // 3

# Maps each checkpoint folder used so far to this application's scratch root inside it.
_scratch_roots: dict[str, str] = {}
_temporary_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "temporary_scratch", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without, and gets a temporary one."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="crewledger-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return Folder(spark, path)


def get_application_folder(spark: SparkSession) -> Folder:
    """Return this application's scratch root in the checkpoint folder. It is deleted when the application exits."""
    checkpoint_folder = get_checkpoint_folder(spark)
    if checkpoint_folder.path not in _scratch_roots:
        root = checkpoint_folder.make_child(f"crewledger-scratch-{uuid4().hex}")
        root.remove_at_exit()
        _scratch_roots[checkpoint_folder.path] = root.path
    return Folder(spark, _scratch_roots[checkpoint_folder.path])


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path that is cleaned up when the application or the enclosing ``temporary_scratch`` exits."""
    return (
        _temporary_scratch_folder.get() or get_application_folder(spark)
    ) / uuid4().hex


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the data this thread stages in the block on exit. DataFrames that read it must not be used afterwards."""
    folder = get_application_folder(spark).make_child(uuid4().hex)
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


class IterationScratch:
    """Scratch space for a loop where each iteration reads only the previous one: ``with scratch.next(): ...``.

    When an iteration ends, the previous iteration's staged data is deleted. The final iteration's data is retained.
    """

    def __init__(self, spark: SparkSession):
        self._parent = new_scratch_folder(spark)
        self._last: OwnedPath | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        folder = self._parent.make_child(uuid4().hex)
        with _use_scratch_folder(folder):
            yield
        if self._last:
            self._last.remove()
        self._last = folder


def stage(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back.

    This truncates the lineage, avoids recomputation, and gives Spark accurate size statistics for join planning.
    A streaming micro-batch belongs to a session with AQE disabled; pass ``spark`` to read it back in another session.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_folder(spark).path
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def stage_partitioned_by_flag(rows: DataFrame, flag_column: str) -> DataFrame:
    """Stage ``rows`` partitioned by a boolean column, so that filters on it benefit from partition pruning.

    The partition column moves to the end of the schema. Concurrent callers should run under
    ``PARTITIONED_WRITE_SETTINGS``, so that one thread does not revert the settings while another still needs them.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark).path
    with temporary_settings(spark, PARTITIONED_WRITE_SETTINGS):
        rows.write.option("parquet.block.size", _FLAG_ROW_GROUP_BYTES).parquet(
            path, partitionBy=flag_column
        )
    return spark.read.schema(rows.schema).parquet(path)


def stage_and_count(rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Stage ``rows`` and count those matching the SQL predicate. An unfiltered count reads only Parquet footers."""
    staged_df = stage(rows)
    return staged_df, staged_df.filter(where).count()


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``stage``, this preserves partitioning and the row order within partitions."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def _use_scratch_folder(folder: Folder) -> Iterator[None]:
    token = _temporary_scratch_folder.set(folder)
    try:
        yield
    finally:
        _temporary_scratch_folder.reset(token)
