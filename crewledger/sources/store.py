"""Parquet tables with atomic overwrites, appends and upserts.

Spark's overwrite mode deletes the old files before writing the new ones, so a failure in between loses the
table, and a job cannot overwrite its own input. Here each write goes to a new folder and becomes visible only
once an empty commit marker of the same name exists in ``_commits``::

    latest_salary/
        _commits/00000001-replace-5f2c9a1e
        00000001-replace-5f2c9a1e/rows/part-....parquet

A table consists of its latest replace commit plus subsequent appends and upserts. An upsert is an append that also
lists the keys whose earlier rows it supersedes. A merge commit compacts the appends from a given sequence number
onward. Each table is assumed to have a single writer.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crewledger.functions.columns import quoted
from crewledger.operators.constraints import find_key_violations, validate_key
from crewledger.session import run_concurrently
from crewledger.sources.folders import Folder, OwnedPath
from crewledger.sources.scratch import get_checkpoint_folder

ROWS = "rows"
KEY_VIOLATIONS = "key_violations"
COLUMN_VIOLATIONS = "column_violations"

_SUPERSEDED_KEYS = "superseded_keys"
# Each upsert adds an anti join to every read, so the table is compacted once this many have accumulated.
_MOST_UPSERTS = 8

log = logging.getLogger(__name__)


class PendingWrite:
    """An uncommitted write. Its parts (named datasets such as loaded rows and rejects) are committed atomically."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self.schemas: dict[str, StructType] = {}

    def path(self, part: str) -> str:
        return (self._folder / part).path

    def put(self, df: DataFrame, part: str = ROWS, **options: str | int) -> DataFrame:
        """Write one part with the given Parquet writer options and return a DataFrame over the written files."""
        path = self.path(part)
        df.write.options(**options).parquet(path)
        self.schemas[part] = df.schema
        return self._folder.spark.read.schema(df.schema).parquet(path)

    def put_all(self, parts: Mapping[str, DataFrame]) -> None:
        """Write several parts concurrently."""
        run_concurrently(
            self._folder.spark, lambda part: self.put(parts[part], part), parts
        )

    def report(self, violations: DataFrame, part: str) -> None:
        """Write the violations found by a check as a part, and log a warning if there are any."""
        if count := self.put(violations, part).count():
            log.warning("%d findings in %s", count, self.path(part))

    def check_key(self, df: DataFrame, key: Sequence[str], strict: bool = True) -> None:
        """Raise if ``key`` has null or duplicate values. If ``strict`` is false, report the violations instead."""
        if strict:
            validate_key(df, key)
        else:
            self.report(find_key_violations(df, key), KEY_VIOLATIONS)


class Table:
    """A Parquet table backed by a commit log."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.folder = folder
        self._commits = folder / "_commits"
        self._schemas: dict[str, StructType] = {}
        self._own_writes: dict[str, tuple[OwnedPath, OwnedPath]] = {}

    def exists(self) -> bool:
        return bool(self._commits.data_names())

    def paths(self, part: str = ROWS) -> list[str]:
        """Return a part's folders for use with any Parquet reader. After upserts, ``sql`` excludes superseded rows."""
        write_folders = (
            self.folder / name for name in _active_commits(self._commits.data_names())
        )
        return [
            (folder / part).path
            for folder in write_folders
            if part == ROWS or part in folder.names()
        ]

    def read(self, part: str = ROWS) -> DataFrame:
        paths = self.paths(part)
        if not paths:
            raise FileNotFoundError(f"no {part} have been stored in {self.folder.path}")
        if part == ROWS and self._upserts():
            return self.spark.sql(self.sql())
        reader = self.spark.read
        if part in self._schemas:
            reader = reader.schema(self._schemas[part])
        return reader.parquet(*paths)

    def sql(self) -> str:
        """Build a SQL query that returns the table's current rows."""
        query = None
        for name in _active_commits(self._commits.data_names()):
            rows_path, keys_path = (
                (self.folder / name / part).absolute()
                for part in (ROWS, _SUPERSEDED_KEYS)
            )
            if "-upsert-" in name:
                key_columns = map(quoted, self.spark.read.parquet(keys_path).columns)
                join_condition = " AND ".join(
                    f"old.{column} = new.{column}" for column in key_columns
                )
                query = f"SELECT * FROM ({query}) old ANTI JOIN parquet.{quoted(keys_path)} new ON {join_condition}"
            query = " UNION ALL ".join(
                filter(None, [query, f"SELECT * FROM parquet.{quoted(rows_path)}"])
            )
        return query

    def replace(
        self,
        df: DataFrame,
        key: Sequence[str] = (),
        strict: bool = True,
        **options: str | int,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written files.

        If ``key`` is given and has null or duplicate values, this raises and leaves the table unchanged. If ``strict``
        is false, all rows are written and the offending keys are recorded in the ``KEY_VIOLATIONS`` part.
        """
        with self.writing(replace=True) as write:
            written_df = write.put(df, **options)
            if key:
                write.check_key(written_df, key, strict)
        return written_df

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        with self.writing(replace=False, batch_id=batch_id) as write:
            write.put(df)

    def upsert(
        self, keys_df: DataFrame, df: DataFrame, parts: Mapping[str, DataFrame]
    ) -> None:
        """Atomically delete the rows matching ``keys_df``, insert ``df``, and append to the other ``parts``.

        Only the delta is written, except when the upsert limit is reached and the whole table is compacted.
        """
        if self._upserts() < _MOST_UPSERTS:
            with self._writing("upsert") as write:
                write.put_all({**parts, ROWS: df, _SUPERSEDED_KEYS: keys_df})
            return
        with self._writing("replace") as write:
            write.put(
                df.unionByName(self.read().join(keys_df, keys_df.columns, "left_anti"))
            )
            for part, part_df in parts.items():
                write.put(
                    (
                        part_df.unionByName(self.read(part))
                        if self.paths(part)
                        else part_df
                    ),
                    part,
                )

    def merge_appends(self, merge_factor: int) -> None:
        """Run tiered compaction: merge the last ``merge_factor`` appends, then that many such merges, and so on.

        The data is unchanged. When called before every append, this keeps both the number of folders to read and the
        write amplification logarithmic in the number of appends.
        """
        if merge_factor < 2:
            raise ValueError("a merge needs at least two writes")
        while (
            len(
                recent_commits := _active_commits(self._commits.data_names())[
                    -merge_factor:
                ]
            )
            == merge_factor
        ):
            tier, *other_tiers = set(map(_compaction_tier, recent_commits))
            if other_tiers or tier is None:
                return
            write_folders = [self.folder / name for name in recent_commits]
            part_paths = [
                (part, (folder / part).path)
                for folder in write_folders
                for part in folder.data_names()
            ]
            with self._writing(
                f"merge{tier + 1}", f"-from{_first_write_number(recent_commits[0])}"
            ) as write:
                for part in dict(part_paths):
                    write.put(
                        self.spark.read.parquet(
                            *(path for name, path in part_paths if name == part)
                        ),
                        part,
                    )

    def writing(
        self, *, replace: bool, batch_id: int | None = None
    ) -> AbstractContextManager[PendingWrite]:
        """Open a write that is committed when the block exits without an error."""
        return self._writing(
            "replace" if replace else "append",
            "" if batch_id is None else f"-batch{batch_id}",
        )

    @contextmanager
    def _writing(self, operation: str, suffix: str = "") -> Iterator[PendingWrite]:
        previous_commits = self._commits.data_names()
        sequence_number = (
            int(previous_commits[-1].split("-")[0]) + 1 if previous_commits else 1
        )
        name = f"{sequence_number:08d}-{operation}-{uuid4().hex[:8]}{suffix}"
        folder = self.folder.make_child(name)
        self._own_writes[name] = (
            OwnedPath(self.spark, (self._commits / name).path),
            folder,
        )
        write = PendingWrite(folder)
        yield write
        self._commits.mark(name)
        self._schemas.update(write.schemas)
        if operation.startswith(("replace", "merge")):
            # Stop a long-running writer from accumulating versions. Retain the previous one for in-flight readers.
            self._remove_own_writes(keep=[*_active_commits(previous_commits), name])

    @contextmanager
    def leaving_no_versions(self) -> Iterator[None]:
        """On exit, delete this instance's writes that are not part of the table's current version.

        If the block fails, all its writes are rolled back, even committed ones. Other writers' folders are untouched.
        """
        keep = list(self._own_writes)
        try:
            yield
            keep = _active_commits(self._commits.data_names())
        finally:
            self._remove_own_writes(keep)

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, so it can be skipped when replayed after a restart."""
        return any(
            name.endswith(f"-batch{batch_id}") for name in self._commits.data_names()
        )

    def unused_paths(self) -> list[str]:
        """List superseded and uncommitted writes. Those from earlier runs are left to the owner's retention policy."""
        active_commits = _active_commits(self._commits.data_names())
        return [
            (self.folder / name).path
            for name in self.folder.data_names()
            if name not in active_commits
        ]

    def _upserts(self) -> int:
        return sum(
            "-upsert-" in name for name in _active_commits(self._commits.data_names())
        )

    def _remove_own_writes(self, keep: Sequence[str]) -> None:
        for name in self._own_writes.keys() - set(keep):
            for path in self._own_writes.pop(name):
                path.remove()


class Store:
    """A folder of tables: ``Store(spark, folder)["latest_salary"]``.

    Defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.folder = (
            Folder(spark, str(folder))
            if folder
            else get_checkpoint_folder(spark) / f"crewledger-{uuid4().hex}"
        )
        self._tables: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        return self._tables.setdefault(name, Table(self.folder / name))

    def names(self) -> list[str]:
        return [name for name in self.folder.data_names() if self[name].exists()]


def _active_commits(commits: list[str]) -> list[str]:
    """Return the latest replace commit and the commits after it, excluding those superseded by a merge."""
    active: list[str] = []
    for name in commits:
        while active and _first_write_number(active[-1]) >= _first_write_number(name):
            active.pop()
        active.append(name)
    return active


def _first_write_number(commit: str) -> int:
    """Return the sequence number of the earliest write that a commit covers."""
    if "-replace-" in commit:
        return 0
    return int(commit.partition("-from")[2] or commit.partition("-")[0])


def _compaction_tier(commit: str) -> int | None:
    """Return how many times an append or merge commit's rows have been compacted, or None for other commits."""
    match = re.search(r"-(?:append|merge(\d+))-", commit)
    return int(match[1] or 0) if match else None
