"""A merge-on-read table whose upsert cost scales with the batch size rather than the table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from crewledger.operators.latest import deduplicate_by_key
from crewledger.sources.store import Table


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Key columns must not be null.

    Upserts append new row versions, and reads return the latest version per key. Once ``compact_after``
    writes have accumulated, the next upsert compacts the table and drops superseded versions.
    """

    table: Table
    key: Sequence[str]
    compact_after: int = 20

    def upsert(self, df: DataFrame, batch_id: int, keep: str | None = None) -> None:
        """Insert or replace one row per key. If ``keep`` names a column, keys where it is false are deleted."""
        versions = (
            df.withColumnRenamed(keep, "_live")
            if keep
            else df.withColumn("_live", lit(True))
        )
        versions = versions.withColumn("_batch", lit(batch_id).cast("bigint"))
        should_compact = len(self.table.paths()) >= self.compact_after
        with self.table.writing(replace=should_compact, batch_id=batch_id) as write:
            write.put(
                self._newest(versions.unionByName(self.table.read()))
                if should_compact
                else versions
            )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``."""
        versions = self.table.read()
        if only is not None:
            versions = versions.join(only, list(self.key), "left_semi")
        return self._newest(versions).drop("_live", "_batch")

    def _newest(self, versions: DataFrame) -> DataFrame:
        return deduplicate_by_key(versions, self.key, [desc("_batch")]).filter("_live")
