"""Apply a change data capture (CDC) feed of upserts and deletes to a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from crewledger.operators.joins import lookup_join


def get_latest_changes(
    changes: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the change with the greatest ``order_by`` values for each key. Also supports streaming DataFrames."""
    value_columns = [name for name in changes.columns if name not in (*key, *order_by)]
    return (
        changes.groupBy(*key)
        .agg(F.max(struct(*order_by, *value_columns)).alias("_winner"))
        .select(*key, "_winner.*")
    )


def apply_changes(
    target_df: DataFrame,
    winners: DataFrame,
    key: Sequence[str],
    is_delete_col: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Merge the latest change per key (``winners``) into ``target_df``.

    All target rows with a changed key are removed, and the change's row is inserted unless it is a delete.
    ``winners`` is read more than once, so it should be stored or staged. See ``salted_join`` for ``skewed_like``.
    """
    unchanged_df = lookup_join(
        target_df, winners.select(*key), key, "left_anti", skewed_like=skewed_like
    )
    return (
        winners.filter(~col(is_delete_col))
        .select(*target_df.columns)
        .unionByName(unchanged_df)
    )
