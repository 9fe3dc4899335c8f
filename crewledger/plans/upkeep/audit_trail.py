"""Audit trail of every salary row version, with the times at which it was recorded and superseded.

The extract's rows are the initial versions, and each change other than a delete adds a version. A version is closed
by the next change to its key. The changes themselves, including deletes, are committed alongside the trail so that
late-arriving changes can be ordered correctly among them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from crewledger.operators.joins import lookup_join
from crewledger.operators.split_windows import add_next_row
from crewledger.plans.upkeep.corrections import CHANGE_KEY, CHANGE_ORDER
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage, stage_and_count, temporary_scratch
from crewledger.sources.store import Store, Table

RECORDED_CHANGES = "recorded_changes"

_SALARY_COLUMNS = ("emp_no", "salary", "from_date", "to_date")
_NULL_CHANGE_SQL = "CAST(NULL AS struct<changed_at: timestamp_ntz, change_id: bigint>)"


def initialize_audit_trail(audit_table: Table, salaries: DataFrame) -> None:
    """Write the rows of a salary history, including duplicates, as open-ended initial versions."""
    audit_table.replace(
        _to_version_rows(salaries, begun_by=_NULL_CHANGE_SQL, ended_by=_NULL_CHANGE_SQL)
    )


def record_changes(audit_table: Table, change_feed: DataFrame) -> None:
    """Add unrecorded changes to the audit trail in one commit, writing only the versions of the affected keys."""
    with temporary_scratch(audit_table.spark):
        new_changes, change_count = stage_and_count(change_feed.distinct())
        changes = new_changes
        if audit_table.paths(RECORDED_CHANGES):
            prior_changes = stage(
                lookup_join(
                    audit_table.read(RECORDED_CHANGES),
                    _keys(new_changes),
                    CHANGE_KEY,
                    "left_semi",
                    change_count,
                )
            )
            new_changes, change_count = stage_and_count(
                new_changes.join(prior_changes, "change_id", "left_anti")
            )
            changes = new_changes.unionByName(
                lookup_join(
                    prior_changes,
                    _keys(new_changes),
                    CHANGE_KEY,
                    "left_semi",
                    change_count,
                )
            )
        if not change_count:
            return

        current_change_sql = f"struct({', '.join(CHANGE_ORDER)})"
        first_changes = changes.groupBy(*CHANGE_KEY).agg(
            expr(f"min({current_change_sql}) AS next_change")
        )
        initial_rows = lookup_join(
            audit_table.read().filter("change_id IS NULL"),
            first_changes,
            CHANGE_KEY,
            at_most=change_count,
        )
        upserts = add_next_row(changes, CHANGE_KEY, CHANGE_ORDER, "next_change").filter(
            "NOT is_delete"
        )
        versions = _to_version_rows(
            initial_rows, _NULL_CHANGE_SQL, "next_change"
        ).union(_to_version_rows(upserts, current_change_sql, "next_change"))
        audit_table.upsert(
            _keys(new_changes), versions, {RECORDED_CHANGES: new_changes}
        )


def get_history_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the salary history with all changes recorded up to and including ``as_of`` applied."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    is_recorded = isnull("recorded_from") | (col("recorded_from") <= as_of_ts)
    not_superseded = isnull("recorded_to") | (col("recorded_to") > as_of_ts)
    return versions.filter(is_recorded & not_superseded).select(*_SALARY_COLUMNS)


def salary_audit_trail(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track when each salary row version was recorded and superseded, so that any past state can be reproduced.

    The first run initializes the trail from the extract, and every run adds its change feed. The result does not
    depend on arrival order, redelivery or how the feed is split across runs. ``change_id`` and ``recorded_from`` are
    null for the extract's rows; ``ended_by`` and ``recorded_to`` are null for current versions.
    """
    tables = Extracts(spark, source_dir)
    audit_table = Store(spark, output_dir)["salary_audit_trail"]
    if not audit_table.exists():
        initialize_audit_trail(audit_table, tables["salaries"])
    record_changes(audit_table, tables["salary_changes"])
    return audit_table.read()


def _keys(changes: DataFrame) -> DataFrame:
    return changes.select(*CHANGE_KEY).distinct()


def _to_version_rows(df: DataFrame, begun_by: str, ended_by: str) -> DataFrame:
    """Project rows to the audit trail schema. Each SQL expression gives a struct of a change's timestamp and ID."""
    return df.selectExpr(
        *_SALARY_COLUMNS,
        f"{begun_by}.change_id AS change_id",
        f"{begun_by}.changed_at AS recorded_from",
        f"{ended_by}.change_id AS ended_by",
        f"{ended_by}.changed_at AS recorded_to",
    )
