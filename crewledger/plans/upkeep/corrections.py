"""Apply salary change feeds to stored tables.

Changes are keyed by employee and start date. The latest change per key wins, with ties broken by the highest ID.
Applied changes, including deletes, are committed with the table, and each new feed is compared against them. The
result is therefore independent of arrival order and redelivery, both within and across feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from crewledger.operators.changes import apply_changes, get_latest_changes
from crewledger.operators.joins import broadcast_if_small, lookup_join
from crewledger.operators.reshape import union_by_name
from crewledger.plans.records.latest import EMPLOYEE_KEY, latest_salary_rows
from crewledger.plans.records.snapshot import build_snapshot
from crewledger.sources.extracts import INTENDED_KEYS, Extracts
from crewledger.sources.scratch import stage, stage_and_count, temporary_scratch
from crewledger.sources.store import Store, Table

CHANGE_KEY = INTENDED_KEYS["salaries"]
CHANGE_ORDER = ("changed_at", "change_id")

# Auxiliary parts stored with a table: every applied change, and the original pay of refreshed employees.
APPLIED_CHANGES = "applied_changes"
ORIGINAL_PAY = "original_pay"

_PAY_COLUMNS = ("salary", "salary_from_date", "salary_to_date")


def winning_salary_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each employee and start date."""
    return get_latest_changes(changes, CHANGE_KEY, CHANGE_ORDER)


def merge_salary_changes(history: Table, changes: DataFrame) -> DataFrame:
    """Merge changes into a stored salary history in one commit, writing only those not yet applied."""
    with temporary_scratch(history.spark):
        new_changes, change_count = _get_unapplied_changes(history, changes)
        if change_count:
            upserts = new_changes.filter("NOT is_delete").select(
                *history.read().columns
            )
            history.upsert(
                new_changes.select(*CHANGE_KEY), upserts, {APPLIED_CHANGES: new_changes}
            )
    return history.read()


def refresh_snapshot(snapshot: Table, salaries: DataFrame, changes: DataFrame) -> None:
    """Recompute the latest salary of each affected employee from these and all previously applied changes.

    Only the affected employees' histories are shuffled, and only changed rows are written. ``salaries`` may or may
    not already include the changes.
    """
    with temporary_scratch(snapshot.spark):
        new_changes, change_count = _get_unapplied_changes(snapshot, changes)
        if not change_count:
            return
        affected_employees = new_changes.select("emp_no").distinct()
        prior_changes = lookup_join(
            _read_part_or_empty(snapshot, APPLIED_CHANGES, new_changes),
            affected_employees,
            EMPLOYEE_KEY,
            "left_semi",
            change_count,
        )
        latest_changes = stage(
            winning_salary_changes(union_by_name([new_changes, prior_changes]))
        )
        # Duplicate rows cannot affect the latest salary, so drop them before shuffling by key.
        histories = stage(
            lookup_join(
                salaries, affected_employees, EMPLOYEE_KEY, "left_semi", change_count
            ).distinct()
        )
        latest_salaries = latest_salary_rows(
            apply_changes(histories, latest_changes, CHANGE_KEY, "is_delete")
        )
        new_pay = affected_employees.join(
            latest_salaries.toDF("emp_no", *(f"new_{name}" for name in _PAY_COLUMNS)),
            "emp_no",
            "left",
        )

        snapshot_df = snapshot.read()
        pay_changed = " OR ".join(
            f"{name} IS DISTINCT FROM new_{name}" for name in _PAY_COLUMNS
        )
        changed_rows = stage(
            snapshot_df.join(
                broadcast_if_small(new_pay, change_count), "emp_no"
            ).filter(pay_changed)
        )
        upserts = changed_rows.withColumns(
            {name: col(f"new_{name}") for name in _PAY_COLUMNS}
        ).select(*snapshot_df.columns)
        unrecorded_original_pay = _select_pay_struct(changed_rows).join(
            _read_part_or_empty(
                snapshot, ORIGINAL_PAY, _select_pay_struct(changed_rows)
            ),
            "emp_no",
            "left_anti",
        )
        snapshot.upsert(
            changed_rows.select("emp_no"),
            upserts,
            {APPLIED_CHANGES: new_changes, ORIGINAL_PAY: unrecorded_original_pay},
        )


def salary_changes_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed's updates, inserts and deletes into the stored salary history.

    The first run initializes the history from the extract; later runs merge their feed into the existing table.
    """
    tables = Extracts(spark, source_dir)
    history = Store(spark, output_dir)["salary_history"]
    if not history.exists():
        history.replace(tables["salaries"])
    return merge_salary_changes(history, tables["salary_changes"])


def snapshot_incremental_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored employee snapshot from salary changes, recomputing only affected employees.

    The snapshot is built first if it does not exist. ``changed`` flags rows whose pay differs from the initial build.
    """
    tables = Extracts(spark, source_dir)
    snapshot = Store(spark, output_dir)["employee_snapshot"]
    if not snapshot.exists():
        snapshot.replace(build_snapshot(tables))
    refresh_snapshot(snapshot, tables["salaries"], tables["salary_changes"])
    snapshot_df = snapshot.read()
    pay_changed = coalesce(col("pay") != struct(*_PAY_COLUMNS), lit(False))
    with_original_pay = snapshot_df.join(
        _read_part_or_empty(snapshot, ORIGINAL_PAY, _select_pay_struct(snapshot_df)),
        "emp_no",
        "left",
    )
    return with_original_pay.select(
        "emp_no", "dept_no", *_PAY_COLUMNS, pay_changed.alias("changed")
    )


def _get_unapplied_changes(table: Table, changes: DataFrame) -> tuple[DataFrame, int]:
    """Return the latest change per key, where it is newer than any already applied to that key, and the row count."""
    latest_changes, change_count = stage_and_count(winning_salary_changes(changes))
    if not table.paths(APPLIED_CHANGES):
        return latest_changes, change_count
    applied_changes = lookup_join(
        table.read(APPLIED_CHANGES),
        latest_changes.select(*CHANGE_KEY),
        CHANGE_KEY,
        "left_semi",
        change_count,
    )
    last_applied = applied_changes.groupBy(*CHANGE_KEY).agg(
        F.max(struct(*CHANGE_ORDER)).alias("to_beat")
    )
    is_newer = isnull("to_beat") | (struct(*CHANGE_ORDER) > col("to_beat"))
    return stage_and_count(
        latest_changes.join(last_applied, list(CHANGE_KEY), "left")
        .filter(is_newer)
        .drop("to_beat")
    )


def _read_part_or_empty(table: Table, part: str, template_df: DataFrame) -> DataFrame:
    return table.read(part) if table.paths(part) else template_df.limit(0)


def _select_pay_struct(snapshot_df: DataFrame) -> DataFrame:
    return snapshot_df.select("emp_no", struct(*_PAY_COLUMNS).alias("pay"))
