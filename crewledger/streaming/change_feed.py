"""Streaming upserts, volume metrics and alerts for the salary change feed, which has at-least-once delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_distinct,
    expr,
    lit,
    pmod,
    size,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from crewledger.functions.dates import days_between
from crewledger.functions.numbers import pct_change
from crewledger.operators.joins import fits_broadcast, salted_join
from crewledger.plans.records.latest import latest_salary_rows
from crewledger.plans.upkeep.corrections import CHANGE_KEY, winning_salary_changes
from crewledger.sources.extracts import Extracts
from crewledger.sources.scratch import stage
from crewledger.sources.store import Store, Table
from crewledger.streaming.keyed_table import KeyedTable
from crewledger.streaming.runner import process_available_data, start_stream

BACKDATED_AFTER_DAYS = 30
ALERT_THRESHOLD_PCT = 20
VOLUME_KEY = ("entry_day", "emp_no", "slice")

# Hash each employee's daily change ids into this many buckets to keep individual state rows small.
_VOLUME_BUCKETS = 4096
# Every micro-batch reads the existing alerts, so compact their small appends once this many have accumulated.
_MERGE_ALERTS_AFTER = 100


def start_change_upsert(
    changes: DataFrame, winners: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest change per key. Deletes are kept as tombstones so an older change cannot restore the key."""
    return start_stream(
        winning_salary_changes(changes), winners.table, winners.upsert, interval
    )


def start_change_volume(
    changes: DataFrame, volumes: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain change counts per entry day and employee, which ``aggregate_daily_volume`` rolls up.

    The state holds sets of change ids, so each task deduplicates its changes before the shuffle.
    """
    conditions = {
        "changes": lit(True),
        "deletions": col("is_delete"),
        "backdated": days_between("entry_day", "from_date") > BACKDATED_AFTER_DAYS,
    }
    counts = (
        size(collect_set(when(cond, col("change_id")))).alias(name)
        for name, cond in conditions.items()
    )
    key_columns = {
        "entry_day": to_date("changed_at"),
        "slice": pmod(F.hash("change_id"), lit(_VOLUME_BUCKETS)),
    }
    employee_counts = changes.withColumns(key_columns).groupBy(*VOLUME_KEY).agg(*counts)
    return start_stream(employee_counts, volumes.table, volumes.upsert, interval)


def aggregate_daily_volume(volumes: KeyedTable) -> DataFrame:
    """Return the current daily counts of changes, deletions, backdated changes and distinct employees."""
    sums = (F.sum(name).alias(name) for name in ("changes", "deletions", "backdated"))
    return (
        volumes.read()
        .groupBy("entry_day")
        .agg(*sums, count_distinct("emp_no").alias("people"))
    )


def start_pay_alerts(
    changes: DataFrame,
    baselines: DataFrame,
    alerts: Table,
    above_pct: int = ALERT_THRESHOLD_PCT,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per change whose salary differs from the employee's baseline by more than ``above_pct`` percent.

    ``baselines`` holds one salary row per employee and should be materialized, as every micro-batch reads it.
    Corrections to periods before the baseline are ignored. The alerts table is the only state, and redelivered
    changes are deduplicated against it.
    """
    baselines = baselines.filter("salary <> 0").selectExpr(
        "emp_no", "salary AS baseline", "from_date AS baseline_from"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(batch_df.distinct(), baselines.sparkSession)
        if fits_broadcast(staged_df):
            joined_df = baselines.join(broadcast(staged_df), "emp_no")
        else:
            joined_df = salted_join(staged_df, baselines, ["emp_no"])
        batch_alerts = (
            joined_df.filter("from_date >= baseline_from")
            .filter(
                expr("100 * abs(bigint(salary) - baseline)")
                > expr("abs(bigint(baseline))") * above_pct
            )
            .select(
                *staged_df.columns,
                "baseline",
                pct_change("salary", base="baseline").alias("pct_change"),
            )
        )
        alerts.merge_appends(_MERGE_ALERTS_AFTER)
        alerts.append(
            (
                batch_alerts.join(alerts.read(), "change_id", "left_anti")
                if alerts.exists()
                else batch_alerts
            ),
            batch_id,
        )

    salary_updates = changes.filter("NOT is_delete AND salary IS NOT NULL")
    return start_stream(
        salary_updates.select("change_id", "emp_no", "from_date", "salary"),
        alerts,
        write_batch,
        interval,
    )


def stream_salary_change_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the change feed into a keyed table. Late or duplicate changes never overwrite newer ones."""
    store = Store(spark, output_dir)
    latest_changes = KeyedTable(store["stream_salary_change_upsert"], CHANGE_KEY)
    process_available_data(
        Extracts(spark, source_dir),
        "salary_changes",
        store,
        partial(start_change_upsert, winners=latest_changes),
    )
    return latest_changes.read().select(
        *CHANGE_KEY, "change_id", "salary", "to_date", "is_delete", "changed_at"
    )


def stream_daily_change_volume(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the change feed and count changes, deletions, backdated changes and distinct employees per entry day."""
    store = Store(spark, output_dir)
    volumes = KeyedTable(store["change_volumes"], VOLUME_KEY)
    process_available_data(
        Extracts(spark, source_dir),
        "salary_changes",
        store,
        partial(start_change_volume, volumes=volumes),
    )
    return aggregate_daily_volume(volumes)


def stream_pay_change_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    above_pct: int = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Stream the change feed and alert on salaries more than ``above_pct`` percent from the employee's latest salary.

    Each change is compared with the latest salaries as of the run that processes it.
    """
    tables = Extracts(spark, source_dir)
    store = Store(spark, output_dir)
    baselines = stage(latest_salary_rows(tables["salaries"]))
    alerts = store["stream_pay_change_alerts"]
    start_query = partial(
        start_pay_alerts, baselines=baselines, alerts=alerts, above_pct=above_pct
    )
    process_available_data(tables, "salary_changes", store, start_query)
    return alerts.read()
