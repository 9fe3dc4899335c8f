"""Anomaly scoring to detect likely errors in salary records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    desc,
    exp,
    expr,
    lag,
    last,
    lit,
    ln,
    percentile_approx,
    sort_array,
    try_divide,
    when,
)

from crewledger.functions.dates import OPEN_END_DATE
from crewledger.functions.text import normalize_text
from crewledger.operators.gathering import estimate_num_partitions
from crewledger.operators.joins import lookup_join, salted_join, split_skewed_keys
from crewledger.operators.reshape import union_by_name
from crewledger.sources.extracts import Extracts, Tables
from crewledger.sources.scratch import stage, stage_and_count

# Columns that define the peer group hierarchy, from coarsest to finest.
_PEER_GROUP_COLUMNS = ("pay_year", "title", "dept_no", "service_decade")
# Weight of the parent group's mean, in rows. Shrinking towards it keeps a few peers from dominating the baseline.
_PRIOR_WEIGHT = 5
# Distances are on a log scale. Deviations under 2% are treated as normal, even when pay is very uniform.
_MIN_TYPICAL_DISTANCE = 0.02
# Number of neighbouring salaries on each side of a row. Their median is robust to an error repeated three times.
_NUM_NEIGHBOURS = 5


def pay_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each salary row by its deviation from the employee's own history and from their peer group.

    ``own_score`` is the distance to the median of the employee's five previous and five next salaries, so an outlier
    neither inflates its neighbours' scores nor masks its own repeats; it is null if there are no neighbours.
    ``peer_score`` is the distance to ``peer_salary``, the typical pay for that year, title, department and length of
    service. Both are normalized by the median distance. ``anomaly_score`` is their mean, so neither can cancel out
    the other: about 1 for a normal row, and 20 or more for an order-of-magnitude error. Null, zero and negative
    salaries score highest.
    """
    tables = Extracts(spark, source_dir)
    events = _build_events(tables)
    non_skewed_df, skewed_df = split_skewed_keys(events, "emp_no")
    # Non-skewed rows pass through the timeline unaggregated, so only skewed keys need to be joined back.
    timeline = union_by_name(
        [non_skewed_df, _aggregate_daily_events(skewed_df)]
    ).repartition(estimate_num_partitions(events), "emp_no")
    pay_df = _stage_pay(_add_pay_context(timeline, tables["employees"]))
    daily_pay_df = pay_df.filter("opens_day")
    peer_groups, num_groups = stage_and_count(_aggregate_peer_groups(daily_pay_df))
    # Leave-one-out mean: exclude the day's own pay from its peer group so it cannot bias its own baseline.
    peer_level = expr(
        f"(total - coalesce(level, 0) + {_PRIOR_WEIGHT} * wider_level) / (peers - int(level IS NOT NULL) + {_PRIOR_WEIGHT})"
    )

    def add_peer_level(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, peer_groups, _PEER_GROUP_COLUMNS, "left", num_groups
        ).withColumn("peer_level", peer_level)

    distances = _compute_distances(col("level"))
    medians = (
        add_peer_level(daily_pay_df)
        .agg(*(percentile_approx(distance, 0.5, 1000) for distance in distances))
        .first()
    )
    own_scale, peer_scale = (
        max(round(median or 0.0, 2), _MIN_TYPICAL_DISTANCE) for median in medians
    )
    own_distance, peer_distance = _compute_distances(expr("ln(greatest(salary, 1))"))
    salary_columns = tables["salaries"].columns
    skewed_pay_df = salted_join(
        skewed_df.filter("is_pay").select(*salary_columns, _event_date()),
        add_peer_level(pay_df.filter("pooled")).select(
            "emp_no", _event_date(), "own_level", "peer_level"
        ),
        ["emp_no", "day"],
    )
    return (
        union_by_name([add_peer_level(pay_df.filter("NOT pooled")), skewed_pay_df])
        .select(
            *salary_columns,
            exp("peer_level").alias("peer_salary"),
            (own_distance / own_scale).alias("own_score"),
            (peer_distance / peer_scale).alias("peer_score"),
        )
        .withColumn(
            "anomaly_score",
            expr("coalesce((own_score + peer_score) / 2, peer_score, own_score, 0D)"),
        )
    )


def _build_events(tables: Tables) -> DataFrame:
    """Union the salary rows, flagged ``is_pay``, with the start events of titles and department assignments."""
    return union_by_name(
        [
            tables["salaries"].withColumn("is_pay", lit(True)),
            tables["titles"].select(
                "emp_no", "from_date", normalize_text("title").alias("title")
            ),
            tables["dept_emp"].select("emp_no", "from_date", "dept_no"),
        ]
    )


def _event_date() -> Column:
    """Return the event's sort date. Undated salaries sort last; undated titles and assignments sort first."""
    return coalesce("from_date", when(col("is_pay"), OPEN_END_DATE)).alias("day")


def _aggregate_daily_events(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per employee and day, flagged ``pooled``, with the mean log salary as ``level``."""
    return (
        events.groupBy("emp_no", _event_date())
        .agg(
            expr("avg(ln(salary)) AS level"),
            *(F.min(name).alias(name) for name in ("is_pay", "title", "dept_no")),
        )
        .withColumnRenamed("day", "from_date")
        .withColumn("pooled", lit(True))
    )


def _add_pay_context(timeline: DataFrame, employees: DataFrame) -> DataFrame:
    """Return pay events with the daily mean log salary (``level``), its neighbours' median and the peer group columns.

    Title and department are forward-filled; ties on the same day resolve to the lowest value. Exactly one row per
    employee and day is flagged ``opens_day``, so a day counts once no matter how many salaries start on it.
    """
    day_window = Window.partitionBy("emp_no").orderBy("day")
    event_window = day_window.orderBy(
        "day", asc_nulls_first("is_pay"), desc("title"), desc("dept_no")
    )
    fill_window = event_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day_window = day_window.rangeBetween(Window.currentRow, Window.currentRow)
    day_rank_window = Window.partitionBy("emp_no").orderBy("day_no")
    neighbour_windows = day_rank_window.rangeBetween(
        -_NUM_NEIGHBOURS, -1
    ), day_rank_window.rangeBetween(1, _NUM_NEIGHBOURS)
    daily_levels = collect_list(when(col("opens_day"), col("level")))
    return (
        timeline.select("*", _event_date())
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(fill_window)
                for name in ("title", "dept_no")
            }
        )
        .filter("is_pay")
        .withColumns(
            {
                "level": avg(coalesce("level", ln("salary"))).over(same_day_window),
                "day_no": dense_rank().over(day_window),
                "opens_day": ~lag("day").over(day_window).eqNullSafe(col("day")),
            }
        )
        .withColumn(
            "neighbours",
            sort_array(
                concat(*(daily_levels.over(window) for window in neighbour_windows))
            ),
        )
        .join(employees, "emp_no", "left")
        .selectExpr(
            *(
                "emp_no",
                "salary",
                "from_date",
                "to_date",
                "is_pay",
                "opens_day",
                "level",
            ),
            "pooled IS NOT NULL AS pooled",
            "(get(neighbours, (size(neighbours) - 1) >> 1) + get(neighbours, size(neighbours) >> 1)) / 2 AS own_level",
            "year(day) AS pay_year",
            "coalesce(title, '') AS title",
            "coalesce(dept_no, '') AS dept_no",
            "coalesce(datediff(day, hire_date) div 3650, 0) AS service_decade",
        )
    )


def _stage_pay(pay_df: DataFrame) -> DataFrame:
    """Stage the pay events. Logarithms compress poorly, so ``level`` is stored only if it differs from ln(salary)."""
    staged_df = stage(
        pay_df.withColumn("level", expr("nullif(level, ln(salary))")),
        compression="zstd",
    )
    return staged_df.withColumn("level", expr("coalesce(level, ln(salary))"))


def _aggregate_peer_groups(daily_pay_df: DataFrame) -> DataFrame:
    """Compute each peer group's size (``peers``), sum of levels (``total``) and smoothed parent mean (``wider_level``)."""
    peer_groups = daily_pay_df.groupBy(*_PEER_GROUP_COLUMNS).agg(
        F.sum("level").alias("total"), count("level").alias("peers")
    )
    peer_groups = peer_groups.fillna({"total": 0.0})
    prior = None
    for depth in range(1, len(_PEER_GROUP_COLUMNS)):
        total, num_peers = (
            F.sum(name).over(Window.partitionBy(*_PEER_GROUP_COLUMNS[:depth]))
            for name in ("total", "peers")
        )
        prior = (
            try_divide(total, num_peers)
            if prior is None
            else (total + _PRIOR_WEIGHT * prior) / (num_peers + _PRIOR_WEIGHT)
        )
    return peer_groups.withColumn("wider_level", prior)


def _compute_distances(log_salary: Column) -> tuple[Column, Column]:
    """Return the absolute distances from ``log_salary`` to the neighbours' median and to the peer group mean."""
    return F.abs(log_salary - col("own_level")), F.abs(log_salary - col("peer_level"))
