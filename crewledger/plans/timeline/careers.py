"""Employee career timelines built from non-overlapping periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, last, lead, least, lit

from crewledger.functions.dates import DAYS_PER_YEAR, days_between
from crewledger.functions.text import normalize_text, gender_group
from crewledger.operators.overlaps import resolve_overlaps
from crewledger.operators.periods import collapse_unchanged_states
from crewledger.operators.reshape import union_by_name
from crewledger.plans.records.prevailing import (
    HISTORY_VALUE_COLUMNS,
    precedence_key,
    value_from_precedence_key,
)
from crewledger.sources.extracts import LAST_YEAR, Extracts, Tables
from crewledger.sources.store import Store


def get_change_points(tables: Tables, *history_names: str) -> DataFrame:
    """Return each history's effective precedence key, or null, per ``emp_no`` and ``from_date`` where any may change."""
    value_columns = [HISTORY_VALUE_COLUMNS[name] for name in history_names]
    changes = union_by_name(
        resolve_overlaps(
            tables[name].withColumn("claim", precedence_key(column)),
            "emp_no",
            "claim",
            with_ends=True,
        )
        # The struct distinguishes "no value from this date on" from "no change in this history".
        .selectExpr("emp_no", "from_date", f"struct(claim) AS {column}")
        for name, column in zip(history_names, value_columns)
    )
    fill_window = Window.partitionBy("emp_no").orderBy("from_date")
    return (
        # Resolved periods do not overlap, so even a hot key has only a few rows per day and one shuffle is enough.
        changes.repartition("emp_no")
        .groupBy("emp_no", "from_date")
        .agg(*(F.max(column).alias(column) for column in value_columns))
        .withColumns(
            {
                column: last(column, ignorenulls=True).over(fill_window)["claim"]
                for column in value_columns
            }
        )
    )


def employee_timeline(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each employee's time in a department as non-overlapping periods of constant department, title and salary.

    This combines the three histories into one slowly changing dimension: a point-in-time lookup is a filter on two
    dates, and facts can be joined to it without fan-out from overlapping rows.
    """
    value_columns = list(HISTORY_VALUE_COLUMNS.values())
    states = get_change_points(
        Extracts(spark, source_dir), *HISTORY_VALUE_COLUMNS
    ).withColumns(
        {
            "present": isnotnull("dept_no"),
            **{name: value_from_precedence_key(name, name) for name in value_columns},
        }
    )
    timeline = (
        collapse_unchanged_states(states, "emp_no", ["present", *value_columns])
        .filter("present")
        .drop("present")
    )
    return Store(spark, output_dir)["employee_timeline"].replace(timeline)


def title_change_rates(
    spark: SparkSession,
    source_dir: str,
    observed_until: date = date(LAST_YEAR + 1, 1, 1),
) -> DataFrame:
    """Report the rate of direct moves to another title per 100 person-years, by title and gender.

    Dividing by time in the title rather than by headcount keeps recent joiners and early leavers from biasing the
    comparison. Title matching ignores case and surrounding whitespace.
    """
    tables = Extracts(spark, source_dir)
    states = get_change_points(tables, "titles").withColumn(
        "title_group", normalize_text(value_from_precedence_key("title", "title"))
    )
    next_title = lead("title_group").over(
        Window.partitionBy("emp_no").orderBy("from_date")
    )
    observed_days = days_between(least("to_date", lit(observed_until)), "from_date")
    return (
        collapse_unchanged_states(states, "emp_no", ["title_group"])
        .withColumn(
            "moved_on", isnotnull(next_title) & (col("to_date") < observed_until)
        )
        .filter(isnotnull("title_group") & (col("from_date") < observed_until))
        .join(tables["employees"], "emp_no")
        .groupBy("title_group", gender_group().alias("gender_group"))
        .agg(
            (F.sum(observed_days) / DAYS_PER_YEAR).alias("person_years"),
            count_if("moved_on").alias("changes"),
        )
        .withColumn("changes_per_100_years", expr("100 * changes / person_years"))
    )
