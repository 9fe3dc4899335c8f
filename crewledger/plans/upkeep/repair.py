"""Repair duplicate keys and invalid periods in the salary history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    lead,
    lit,
    unix_date,
)

from crewledger.functions.dates import OPEN_END_DATE
from crewledger.functions.packing import AMOUNT_DAYS_PACKER
from crewledger.sources.extracts import INTENDED_KEYS, Extracts
from crewledger.sources.store import Store


def repair_salaries(salaries: DataFrame) -> DataFrame:
    """Deduplicate salaries by employee and start date, and cap each end date at the next row's start date.

    The row with the highest salary, then the latest end date, is kept. Rows with a null start date or salary are
    dropped. An end date that is null, before the start or after the next start is replaced and the row is flagged as
    ``repaired``. Gaps are preserved.
    """
    max_packed = F.max(AMOUNT_DAYS_PACKER.pack("salary", unix_date("to_date")))
    next_start = lead("from_date").over(
        Window.partitionBy("emp_no").orderBy("from_date")
    )
    return (
        salaries.filter("from_date IS NOT NULL AND salary IS NOT NULL")
        .groupBy("emp_no", "from_date")
        .agg(
            AMOUNT_DAYS_PACKER.first(max_packed).alias("salary"),
            date_from_unix_date(AMOUNT_DAYS_PACKER.second(max_packed)).alias("to_date"),
        )
        .withColumn("latest_end", coalesce(next_start, lit(OPEN_END_DATE)))
        .withColumn(
            "repaired", expr("(to_date BETWEEN from_date AND latest_end) IS NOT TRUE")
        )
        .withColumn("to_date", expr("if(repaired, latest_end, to_date)"))
        .select("emp_no", "salary", "from_date", "to_date", "repaired")
    )


def salary_history_repair(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a salary history with unique keys, non-overlapping periods and a well-defined latest row per employee."""
    repaired = repair_salaries(Extracts(spark, source_dir)["salaries"])
    return Store(spark, output_dir)["repaired_salaries"].replace(
        repaired, key=INTENDED_KEYS["salaries"]
    )
