"""Read the HR system's extracts with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "employees": "emp_no bigint, birth_date date, first_name string, last_name string, gender string, hire_date date",
    "departments": "dept_no string, dept_name string",
    "dept_emp": "emp_no bigint, dept_no string, from_date date, to_date date",
    "dept_manager": "emp_no bigint, dept_no string, from_date date, to_date date",
    "salaries": "emp_no bigint, salary int, from_date date, to_date date",
    "titles": "emp_no bigint, title string, from_date date, to_date date",
    "salary_changes": (
        "change_id bigint, emp_no bigint, salary int, from_date date, to_date date, "
        "is_delete boolean, changed_at timestamp_ntz"
    ),
    "statement_lines": "file_name string, line_no bigint, raw_line string",
}

# Logical primary keys. The source system enforces only the first two.
INTENDED_KEYS = {
    "employees": ("emp_no",),
    "departments": ("dept_no",),
    "dept_emp": ("emp_no", "dept_no"),
    "dept_manager": ("emp_no", "dept_no"),
    "salaries": ("emp_no", "from_date"),
    "titles": ("emp_no", "title", "from_date"),
}

# Years covered by the history tables, and the default range for all time series reports.
FIRST_YEAR = 1995
LAST_YEAR = 2024
LAST_DAY = date(LAST_YEAR, 12, 31)


@dataclass(frozen=True)
class Extracts:
    """Source tables stored in a folder as ``<name>.parquet``: ``Extracts(spark, folder)["salaries"]``.

    Pass ``catalog:<namespace>`` instead of a folder to read the tables from any catalog in the session.
    Tables are opened lazily, so only the ones a job reads need to exist.
    """

    spark: SparkSession
    folder: str

    @property
    def namespace(self) -> str | None:
        """The catalog namespace, or None if the source is a folder."""
        scheme, _, namespace = str(self.folder).partition(":")
        return namespace if scheme == "catalog" else None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if self.namespace:
            return self.spark.table(f"{self.namespace}.{name}").to(
                StructType.fromDDL(SCHEMAS[name])
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))


# Jobs that take the source tables also accept a plain mapping of table names to DataFrames.
Tables = Extracts | Mapping[str, DataFrame]
