"""Table schemas and checks for constraints that Parquet does not enforce: keys, nullability, types and lengths."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from crewledger.functions.columns import any_condition
from crewledger.functions.text import parse_strict


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``max_length`` is measured in code points."""

    name: str
    data_type: str = "string"
    max_length: int | None = None
    required: bool = True

    def breaches(self, raw_value: Column, cast_value: Column) -> dict[str, Column]:
        """Map each rule name to its violation condition. ``cast_value`` is ``raw_value`` cast to the declared type."""
        conditions = {}
        if self.required:
            conditions["not_null"] = isnull(raw_value)
        if self.data_type != "string":
            conditions["type"] = isnotnull(raw_value) & isnull(cast_value)
        if self.max_length is not None:
            conditions["max_length"] = length(cast_value) > self.max_length
        return conditions


@dataclass(frozen=True)
class TableSpec:
    """A table definition: ordered columns and key constraints."""

    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """All keys, starting with the primary key."""
        return [key for key in (self.primary_key, *self.unique_keys) if key]


def find_key_violations(
    rows: DataFrame, key: Sequence[str], primary: bool = True
) -> DataFrame:
    """Return key values that are duplicated or, for a primary key, contain nulls, with ``problem`` and ``row_count``."""
    has_null = any_condition(isnull(name) for name in key)
    problem = when(has_null, "null_key" if primary else None).when(
        expr("row_count > 1"), "repeated_key"
    )
    return (
        rows.groupBy(*key)
        .agg(count("*").alias("row_count"))
        .select(*key, problem.alias("problem"), "row_count")
        .filter("problem IS NOT NULL")
    )


def validate_key(rows: DataFrame, key: Sequence[str], primary: bool = True) -> None:
    """Raise ``ConstraintError`` if ``key`` has duplicate values or, for a primary key, contains nulls."""
    worst_violation = (
        find_key_violations(rows, key, primary).orderBy(desc("row_count")).first()
    )
    if worst_violation:
        raise ConstraintError(
            f"({', '.join(key)}) is not a key; the worst case is {worst_violation.asDict()}"
        )


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns and cast them to their declared types. Missing columns and failed casts become null."""
    return rows.select(
        *(
            _get_raw_and_cast_columns(rows, column)[1].alias(column.name)
            for column in spec.columns
        )
    )


def column_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count ``violations`` per ``column_name`` and ``rule_name`` in a single pass, including zero counts."""
    counts = [
        struct(lit(column.name), lit(rule), count_if(is_violated))
        for column in spec.columns
        for rule, is_violated in column.breaches(
            *_get_raw_and_cast_columns(rows, column)
        ).items()
    ]
    violation_counts = array(*counts).cast(
        "array<struct<column_name: string, rule_name: string, violations: bigint>>"
    )
    return rows.agg(violation_counts.alias("findings")).select(inline("findings"))


def find_invalid_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that violate a column constraint.

    The type check is skipped for columns that already have their declared type. If only null checks remain, predicate
    pushdown lets Parquet skip every valid row group based on its statistics.
    """
    actual_types = dict(rows.dtypes)
    conditions = (
        is_violated
        for column in spec.columns
        for rule, is_violated in column.breaches(
            *_get_raw_and_cast_columns(rows, column)
        ).items()
        if rule != "type" or actual_types.get(column.name) != column.data_type
    )
    return rows.filter(any_condition(conditions))


def _get_raw_and_cast_columns(
    rows: DataFrame, column: ColumnSpec
) -> tuple[Column, Column]:
    actual_type = dict(rows.dtypes).get(column.name)
    raw_value = col(column.name) if actual_type else lit(None)
    if actual_type == "string":
        return raw_value, parse_strict(raw_value, column.data_type)
    return raw_value, raw_value.try_cast(column.data_type)
