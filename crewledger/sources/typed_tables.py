"""Write tables while enforcing the schema and constraints of a ``TableSpec``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from crewledger.operators.constraints import (
    ConstraintError,
    TableSpec,
    column_violations,
    conform_to_schema,
    find_invalid_rows,
    validate_key,
)
from crewledger.sources.scratch import stage
from crewledger.sources.store import COLUMN_VIOLATIONS, Table


def recreate_table(table: Table, spec: TableSpec) -> None:
    """Replace the table with an empty one that has the declared schema."""
    table.replace(conform_to_schema(table.spark.range(0).drop("id"), spec))


def write_typed_table(
    table: Table,
    df: DataFrame,
    spec: TableSpec,
    strict: bool = True,
    parts: Mapping[str, DataFrame] | None = None,
) -> None:
    """Overwrite the table with ``df``, matching columns by name and filling missing columns with null.

    Key violations always fail the write. Column constraint violations do too, unless ``strict`` is false, in which
    case their counts are written to the ``COLUMN_VIOLATIONS`` part. Additional ``parts`` go in the same commit.
    """
    _validate_and_write(table, df, spec, strict, parts or {}, replace=True)


def append_rows(
    table: Table,
    df: DataFrame,
    spec: TableSpec,
    strict: bool = True,
    recreate: bool = False,
) -> None:
    """Append ``df``, matching columns by position, with the same validation as ``write_typed_table``.

    With ``recreate``, the table is truncated in the same commit, so it is never empty mid-write or after a failure.
    """
    if recreate:
        write_typed_table(table, df.toDF(*spec.names), spec, strict)
    else:
        _validate_and_write(
            table, df.toDF(*spec.names), spec, strict, {}, replace=False
        )


def _validate_and_write(
    table: Table,
    df: DataFrame,
    spec: TableSpec,
    strict: bool,
    parts: Mapping[str, DataFrame],
    replace: bool,
) -> None:
    declared_types = dict(conform_to_schema(df, spec).dtypes)
    needs_cast = any(
        declared_types.get(name, input_type) != input_type
        for name, input_type in df.dtypes
    )
    if needs_cast:
        # Failed casts can only be detected from the original values, so stage those for validation.
        df = stage(df)
    with table.writing(replace=replace) as write:
        written_df = write.put(conform_to_schema(df, spec))
        violations_df = column_violations(
            find_invalid_rows(df if needs_cast else written_df, spec), spec
        ).filter("violations > 0")
        if not strict:
            write.report(violations_df, COLUMN_VIOLATIONS)
        elif violations := violations_df.collect():
            raise ConstraintError(
                "; ".join(
                    f"{count} rows break {rule} of {name}"
                    for name, rule, count in violations
                )
            )
        combined_df = (
            written_df.unionByName(table.read())
            if spec.keys and not replace and table.exists()
            else written_df
        )
        for key in spec.keys:
            validate_key(combined_df, key, primary=key == spec.primary_key)
        for part, part_df in parts.items():
            write.put(part_df, part)
