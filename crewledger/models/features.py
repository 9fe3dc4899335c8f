"""Z-score standardization for numeric columns that may be null or constant."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_samp, struct


@dataclass(frozen=True)
class ColumnScale:
    """The mean and standard deviation of a numeric column."""

    mean: float
    stddev: float

    def score(self, column: str) -> Column:
        """Return the z-score, or 0 for null values and constant columns."""
        if not self.stddev:
            return lit(0.0)
        return coalesce((col(column) - self.mean) / self.stddev, lit(0.0))


def compute_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnScale]:
    """Compute each column's mean and standard deviation in a single pass. Undefined statistics default to 0."""
    moments = df.agg(
        *(struct(avg(name), stddev_samp(name)) for name in columns)
    ).first()
    return {
        name: ColumnScale(mean or 0.0, stddev or 0.0)
        for name, (mean, stddev) in zip(columns, moments)
    }
