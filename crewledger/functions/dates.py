"""Date arithmetic and effective-dated periods.

A period is the half-open interval ``[from_date, to_date)``. Open-ended periods end on ``OPEN_END_DATE``.
A null date means unknown, and a period with a null date is never active.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    month,
    sequence,
    year,
)

from crewledger.functions.columns import ColumnOrName, as_column

OPEN_END_DATE = date(9999, 1, 1)
DAYS_PER_YEAR = 365


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the signed number of days from ``start`` to ``end``."""
    return datediff(end, start)


def years_between(
    end: ColumnOrName, start: ColumnOrName, days_per_year: float = DAYS_PER_YEAR
) -> Column:
    """Return elapsed days divided by ``days_per_year``, rounded half away from zero to three decimal places.

    This is not a calendar age. The division uses doubles because decimal division rounds its result, which
    would cause double rounding.
    """
    return (days_between(end, start) / float(days_per_year)).cast("decimal(9,3)")


def is_active_on(day: Column | date) -> Column:
    """Return whether the row's period contains ``day``."""
    return (col("from_date") <= day) & (col("to_date") > day)


@dataclass(frozen=True)
class ReportingCalendar:
    """Reporting dates from ``first_year`` to ``last_year``, every ``step_months`` months starting on 1 January.

    A tick is the zero-based index of a reporting date. A period is active on exactly the ticks in the
    half-open range ``[next_tick(from_date), next_tick(to_date))``. Jobs can therefore work on short integer
    ranges instead of cross joining every row with every reporting date.
    """

    first_year: int
    last_year: int
    step_months: int = 1

    def __post_init__(self) -> None:
        if (
            self.last_year < self.first_year
            or self.step_months < 1
            or 12 % self.step_months
        ):
            raise ValueError(
                "a calendar needs at least one year, and a step that divides a year"
            )

    @property
    def start(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def end(self) -> date:
        """The exclusive end date: 1 January of the year after ``last_year``."""
        return date(self.last_year + 1, 1, 1)

    @property
    def size(self) -> int:
        return (self.last_year - self.first_year + 1) * 12 // self.step_months

    def next_tick(self, day: ColumnOrName) -> Column:
        """Return the first tick on or after ``day``, or ``size`` if there is none. ``day`` must not be null."""
        previous_day = date_sub(day, 1)
        months = (year(previous_day) - self.first_year) * 12 + month(previous_day)
        return least(
            greatest(ceil(months / self.step_months), lit(0)), lit(self.size)
        ).cast("int")

    def day(self, tick: ColumnOrName) -> Column:
        return add_months(lit(self.start), as_column(tick) * self.step_months)

    def ticks(self) -> Column:
        """Return an array of all ticks."""
        return sequence(lit(0), lit(self.size - 1))
