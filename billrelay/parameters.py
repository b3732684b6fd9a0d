"""Run parameters: bill scope, date window, institution and audit timestamp."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from enum import StrEnum
from math import inf

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from billrelay.codes import INPATIENT, OUTPATIENT


class Scope(StrEnum):
    """The hospital systems that a run covers."""

    OUTPATIENT = "outpatient"
    INPATIENT = "inpatient"
    ALL = "all"

    @property
    def visit_types(self) -> tuple[str, ...]:
        """The ``mdtrt_type`` values included in this scope."""
        if self is Scope.ALL:
            return (OUTPATIENT, INPATIENT)
        return (OUTPATIENT,) if self is Scope.OUTPATIENT else (INPATIENT,)

    def holds_bill(self) -> Column:
        """Return a predicate matching rows whose ``mdtrt_type`` is in scope."""
        return col("mdtrt_type").isin(*self.visit_types)


@dataclass(frozen=True)
class DayWindow:
    """An inclusive date range from ``first_day`` to ``last_day``. None leaves that end unbounded.

    Timestamps are compared as strings on the raw column, so predicates are pushed down to the Parquet or JDBC scan.
    """

    first_day: date | None = None
    last_day: date | None = None

    def __post_init__(self) -> None:
        if self.first_day and self.last_day and self.first_day > self.last_day:
            raise ValueError(
                f"the first day {self.first_day} is after the last day {self.last_day}"
            )

    @property
    def days(self) -> float:
        """The number of days in the window, or infinity if either end is unbounded."""
        return (
            (self.last_day - self.first_day).days + 1
            if self.first_day and self.last_day
            else inf
        )

    def split(self, max_days: int) -> list[DayWindow]:
        """Split a bounded window into consecutive windows of at most ``max_days`` days."""
        if not (self.first_day and self.last_day and max_days > 0):
            raise ValueError(
                "only a window with both ends can be split, into parts of one day or more"
            )
        offsets = range(0, (self.last_day - self.first_day).days + 1, max_days)
        starts = (self.first_day + timedelta(offset) for offset in offsets)
        return [
            DayWindow(start, min(start + timedelta(max_days - 1), self.last_day))
            for start in starts
        ]

    def bounds(self, separator: str = "-") -> tuple[str | None, str | None]:
        """Return the inclusive lower and exclusive upper bounds as date strings, or None where unbounded."""
        end_exclusive = (
            None
            if self.last_day in (None, date.max)
            else self.last_day + timedelta(days=1)
        )
        lower, upper = (
            day and day.isoformat().replace("-", separator)
            for day in (self.first_day, end_exclusive)
        )
        return lower, upper

    def holds(self, column: str) -> Column:
        """Return a predicate matching strings whose ``yyyy-MM-dd`` prefix is in the window."""
        return _in_range(column, *self.bounds())

    def touches_month(self, column: str) -> Column:
        """Return a predicate matching ``yyyy-MM`` months that may overlap the window."""
        lower, upper = self.bounds()
        return col(column).between((lower or "0000-00")[:7], (upper or "9999-99")[:7])

    def holds_source_time(self, column: str) -> Column:
        """Return a predicate matching strings whose ``yyyyMMdd`` prefix is in the window."""
        return _in_range(column, *self.bounds(separator=""))

    def meets_source_times(self, min_col: str, max_col: str) -> Column:
        """Return a predicate matching source time ranges (``min_col`` to ``max_col``) that overlap the window."""
        lower, upper = self.bounds(separator="")
        return _in_range(max_col, lower, None) & _in_range(min_col, None, upper)


def _in_range(column: str, lower: str | None, upper: str | None) -> Column:
    within_lower_bound = lit(True) if lower is None else col(column) >= lower
    within_upper_bound = lit(True) if upper is None else col(column) < upper
    return within_lower_bound & within_upper_bound


ALL_DATES = DayWindow()


@dataclass(frozen=True)
class Institution:
    """The hospital's identifiers in the insurer's system. These values are written to the exchange rows."""

    code: str
    name: str
    region_code: str
    supervisor_code: str


def audit_time(timestamp: datetime | None = None) -> str:
    """Format the run's audit timestamp for ``crte_time`` and ``updt_time``, defaulting to the current time."""
    return (timestamp or datetime.now()).strftime("%Y-%m-%d %H:%M:%S")
