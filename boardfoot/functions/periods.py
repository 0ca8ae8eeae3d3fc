"""Reporting periods relative to an as-of date, which defaults to today."""

from __future__ import annotations

import calendar
import os
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Overrides the default as-of date for all jobs (YYYY-MM-DD). Used for reruns, backfills and tests.
AS_OF_ENV_VAR = "BOARDFOOT_AS_OF"

MONTH, QUARTER, YEAR = 1, 3, 12


def resolve_as_of(as_of: date | None) -> date:
    """Return ``as_of``, falling back to ``BOARDFOOT_AS_OF`` and then to the current UTC date."""
    override = os.environ.get(AS_OF_ENV_VAR)
    return as_of or (
        date.fromisoformat(override) if override else datetime.now(UTC).date()
    )


def add_months(start: date, months: int) -> date:
    """Shift a date by a positive or negative number of months, clamping to the end of the target month."""
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(
        year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
    )


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive). Either bound may be omitted.

    A period with no bounds matches every row, including rows with a null date.
    """

    start: date | None = None
    end: date | None = None

    @classmethod
    def trailing_days(cls, as_of: date | None, days: int) -> Period:
        """Return an open-ended period starting ``days`` days before ``as_of``, including future-dated orders."""
        return cls(resolve_as_of(as_of) - timedelta(days=days))

    @classmethod
    def trailing_months(cls, as_of: date | None, months: int) -> Period:
        """Return an open-ended period starting ``months`` months before ``as_of``, including future-dated orders."""
        return cls(add_months(resolve_as_of(as_of), -months))

    @classmethod
    def last_full(cls, as_of: date | None, unit_months: int, count: int = 1) -> Period:
        """Return the last ``count`` calendar ``MONTH``s, ``QUARTER``s or ``YEAR``s that ended before ``as_of``."""
        as_of_date = resolve_as_of(as_of)
        end = date(
            as_of_date.year, (as_of_date.month - 1) // unit_months * unit_months + 1, 1
        )
        return cls(add_months(end, -unit_months * count), end)

    def meets_month(self, month_start: date) -> bool:
        """Return whether the period overlaps the month beginning on ``month_start``."""
        return (not self.start or self.start.replace(day=1) <= month_start) and (
            not self.end or month_start < self.end
        )

    def contains(self, date_col: str) -> Column:
        """Return a predicate that filters a date column to this period."""
        return expr(self.sql(date_col))

    def sql(self, date_col: str) -> str:
        """Return the period's predicate on a date column as a SQL string."""
        return self._condition(date_col, "DATE '{}'")

    def contains_key(self, key_col: str) -> Column:
        """Return the period's predicate on a date key, which can be pushed down to the scan before a calendar join."""
        return expr(self._condition(key_col, "{:%Y%m%d}"))

    def _condition(self, column: str, literal_template: str) -> str:
        bounds = ((">=", self.start), ("<", self.end))
        predicates = [
            f"`{column}` {operator} {literal_template.format(bound)}"
            for operator, bound in bounds
            if bound
        ]
        return " AND ".join(predicates) or "true"


ALL_TIME = Period()
