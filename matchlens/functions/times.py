"""Date and event lateness helpers. All dates are UTC, regardless of the session or system time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

from matchlens.functions.columns import any_of, is_true, reusable

LATENESS_SECONDS = 300

# `to_json` and `from_json` options for UTC timestamps with microsecond precision.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_DAY_SECONDS = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


@reusable
def midnight(day: date | str, days_later: int = 0) -> Column:
    """Return the UTC start-of-day timestamp for ``day`` plus ``days_later`` days."""
    epoch_days = unix_date(lit(str(day)).cast("date")).cast("long") + days_later
    return timestamp_seconds(epoch_days * _DAY_SECONDS)


def is_on_days(timestamp_col: str, days: Iterable[date | str | None]) -> Column:
    """Build a filter for the given days that supports predicate pushdown. ``None`` matches null timestamps."""
    ts = col(timestamp_col)
    predicates = [
        (ts >= midnight(day)) & (ts < midnight(day, 1)) if day else ts.isNull()
        for day in days
    ]
    # Combine predicates pairwise to keep the expression tree shallow, even with thousands of days.
    while len(predicates) > 1:
        predicates = list(map(any_of, batched(predicates, 2)))
    return predicates[0] if predicates else lit(False)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


@reusable
def lag_seconds() -> Column:
    """Return an event's ingestion lag in seconds, which is negative when the client clock runs ahead."""
    return seconds_between("event_time", "event_received")


@reusable
def is_timely() -> Column:
    """Check whether the absolute ingestion lag is within the lateness threshold. Never null."""
    return is_true(F.abs(lag_seconds()) <= LATENESS_SECONDS)


@reusable
def arrived_same_day() -> Column:
    """Check whether an event was ingested on or before its UTC event date."""
    return utc_day("event_received") <= utc_day("event_time")


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for scheduled jobs."""
    return datetime.now(UTC)


def parse_date(value: date | str) -> date:
    """Parse a date or an ISO date string. Raise ``ValueError`` for anything else."""
    return date.fromisoformat(str(value))


def day_order(day: date | str | None) -> tuple[int, ...]:
    """Return a date sort key that also handles strings with years beyond ``date``'s range. ``None`` sorts first."""
    return tuple(map(int, str(day).rsplit("-", 2))) if day else ()


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC dates from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def of(cls, day: date | str) -> "DayRange":
        """Create a range covering a single day."""
        return cls(parse_date(day), parse_date(day))

    def __contains__(self, day: date | str | None) -> bool:
        """Check whether ``day`` is in the range. Only a fully unbounded range contains ``None`` (unknown date)."""
        if day is None:
            return not (self.first or self.last)
        return day_order(self.first) <= day_order(day) <= day_order(self.last or day)

    def holds_date(self, date_col: str) -> Column:
        """Build a range filter on a date column that supports partition pruning."""
        lower_bound = col(date_col) >= self.first if self.first else lit(True)
        return lower_bound & (col(date_col) <= self.last) if self.last else lower_bound

    def holds_time(self, timestamp_col: str) -> Column:
        """Build a range filter on a timestamp column that supports predicate pushdown."""
        lower_bound = (
            col(timestamp_col) >= midnight(self.first) if self.first else lit(True)
        )
        return (
            lower_bound & (col(timestamp_col) < midnight(self.last, days_later=1))
            if self.last
            else lower_bound
        )


ALL_DAYS = DayRange()
