"""Wall-clock time helpers: periods, 15-minute buckets and their labels.

Event times are local timestamps without a time zone (``TIMESTAMP_NTZ``). Spark's ``date_trunc``,
``date_format`` and ``timestampdiff`` convert such values using the session time zone, which shifts
them at daylight-saving transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr

DAY = timedelta(days=1)
BUCKET = timedelta(minutes=15)
BUCKET_LENGTH = "15 minutes"
BUCKET_INTERVAL = f"INTERVAL {BUCKET_LENGTH}"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[start, end)`` of wall-clock time."""

    start: datetime
    end: datetime

    @classmethod
    def days(cls, first_day: date, last_day: date) -> Period:
        """Return the period from ``first_day`` through ``last_day``, inclusive."""
        return cls(start_of_day(first_day), start_of_day(last_day) + DAY)

    @classmethod
    def days_before(cls, run_date: date, num_days: int) -> Period:
        """Return the ``num_days`` complete days before ``run_date``."""
        return cls.days(run_date - num_days * DAY, run_date - DAY)

    @classmethod
    def closed_buckets(cls, now: datetime, lookback_days: int) -> Period:
        """Return today's closed buckets as of ``now``, plus the previous ``lookback_days`` days."""
        return cls(start_of_day(now) - lookback_days * DAY, floor_to_bucket(now))

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - timedelta.resolution).date()

    @property
    def dates(self) -> list[date]:
        """The dates that overlap the period."""
        return [
            self.first_day + n * DAY
            for n in range((self.last_day - self.first_day).days + 1)
        ]

    @property
    def months(self) -> list[date]:
        """The first day of each month that overlaps the period."""
        first, last = (
            12 * day.year + day.month - 1 for day in (self.first_day, self.last_day)
        )
        return [
            date(month // 12, month % 12 + 1, 1) for month in range(first, last + 1)
        ]

    def earlier(self, offset: timedelta) -> Period:
        """Return this period shifted back by ``offset``."""
        return Period(self.start - offset, self.end - offset)

    def covers(self, ts_col: str) -> str:
        """Return a SQL range predicate on the raw column, which allows predicate pushdown."""
        return f"({ts_col} >= {time_literal(self.start)} AND {ts_col} < {time_literal(self.end)})"

    def touches(self, date_col: str) -> str:
        """Return a SQL predicate matching the dates that overlap the period."""
        return (
            f"({date_col} BETWEEN DATE '{self.first_day}' AND DATE '{self.last_day}')"
        )


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time())


def floor_to_bucket(ts: datetime) -> datetime:
    """Round ``ts`` down to the start of its 15-minute bucket."""
    return ts - (ts - start_of_day(ts)) % BUCKET


def time_literal(ts: datetime) -> str:
    """Format ``ts`` as a SQL literal. ``lit`` would interpret it in the system time zone."""
    if ts.tzinfo is not None:
        raise ValueError(f"Expected a wall-clock time without a zone, got {ts}.")
    return f"TIMESTAMP_NTZ '{ts.isoformat(' ')}'"


def interval_literal(duration: timedelta) -> str:
    """Format ``duration`` as a SQL interval literal."""
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def bucket_start(ts_col: str) -> Column:
    """Return the start of the 15-minute bucket of ``ts_col``. Use at most once per projection."""
    return expr(f"window({ts_col}, '{BUCKET_LENGTH}').start")


def slot_number(ts_col: str) -> Column:
    """Return the index of the 15-minute slot within the day, from 0 to 95."""
    return expr(
        f"int((hour({ts_col}) * 3600 + minute({ts_col}) * 60) DIV {BUCKET.seconds})"
    )


def slot_label(ts_col: str) -> Column:
    """Format the time of day, e.g. ``09:45``."""
    return expr(
        f"lpad(hour({ts_col}), 2, '0') || ':' || lpad(minute({ts_col}), 2, '0')"
    )


def bucket_label(ts_col: str) -> Column:
    """Format the date and time of day in English, e.g. ``05 Jul 17:45``."""
    return concat(expr(f"date_format(date({ts_col}), 'dd MMM ')"), slot_label(ts_col))


def hours_between(start: str, end: str) -> Column:
    """Return the total elapsed time in fractional hours, including full days."""
    return expr(f"double(CAST(({end}) - ({start}) AS DECIMAL(20, 6))) / 3600")


def steps_between(start: str, end: str, step: timedelta) -> Column:
    """Return the number of complete ``step`` intervals between two timestamps."""
    return expr(f"(({end}) - ({start})) DIV {interval_literal(step)}")


def to_instant(ts_col: str) -> Column:
    """Interpret a wall-clock time as UTC, to the second, since watermarks require ``TIMESTAMP``."""
    return expr(f"timestamp_seconds(bigint({ts_col} - {_EPOCH}))")


def from_instant(instant_col: str) -> Column:
    """Convert an instant back to wall-clock time; the inverse of :func:`to_instant`."""
    return expr(f"{_EPOCH} + unix_seconds({instant_col}) * INTERVAL 1 SECOND")
