"""UTC calendar arithmetic that does not depend on the session time zone.

Dates are derived from epoch seconds, and cut-off instants are computed once
on the driver from the job's ``as_of`` parameter and passed as literals, so
Catalyst folds them and Parquet min/max statistics can prune on them.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def as_utc(value) -> datetime:
    """Normalise an ``as_of``-style argument (datetime, date or ISO text) to an aware UTC datetime."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = datetime.fromisoformat(text) if ("T" in text or " " in text or ":" in text) \
            else datetime.combine(date.fromisoformat(text), time())
    if isinstance(value, datetime):
        return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)
    if isinstance(value, date):
        return datetime.combine(value, time(), tzinfo=timezone.utc)
    raise TypeError(f"cannot read {value!r} as a UTC instant")


def as_date(value) -> date:
    """Calendar date (UTC) of an ``as_of``-style argument."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    return as_utc(value).date()


def midnight_before(as_of, days: int) -> datetime:
    """Midnight UTC of ``as_of``'s date minus ``days`` days."""
    return datetime.combine(as_date(as_of) - timedelta(days=days), time(), tzinfo=timezone.utc)


def add_months(day: date, months: int) -> date:
    """Calendar month arithmetic, clamping to the last day of the target month."""
    month_index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(month_index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return date(year, month + 1, min(day.day, last))


def ts_lit(value) -> Column:
    """Timestamp literal for an instant."""
    return F.lit(as_utc(value))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def whole_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp, truncated to whole seconds."""
    return F.unix_seconds(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` with each first truncated to whole seconds."""
    return (F.unix_seconds(later) - F.unix_seconds(earlier)).cast("long")


def tumbling(ts: Column, minutes: int) -> tuple[Column, Column]:
    """Start and end of the epoch-aligned tumbling window of ``minutes`` holding ``ts``."""
    width = minutes * 60 * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)
    return start, F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width + width)
