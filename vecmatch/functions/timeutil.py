"""Time helpers that do not depend on the session time zone.

Stored timestamps are instants; the features are defined on their UTC wall clock (hour,
weekday, month) or, for the weekend flag, on the New York wall clock. Fields are computed
from epoch microseconds and zone rules, never through the session's local wall clock, which
is ambiguous for an hour when daylight saving time ends.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# 1970-01-01 was a Thursday: weekday 3 when Monday is 0.
EPOCH_WEEKDAY = 3


def _day_number(micros: Column) -> Column:
    return F.floor(micros / F.lit(MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC date."""
    return F.date_from_unix_date(_day_number(F.unix_micros(ts)).cast("int"))


def month_id(ts: Column) -> Column:
    """``YYYY-MM`` of the UTC date."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def weekday_utc(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6, on the UTC date."""
    return F.pmod(_day_number(F.unix_micros(ts)) + EPOCH_WEEKDAY, F.lit(7))


def hour_utc(ts: Column) -> Column:
    """Hour 0-23 of the UTC time."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24))


def weekday_in(ts: Column, zone: str) -> Column:
    """Monday = 0 ... Sunday = 6 of the instant's wall-clock date in ``zone``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that instant (zone rules
    only, not the session zone), so the result is right across daylight-saving changes.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return F.pmod(_day_number(shifted) + EPOCH_WEEKDAY, F.lit(7))


def is_weekend_in(ts: Column, zone: str = "America/New_York") -> Column:
    """1 if the instant falls on Saturday or Sunday in ``zone``, else 0."""
    return (weekday_in(ts, zone) >= 5).cast("int")


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional minutes, negative when ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_MINUTE))


def ceil_to_minutes(ts: Column, minutes: int) -> Column:
    """Round an instant up to the next multiple of ``minutes`` since the epoch (UTC grid)."""
    step = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(ts)
    up = F.when(F.pmod(micros, F.lit(step)) == 0, micros).otherwise(micros - F.pmod(micros, F.lit(step)) + step)
    return F.timestamp_micros(up)


def floor_to_minutes(ts: Column, minutes: int) -> Column:
    step = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def parse_invoice_time(text: Column, pattern: str = "M/d/yy H:mm") -> Column:
    """Parse ``M/d/yy H:mm`` text (two-digit years are 20yy) as a wall-clock time of the session
    zone; null when it does not parse."""
    return F.try_to_timestamp(text, F.lit(pattern))


def utc_instant(text: str) -> Column:
    """The instant of a ``yyyy-MM-dd[ HH:mm:ss]`` text read as UTC wall-clock time."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(round(moment.timestamp() * 1_000_000))))
