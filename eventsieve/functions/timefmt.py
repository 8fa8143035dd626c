"""Time helpers that do not depend on the session time zone.

Every instant in this library is UTC. Day and hour buckets are computed from
epoch microseconds, so the result is the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_HOUR = 3_600_000


def utc_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A timezone-aware UTC datetime from text, a naive UTC datetime or a date."""
    if isinstance(value, str):
        text = value.strip().replace(" UTC", "").replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def instant_lit(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(utc_instant(value))


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def _floor_to(micros: Column, unit: int) -> Column:
    """micros rounded down to a multiple of unit, in exact long arithmetic."""
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant.

    The floored value is an exact multiple of a day, so dividing it gives the
    exact day number for every representable instant.
    """
    days = (_floor_to(_micros(ts), MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to its whole UTC hour."""
    return F.timestamp_micros(_floor_to(_micros(ts), MICROS_PER_HOUR))


def utc_hour_ceiling(ts: Column | str) -> Column:
    """The first whole UTC hour at or after the instant."""
    micros = _micros(ts)
    up = F.when(F.pmod(micros, F.lit(MICROS_PER_HOUR)) > 0, F.lit(MICROS_PER_HOUR)).otherwise(F.lit(0))
    return F.timestamp_micros(_floor_to(micros, MICROS_PER_HOUR) + up)


def day_bounds(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) of a UTC calendar day, as aware datetimes."""
    d = as_date(day)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def on_utc_day(ts: Column | str, day: str | dt.date) -> Column:
    """True when the instant falls on the UTC day. A plain range, so it reaches the scan."""
    start, end = day_bounds(day)
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= F.lit(start)) & (col < F.lit(end))


def millis_between(later: Column, earlier: Column) -> Column:
    """later - earlier in whole milliseconds (each instant floored to milliseconds)."""
    return F.unix_millis(later) - F.unix_millis(earlier)


def _wall_time(micros: Column) -> tuple[Column, Column]:
    """The UTC date and time of day as text, to the second, and the six digits of the fraction."""
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    # Counted from the epoch without a time zone, so no clock change of the session's zone comes in.
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    fraction = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.substring_index(wall.cast("string"), ".", 1), fraction


def utc_text(ts: Column) -> Column:
    """An instant in UTC as ``yyyy-MM-dd HH:mm:ss.SSSSSS``. NULL stays NULL."""
    whole, fraction = _wall_time(F.unix_micros(ts))
    return F.concat(whole, F.lit("."), fraction)


def python_text(ts: Column) -> Column:
    """An instant as Python's ``str(datetime)`` prints it in UTC.

    ``yyyy-MM-dd HH:mm:ss.SSSSSS``, with the fraction left out when it is zero.
    NULL stays NULL.
    """
    whole, fraction = _wall_time(F.unix_micros(ts))
    return F.when(fraction == "000000", whole).otherwise(F.concat(whole, F.lit("."), fraction))
