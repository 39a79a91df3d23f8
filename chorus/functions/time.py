"""Time expressions that read instants in UTC, or in a named zone's wall
clock, whatever the session time zone is.

Keys are computed from the epoch microseconds of the instant, so the result
never depends on `spark.sql.session.timeZone` and survives daylight-saving
gaps.  Dates are `DateType`, whose year/month/day/week extractors carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

GRAINS = ("hour", "day", "week", "month")
WEEK_KEYS = ("iso", "calendar")
DAY_LABELS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, m: int) -> Column:
    """Floor division of a long by a positive constant.

    The numerator is a multiple of `m` below 2**53, so the double quotient is exact.
    """
    return ((x - F.pmod(x, F.lit(m))) / F.lit(m)).cast("long")


def wall_micros(ts: str | Column, tz: str | None = None) -> Column:
    """Epoch microseconds of the wall clock of `ts` in `tz` (UTC when None)."""
    t = _col(ts)
    if tz is not None and tz.upper() not in ("UTC", "Z", "ETC/UTC"):
        t = F.from_utc_timestamp(t, tz)
    return F.unix_micros(t)


def wall_date(ts: str | Column, tz: str | None = None) -> Column:
    micros = wall_micros(ts, tz)
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def wall_hour(ts: str | Column, tz: str | None = None) -> Column:
    micros = wall_micros(ts, tz)
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def day_of_week(ts: str | Column, tz: str | None = None) -> Column:
    """Weekday with Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(wall_date(ts, tz)) - 1).cast("int")


def week_cell(ts: str | Column, tz: str | None = None) -> Column:
    """Weekday-by-hour cell 0..167 (dow * 24 + hour); null for a null instant."""
    return (day_of_week(ts, tz) * 24 + wall_hour(ts, tz)).cast("int")


def day_label(dow: str | Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in DAY_LABELS]), _col(dow) + 1)


def bucket_key(ts: str | Column, grain: str, week_key: str = "iso", tz: str | None = None) -> Column:
    """Text key of the bucket holding `ts`.

    hour 'yyyyMMddHH', day 'yyyyMMdd', month 'yyyyMM', week 'YYYYWW'.  The ISO
    week key pairs the ISO week-year with the ISO week; the calendar key pairs
    the calendar year with the ISO week, so early-January days can share a key
    with the last week of December of the same year.
    """
    d = wall_date(ts, tz)
    if grain == "hour":
        return F.format_string("%04d%02d%02d%02d", F.year(d), F.month(d), F.dayofmonth(d), wall_hour(ts, tz))
    if grain == "day":
        return F.format_string("%04d%02d%02d", F.year(d), F.month(d), F.dayofmonth(d))
    if grain == "month":
        return F.format_string("%04d%02d", F.year(d), F.month(d))
    if grain == "week":
        if week_key == "iso":
            year = F.extract(F.lit("YEAROFWEEK"), d)
        elif week_key == "calendar":
            year = F.year(d)
        else:
            raise ValueError(f"unknown week key {week_key!r}; use one of {WEEK_KEYS}")
        return F.format_string("%04d%02d", year, F.weekofyear(d))
    raise ValueError(f"unknown grain {grain!r}; use one of {GRAINS}")


def epoch_to_instant(c: str | Column) -> Column:
    """Epoch seconds (double) to a UTC instant, to the microsecond.

    A value with no instant (NaN, infinite, out of range) gives null instead
    of failing the batch it arrives in.
    """
    return F.timestamp_micros(F.round(_col(c) * F.lit(float(MICROS_PER_SECOND))).try_cast("long"))


def instant_to_epoch(c: str | Column) -> Column:
    """A UTC instant to epoch seconds as a double."""
    return F.unix_micros(_col(c)) / F.lit(float(MICROS_PER_SECOND))
