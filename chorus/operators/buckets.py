"""Report periods: the hourly spine and the buckets a period reports.

A bucket is reported when one of the period's whole-hour instants lies in it,
and then it counts all of its rows, even those outside the period.  So a
period starting at 10:30 drops hour 10 but keeps that whole day.  Comments are
pruned to the outer edges of the reported buckets, never to the raw bounds.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.time import MICROS_PER_HOUR, bucket_key
from chorus.schemas import PARTITION_COLUMN

UTC = timezone.utc
HOUR = timedelta(hours=1)


def as_instant(value: str | datetime) -> datetime:
    """A period bound as an aware UTC datetime.

    Text may be ISO ('2017-01-01 10:30:00') or compact ('20170101103000');
    naive values are read as UTC.
    """
    if isinstance(value, datetime):
        dt = value
    else:
        text = value.strip()
        if text.isdigit() and len(text) == 14:
            dt = datetime.strptime(text, "%Y%m%d%H%M%S")
        else:
            dt = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def ordered(start: str | datetime, end: str | datetime) -> tuple[datetime, datetime]:
    """Both bounds as UTC instants, swapped if given in reverse."""
    a, b = as_instant(start), as_instant(end)
    return (a, b) if a <= b else (b, a)


def _floor_hour(dt: datetime) -> datetime:
    return dt.replace(minute=0, second=0, microsecond=0)


def _ceil_hour(dt: datetime) -> datetime:
    f = _floor_hour(dt)
    return f if f == dt else f + HOUR


def _bucket_start(dt: datetime, grain: str, week_key: str) -> datetime:
    day = dt.replace(hour=0, minute=0, second=0, microsecond=0)
    if grain == "hour":
        return _floor_hour(dt)
    if grain == "day":
        return day
    if grain == "month":
        return day.replace(day=1)
    if grain == "week" and week_key == "iso":
        return day - timedelta(days=day.weekday())
    if grain == "week":
        # The calendar key repeats week numbers inside one calendar year, so a key
        # can only be bounded by its whole year.
        return day.replace(month=1, day=1)
    raise ValueError(f"unknown grain {grain!r}")


def _bucket_end(dt: datetime, grain: str, week_key: str) -> datetime:
    start = _bucket_start(dt, grain, week_key)
    if grain == "hour":
        return start + HOUR
    if grain == "day":
        return start + timedelta(days=1)
    if grain == "month":
        return (start.replace(day=28) + timedelta(days=4)).replace(day=1)
    if week_key == "iso":
        return start + timedelta(days=7)
    return start.replace(year=start.year + 1)


@dataclass(frozen=True)
class Period:
    """The reported buckets of a period and the time range their rows span."""

    grain: str
    week_key: str
    keys: tuple[str, ...]
    lower: datetime | None
    upper: datetime | None
    tz: str | None = None

    def contains(self, ts: F.Column) -> F.Column:
        """Rows inside the outer bucket edges: [lower, upper)."""
        if self.lower is None:
            return F.lit(False)
        return (ts >= F.lit(self.lower)) & (ts < F.lit(self.upper))

    def prune(self, df: DataFrame, ts_col: str = "created_utc") -> DataFrame:
        """Rows of `df` inside the bucket edges.  On a store read with its
        `created_date` partition column the same range also prunes folders."""
        out = df.where(self.contains(F.col(ts_col)))
        if self.lower is not None and PARTITION_COLUMN in df.columns:
            last_day = (self.upper - timedelta(microseconds=1)).date()
            out = out.where(F.col(PARTITION_COLUMN).between(F.lit(self.lower.date()), F.lit(last_day)))
        return out

    def key(self, ts: F.Column) -> F.Column:
        return bucket_key(ts, self.grain, self.week_key, self.tz)


def time_spine(spark: SparkSession, start: str | datetime, end: str | datetime) -> DataFrame:
    """Every whole-hour instant from start to end inclusive, as column `base`."""
    a, b = ordered(start, end)
    first, last = _ceil_hour(a), _floor_hour(b)
    n = int((last - first) / HOUR) + 1 if last >= first else 0
    first_micros = int(first.timestamp()) * 1_000_000
    return spark.range(0, n).select(
        F.timestamp_micros(F.lit(first_micros) + F.col("id") * F.lit(MICROS_PER_HOUR)).alias("base")
    )


def key_of(dt: datetime, grain: str, week_key: str = "iso") -> str:
    """The bucket key of a UTC instant, as `bucket_key` computes it in Spark."""
    if grain == "hour":
        return dt.strftime("%Y%m%d%H")
    if grain == "day":
        return dt.strftime("%Y%m%d")
    if grain == "month":
        return dt.strftime("%Y%m")
    if grain == "week":
        iso_year, iso_week, _ = dt.isocalendar()
        if week_key == "iso":
            return f"{iso_year:04d}{iso_week:02d}"
        if week_key == "calendar":
            return f"{dt.year:04d}{iso_week:02d}"
        raise ValueError(f"unknown week key {week_key!r}")
    raise ValueError(f"unknown grain {grain!r}")


def period_buckets(spark: SparkSession | None, start: str | datetime, end: str | datetime,
                   grain: str = "day", week_key: str = "iso", tz: str | None = None) -> Period:
    """The buckets reported for a period, in key order.  With `tz`, buckets are
    cut by that zone's wall time, daylight saving included.

    Computed from the parameters alone: one key per whole-hour instant of the
    period, so their number is bounded by the period's hours.  A test checks
    that these keys equal the Spark expression that keys the rows.
    """
    a, b = ordered(start, end)
    first, last = _ceil_hour(a), _floor_hour(b)
    if last < first:
        return Period(grain, week_key, (), None, None, tz)
    zone = ZoneInfo(tz or "UTC")

    def wall(t: datetime) -> datetime:
        return t.astimezone(zone).replace(tzinfo=UTC)

    def instants(edge: datetime) -> list[datetime]:
        # A wall time that a clock change repeats or skips has two readings.
        return [edge.replace(tzinfo=zone, fold=fold).astimezone(UTC) for fold in (0, 1)]

    keys: set[str] = set()
    t = first
    while t <= last:
        keys.add(key_of(wall(t), grain, week_key))
        t += HOUR
    return Period(grain, week_key, tuple(sorted(keys)), min(instants(_bucket_start(wall(first), grain, week_key))),
                  max(instants(_bucket_end(wall(last), grain, week_key))), tz)
