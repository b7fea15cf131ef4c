"""UTC calendar arithmetic on instants, independent of the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``.  The jobs
define days and hours in UTC, so these helpers work on microseconds since the
epoch instead.  All of them stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, as DATE."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour, as TIMESTAMP."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, rounded down (toward minus infinity)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


def utc_instant(value: dt.date | dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime for a literal day or UTC wall-clock time.

    Aware datetimes become exact instants in Spark literals whatever the
    session time zone is, so filters built from them still push down to the
    Parquet scan.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as a UTC wall-clock time; null if it does not parse.

    The text must match the layout exactly (ASCII digits, one space); a
    calendar-invalid value such as February 30 gives null rather than an error.
    The explicit offset makes the result independent of the session time zone.
    """
    t = _col(text)
    layout = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return F.when(t.rlike(layout), parsed)
