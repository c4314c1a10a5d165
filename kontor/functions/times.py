"""Time conversions, all zone-free.

Record times are epoch milliseconds; table times are ``timestamp_ntz`` holding
UTC wall time.  Conversions use ``timestamp_add`` in milli- or microseconds
from an NTZ epoch, NTZ differences cast to exact seconds, and fixed day-time
intervals, so no result depends on the session time zone (``timestamp_diff``
and calendar units such as HOUR or DAY follow the session zone's
daylight-saving rules, so they are not used).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def ntz(value: str | dt.datetime | dt.date | None) -> Column:
    """A timestamp_ntz literal from text 'yyyy-MM-dd[ HH:mm:ss]' or a datetime."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def epoch() -> Column:
    return ntz(EPOCH)


def ms_to_ts(c) -> Column:
    """Epoch milliseconds -> UTC wall time as timestamp_ntz."""
    return F.timestamp_add("MILLISECOND", _col(c), epoch())


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (both timestamp_ntz), zone-free.

    The NTZ difference is a day-time interval; cast to seconds it is exact.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(38,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def ts_to_ms(c) -> Column:
    """timestamp_ntz (UTC wall time) -> epoch milliseconds (floor)."""
    return F.floor(micros_between(epoch(), c) / F.lit(1000)).cast("bigint")


def ts_to_ms_whole_seconds(c) -> Column:
    """Epoch milliseconds with the millisecond part dropped (floor to the second)."""
    return F.floor(ts_to_ms(c) / 1000) * 1000


def utc_date(c) -> Column:
    return F.to_date(_col(c))


def month_start(c) -> Column:
    """First day of the month of a timestamp_ntz, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def day_start(c) -> Column:
    """Start of the UTC day as timestamp_ntz."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def parse_text_time(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text time in a fixed format, read as wall time without a zone; null when it
    does not parse.  Parsing straight to timestamp_ntz keeps the session zone out."""
    c = _col(c)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def hour_start(c) -> Column:
    """Start of the hour of a timestamp_ntz, by arithmetic on the epoch (zone-free)."""
    hour_us = 3_600_000_000
    us = micros_between(epoch(), c)
    return F.timestamp_add("MICROSECOND", F.floor(us / F.lit(hour_us)) * F.lit(hour_us), epoch())


def add_days(c, days) -> Column:
    """timestamp_ntz plus whole days as a fixed interval (no zone, no DST)."""
    n = days if isinstance(days, Column) else F.lit(days)
    return _col(c) + F.make_dt_interval(n)


def add_hours(c, hours) -> Column:
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return _col(c) + F.make_dt_interval(F.lit(0), n)


def interval_start(unit: str, c) -> Column:
    """Start of the minute, hour, day or month of a timestamp_ntz (zone-free)."""
    if unit in ("day", "month"):
        return (utc_date(c) if unit == "day" else month_start(c)).cast("timestamp_ntz")
    us = F.lit({"minute": 60_000_000, "hour": 3_600_000_000}[unit])
    return F.timestamp_add("MICROSECOND", F.floor(micros_between(epoch(), c) / us) * us, epoch())
