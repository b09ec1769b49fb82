"""Epoch-aligned time buckets, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket [start, end) aligned to 1970-01-01 UTC."""
    us = F.unix_micros(ts)
    width = F.lit(seconds * _MICROS)
    return F.timestamp_micros(us - F.pmod(us, width))


def bucket_end(ts: Column, seconds: int) -> Column:
    """End of the ``seconds``-long epoch-aligned bucket holding ``ts``."""
    us = F.unix_micros(ts)
    width = F.lit(seconds * _MICROS)
    return F.timestamp_micros(us - F.pmod(us, width) + width)


def window_end(ts: Column, seconds: int = 2) -> Column:
    """End of the 2-second tumbling window holding ``ts`` (the count-table time)."""
    return bucket_end(ts, seconds)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return bucket_start(ts, 3600)


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return bucket_start(ts, 60)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    us = F.unix_micros(ts)
    day_us = F.lit(86400 * _MICROS)
    return F.date_from_unix_date(((us - F.pmod(us, day_us)) / day_us).cast("int"))


def window_start_of_end(window_end_col: Column, seconds: int = 2) -> Column:
    """The start of a window given its end."""
    return window_end_col - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def parse_utc(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse ``text`` in ``pattern`` as a UTC time; null when it does not fit."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def format_utc(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format ``ts`` in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)
