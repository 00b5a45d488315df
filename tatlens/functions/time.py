"""Time expressions on zone-free (``timestamp_ntz``) values.

All arithmetic here is independent of the session time zone: text times are
parsed straight to ``timestamp_ntz``, local time is a fixed minute offset and
epoch seconds of a wall-clock value count from 1970-01-01 00:00 of the same
clock.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tatlens.functions._util import as_col

# Accepted layout of text times: date, blank, time, optional fraction.
TEXT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"


def parse_text_time(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]`` text to ``timestamp_ntz``; any other text is NULL.

    Digits beyond microseconds are cut.

    Impossible dates or clock times (month 13, 30 February, hour 24) are NULL too.
    """
    c = as_col(c)
    return F.when(c.rlike(TEXT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def wall_clock(value: _dt.datetime | _dt.date) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time (a date means its midnight).

    Built from text, because a Python ``datetime`` literal becomes a zoned
    timestamp and would move with the session time zone.
    """
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def shift_minutes(ts, minutes: int) -> Column:
    """Add a fixed number of minutes, e.g. 330 to turn UTC into Indian local time."""
    return as_col(ts) + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch of a wall-clock time (fraction dropped)."""
    return F.unix_timestamp(as_col(ts))


def minutes_between(start, end) -> Column:
    """(whole seconds of ``end`` - whole seconds of ``start``) / 60; NULL if either is NULL."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)


def end_of_day(ts) -> Column:
    """23:59:59 on the date of ``ts``."""
    return F.to_date(as_col(ts)).cast("timestamp_ntz") + F.expr("INTERVAL 86399 SECONDS")


def promise_deadline(committed) -> Column:
    """Deadline a promise is measured against.

    A promise in hour 0 (00:00 to 00:59) means "by the end of that day", so it
    moves to 23:59:59 of its date; any other promise is kept as it is, and a
    missing promise stays missing.
    """
    p = as_col(committed)
    return F.when(p.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        F.hour(p) == 0, end_of_day(p)
    ).otherwise(p)
