"""Event-time parsing and calendar bounds.

Landed event times are text such as ``2025-03-04 10:11:12.`` (a trailing dot
is normal) or ``2025-03-04 10:11:12.0421``. They are parsed once, at ingest,
into ``timestamp_ntz``; text of any other shape gives null instead of failing
the job, so one bad row never stops a load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_col

# 'yyyy-MM-dd HH:mm:ss', optionally '.' and 0 to 6 fraction digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{0,6})?\z"


def parse_event_time(col: Column | str) -> Column:
    """Text to ``timestamp_ntz``; null for null, malformed or impossible
    times (a 30 February passes the shape test and still gives null)."""
    text = as_col(col)
    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.regexp_replace(text, r"[.]$", "").try_cast("timestamp_ntz"),
    )


def is_bad_event_time(col: Column | str) -> Column:
    """True where the text does not parse as an event time."""
    return parse_event_time(col).isNull()


def as_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Parameter coercion: accept a datetime, a date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def month_start(value: dt.datetime) -> dt.date:
    return dt.date(value.year, value.month, 1)


def add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")
