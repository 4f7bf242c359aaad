"""UTC calendar buckets that do not depend on the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; reports
here are defined in UTC, so they bucket on ``unix_seconds`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400
_HOUR = 3_600


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / _DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(seconds / _HOUR) * _HOUR)
