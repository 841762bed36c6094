"""Event time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


# The last second that a timestamp, counted in microseconds, can hold.
LAST_SECOND = (2 ** 63 - 1) // 1_000_000


def _storable(epoch_seconds: Column | str) -> Column:
    """Epoch seconds, or NULL for corrupt ones that no timestamp can hold."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.when(c.between(-LAST_SECOND, LAST_SECOND), c)


def event_ts(epoch_seconds: Column | str) -> Column:
    """Epoch seconds as a timestamp (UTC session clock); NULL where none can hold them."""
    return F.timestamp_seconds(_storable(epoch_seconds))


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_date(epoch_seconds: Column | str) -> Column:
    """The UTC calendar date of epoch seconds, whatever the session time zone; NULL as in event_ts."""
    return F.date_from_unix_date(F.floor(_storable(epoch_seconds) / F.lit(86400)).cast("int"))
