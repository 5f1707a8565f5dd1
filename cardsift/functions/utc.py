"""Date and time arithmetic in UTC.

Spark's date functions depend on the session time zone. These helpers use Unix time instead, so
month partitions and features are consistent across clusters without changing the session config.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
SECOND_MICROS = 1_000_000
UNKNOWN_MONTH = "unknown"


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int")


def to_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(timestamp))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(timestamp), lit(DAY_SECONDS)) / HOUR_SECONDS)


def start_of_day(date: Column, offset_seconds: Column | int = 0) -> Column:
    """Return the timestamp ``offset_seconds`` after midnight UTC on ``date``."""
    return timestamp_seconds(
        unix_date(date).cast("long") * DAY_SECONDS + offset_seconds
    )


def is_before(day: datetime.date, timestamp_col: str = "tx_datetime") -> Column:
    """Check whether ``timestamp_col`` is before the start of ``day`` in UTC."""
    return col(timestamp_col) < start_of_day(lit(day.isoformat()).cast("date"))


def next_month(month: datetime.date) -> datetime.date:
    """Return the first day of the month after ``month``."""
    return (month.replace(day=1) + datetime.timedelta(days=31)).replace(day=1)


def floor_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def month_start(timestamp: Column | str, months_ahead: int = 0) -> Column:
    """Truncate a timestamp to the start of its month, then add ``months_ahead`` months."""
    return start_of_day(add_months(trunc(to_date(timestamp), "month"), months_ahead))


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM`` for reports, or ``unknown`` if it is null."""
    return coalesce(date_format(to_date(timestamp), "yyyy-MM"), lit(UNKNOWN_MONTH))


def month_partition(timestamp: Column | str) -> Column:
    """Return the cleaned store's partition value: year and unpadded month, e.g. ``2023-2``."""
    date = to_date(timestamp)
    return concat(year(date).cast("string"), lit("-"), F.month(date).cast("string"))
