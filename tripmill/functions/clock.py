"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format``, ``unix_timestamp`` and ``timestampdiff`` all convert through the
session time zone, which shifts timestamps that fall in a daylight-saving gap. The functions here
avoid that shift and return the same result in every session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, Window
from pyspark.sql.functions import (
    date_format,
    expr,
    first,
    floor,
    hour,
    lit,
    month,
    timestamp_seconds,
    trunc,
    unix_micros,
    year,
)

from tripmill.functions.columns import ColumnOrName, to_column

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date."""
    return to_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(day_of(timestamp), "month")


def quarter_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar quarter as a date."""
    return trunc(day_of(timestamp), "quarter")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the month."""
    return month_of(timestamp).cast("timestamp_ntz")


def day_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the day."""
    return day_of(timestamp).cast("timestamp_ntz")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return day_start(timestamp) + lit(HOUR) * hour(timestamp)


def month_index(timestamp: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(day_of(timestamp)) * 12 + month(day_of(timestamp))


def lag_months(
    value: ColumnOrName, partition_by: Sequence[str], month_column: str, months: int = 1
) -> Column:
    """Return the partition's value exactly ``months`` calendar months earlier; null if absent."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(month_index(month_column))
        .rangeBetween(-months, -months)
    )
    return first(value).over(window)


def period_label(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format the date using ``pattern``, such as ``yyyy-MM``."""
    return date_format(day_of(timestamp), pattern)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)").cast("double")


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    seconds = (to_column(timestamp) - timestamp_ntz_literal(date.min)).cast("bigint")
    return floor(seconds / width.total_seconds())


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a zoned timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(_EPOCH) + lit(MICROSECOND) * unix_micros(timestamp)


def from_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a zoned timestamp; the inverse of ``to_utc_ntz``."""
    seconds = (to_column(timestamp) - timestamp_ntz_literal(_EPOCH)).cast(
        "decimal(18,6)"
    )
    return timestamp_seconds(seconds)
