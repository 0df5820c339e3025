"""Casts from source file types to the types declared in a table's schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from tripmill.functions.clock import to_utc_ntz


def to_integer(
    value: Column, source_type: DataType, target_type: DataType = LongType()
) -> Column:
    """Round to the nearest integer, with ties away from zero (a plain cast would truncate).

    NaN and infinity become null; overflow raises an error.
    """
    if isinstance(source_type, FractionalType):
        value = when(F.abs(value) < float("inf"), F.round(value))
    return value.cast(target_type)


def to_timestamp_ntz(value: Column, source_type: DataType) -> Column:
    """Cast to ``timestamp_ntz``, converting zoned timestamps in UTC, not the session time zone."""
    return (
        to_utc_ntz(value)
        if isinstance(source_type, TimestampType)
        else value.cast("timestamp_ntz")
    )


def cast_to_declared_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value from ``source_type`` to ``target_type``."""
    if source_type == target_type:
        return value
    if isinstance(target_type, IntegralType):
        return to_integer(value, source_type, target_type)
    if isinstance(target_type, TimestampNTZType):
        return to_timestamp_ntz(value, source_type)
    return value.cast(target_type)
