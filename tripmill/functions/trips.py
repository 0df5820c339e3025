"""Trip column expressions shared across jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tripmill.functions import money
from tripmill.functions.clock import day_of, month_of, seconds_between
from tripmill.schemas import CHARGES, CREDIT_CARD

# Upper bounds for a plausible trip.
MAX_AMOUNT = 1000
MAX_MILES = 200
MAX_DURATION = timedelta(hours=6)


def pickup_date() -> Column:
    """Return the calendar date of the pickup, aliased as ``pickup_date``."""
    return day_of("pickup_datetime").alias("pickup_date")


def pickup_month() -> Column:
    """Return the first day of the pickup month, aliased as ``pickup_month``."""
    return month_of("pickup_datetime").alias("pickup_month")


def trip_duration_seconds() -> Column:
    """Return the wall-clock time from pickup to dropoff in fractional seconds."""
    return seconds_between("pickup_datetime", "dropoff_datetime")


def has_positive_duration() -> Column:
    """Check that the dropoff is after the pickup; null if either timestamp is null."""
    return col("dropoff_datetime") > col("pickup_datetime")


def has_plausible_duration() -> Column:
    """Check that the duration is positive and at most ``MAX_DURATION``; null if it is unknown."""
    duration = col("dropoff_datetime") - col("pickup_datetime")
    return has_positive_duration() & (duration <= lit(MAX_DURATION))


def has_plausible_distance() -> Column:
    """Check that the distance is positive and at most ``MAX_MILES``; null if it is unknown."""
    return (col("trip_distance") > 0) & (col("trip_distance") <= MAX_MILES)


def total_amount_residual() -> Column:
    """Return the exact billed total minus the sum of the charges, treating null charges as 0."""
    return money.subtract("total_amount", money.add(*map(money.or_zero, CHARGES)))


def has_known_tip() -> Column:
    """Check for a card payment with a positive fare and non-null tip. Cash tips aren't recorded."""
    paid_by_card = col("payment_type") == CREDIT_CARD
    return paid_by_card & (col("fare_amount") > 0) & isnotnull("tip_amount")


def card_tip_rate(condition: Column | bool = True) -> Column:
    """Aggregate: return the tip-to-fare ratio of matching trips with a known tip; null if none."""
    included = has_known_tip() & condition
    tips, fares = (
        F.sum(when(included, col(name))) for name in ("tip_amount", "fare_amount")
    )
    return money.ratio(tips, fares)
