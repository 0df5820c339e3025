"""Estimate the tariff in effect from metered fares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from tripmill.functions.clock import quarter_of
from tripmill.functions.trips import (
    MAX_AMOUNT,
    has_plausible_distance,
    has_plausible_duration,
    trip_duration_seconds,
)
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import filter_by_pickup_period
from tripmill.schemas import STANDARD_RATE

# Miles and minutes are treated as collinear when their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariff(
    fact: DataFrame, min_trips: int = 20, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Fit ``base_fare``, ``per_mile`` and ``per_minute`` by least squares per service and quarter.

    Only plausible standard-rate trips are used. All groups are fitted in one aggregation, by
    solving the normal equations from their covariances. If miles and minutes are collinear or
    either is constant, there is no unique solution, and the coefficients and ``rmse`` are null.
    """
    is_metered = (
        (col("ratecodeid") == STANDARD_RATE)
        & (col("fare_amount") > 0)
        & (col("fare_amount") <= MAX_AMOUNT)
        & has_plausible_distance()
        & has_plausible_duration()
    )
    trips = filter_by_pickup_period(fact, period).filter(is_metered)
    samples = trips.select(
        "service_type",
        quarter_of("pickup_datetime").alias("quarter_start"),
        col("fare_amount").cast("double").alias("fare"),
        col("trip_distance").cast("double").alias("miles"),
        (trip_duration_seconds() / 60).alias("minutes"),
    )

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    var_miles = var_pop("miles")
    var_minutes = var_pop("minutes")
    cov_miles_minutes = covar_pop("miles", "minutes")
    cov_fare_miles = covar_pop("fare", "miles")
    cov_fare_minutes = covar_pop("fare", "minutes")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_full_rank = (
        has_variance("miles")
        & has_variance("minutes")
        & (determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes)
    )
    per_mile = when(
        is_full_rank,
        (cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes)
        / determinant,
    )
    per_minute = when(
        is_full_rank,
        (cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes)
        / determinant,
    )
    base_fare = avg("fare") - per_mile * avg("miles") - per_minute * avg("minutes")
    residual_var = (
        var_pop("fare") - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return (
        samples.groupBy("service_type", "quarter_start")
        .agg(
            count("*").alias("trips"),
            base_fare.alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            sqrt(F.abs(residual_var)).alias("rmse"),
        )
        .filter(col("trips") >= min_trips)
    )
