"""Estimate monthly revenue from a stratified sample of trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, sqrt, stddev_samp, when

from tripmill.functions.trips import pickup_month
from tripmill.operators.rows import drop_null_rows
from tripmill.operators.sampling import stratified_sample
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import FACT_KEY, filter_by_pickup_period

_STRATUM_COLUMNS = ("service_type", "pickup_month")


def sample_trips(
    fact: DataFrame,
    inverse_rate: int = 100,
    min_size: int = 100,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Sample billed trips per service and month; ``weight`` is the inverse sampling fraction."""

    def get_sample_size(stratum_size: Column) -> Column:
        return greatest(ceil(stratum_size / inverse_rate), lit(min_size))

    billed_trips = drop_null_rows(
        filter_by_pickup_period(fact, period), "total_amount"
    ).select("*", pickup_month())
    sample = stratified_sample(
        billed_trips, _STRATUM_COLUMNS, FACT_KEY, get_sample_size
    )
    return sample.withColumn("weight", col("stratum_size") / col("sample_size"))


def estimate_revenue(sample: DataFrame) -> DataFrame:
    """Estimate revenue and its standard error per stratum, with finite population correction."""
    n_trips = col("stratum_size")
    n_sampled = col("sample_size")
    stddev = stddev_samp(col("total_amount").cast("double"))
    std_error = when(
        n_sampled < n_trips,
        n_trips * stddev * sqrt((1 - n_sampled / n_trips) / n_sampled),
    )
    revenue = F.sum("total_amount").cast("double") * (n_trips / n_sampled)
    return (
        sample.groupBy(*_STRATUM_COLUMNS, "stratum_size", "sample_size")
        .agg(
            revenue.alias("estimated_revenue"),
            std_error.otherwise(0.0).alias("standard_error"),
        )
        .withColumnRenamed("stratum_size", "trips")
    )
