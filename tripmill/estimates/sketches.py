"""Quantiles, distinct counts and heavy hitters computed from bounded-size summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from tripmill.functions.clock import period_label
from tripmill.operators.rows import drop_null_rows
from tripmill.sinks.scratch import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# 2^15 registers: about 16 kB per sketch, with a standard error of 0.6%.
HLL_REGISTER_BITS = 15


def trip_quantiles(
    fact: DataFrame,
    measures: Sequence[str] = ("trip_distance", "fare_amount", "total_amount"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate quantiles of ``measures`` per service and borough, without interpolation."""
    group_columns = ("service_type", "pickup_borough")
    fractions = [percentile / 100 for percentile in percentiles]

    def summarise_measure(measure: str) -> Column:
        estimates = percentile_approx(
            col(measure).cast("double"), fractions, QUANTILE_ACCURACY
        )
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )

    return (
        fact.groupBy(*group_columns)
        .agg(array(*map(summarise_measure, measures)).alias("summaries"))
        .select(*group_columns, inline("summaries"))
        .select("*", explode("estimates").alias("percent", "estimate"))
        .select(*group_columns, "measure", "percent", "value_count", "estimate")
    )


def summarise_files(records: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of trip keys and routes per monthly file."""

    def build_sketch(left: str, right: str) -> Column:
        pair_hash = when(isnotnull(left) & isnotnull(right), xxhash64(left, right))
        return hll_sketch_agg(pair_hash, HLL_REGISTER_BITS)

    return records.groupBy("service_type", "source_month").agg(
        count("*").alias("row_count"),
        build_sketch("vendorid", "pickup_datetime").alias("keys"),
        build_sketch("pulocationid", "dolocationid").alias("routes"),
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Merge file sketches to estimate distinct trip keys and routes by month, year and ``all``."""
    month, year = (
        period_label("source_month", pattern) for pattern in ("yyyy-MM", "yyyy")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(sketch)).alias(f"distinct_{sketch}")
        for sketch in ("keys", "routes")
    ]
    return (
        summaries.withColumn("period", explode(array(month, year, lit("all"))))
        .groupBy("service_type", "period")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def find_heavy_routes(trips: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find routes with at least ``1 / inverse_support`` of the raw trips that have both zone IDs.

    Routes are zone pairs, so each task's partial counts are already as small as a sketch would be.
    The counts are merged directly, which makes the results exact.
    """
    route_key = ("pulocationid", "dolocationid")
    counts = materialize(drop_null_rows(trips, *route_key).groupBy(*route_key).count())
    total_trips = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(col("count") * inverse_support >= total_trips).select(
        *route_key,
        col("count").alias("estimated_trips"),
        lit(total_trips).cast("bigint").alias("total_trips"),
    )
