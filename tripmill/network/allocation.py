"""Allocate for-hire trips with one missing zone to routes in the origin-destination matrix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tripmill.plans.facts import with_route
from tripmill.plans.zones import join_both_zones

_ROUTE_KEY = ("pulocationid", "dolocationid")


def allocate_missing_zones(
    raw_trips: DataFrame, zones: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Estimate the trip count of each observed route by expectation maximisation.

    Trips with only one known endpoint are distributed across the routes that share that endpoint,
    in proportion to the estimates from the previous iteration.
    """
    route_counts = with_route(raw_trips.groupBy(*_ROUTE_KEY).count())
    od_matrix = (
        join_both_zones(route_counts, zones, "left")
        .groupBy(
            when(isnotnull("pickup_borough"), col("pulocationid")).alias(
                "pulocationid"
            ),
            when(isnotnull("dropoff_borough"), col("dolocationid")).alias(
                "dolocationid"
            ),
        )
        .agg(F.sum("count").alias("observed_trips"))
    )
    observed = col("observed_trips")
    estimate = col("estimated_trips")
    has_both_zones = isnotnull("pulocationid") & isnotnull("dolocationid")

    def sum_by_key(value: Column, key: str) -> Column:
        return F.sum(value).over(Window.partitionBy(key))

    unallocated = {
        f"loose_{key}": sum_by_key(when(has_both_zones, 0).otherwise(observed), key)
        for key in _ROUTE_KEY
    }
    routes = od_matrix.withColumns(unallocated).filter(has_both_zones)
    routes = routes.withColumn("estimated_trips", observed.cast("double"))
    allocated = sum(
        col(f"loose_{key}") * estimate / col(f"sum_{key}") for key in _ROUTE_KEY
    )
    for iteration in range(num_iterations):
        # Alternate the key order to reuse the previous partitioning and save one of two shuffles.
        for key in _ROUTE_KEY if iteration % 2 else reversed(_ROUTE_KEY):
            routes = routes.withColumn(f"sum_{key}", sum_by_key(estimate, key))
        routes = routes.withColumn("estimated_trips", observed + allocated)
    return routes.select(*_ROUTE_KEY, observed, estimate)
