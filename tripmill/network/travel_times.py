"""All-pairs shortest travel times between zones, based on observed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from tripmill.functions.trips import has_positive_duration, trip_duration_seconds
from tripmill.operators.running import nearest_rank, order_statistics
from tripmill.operators.sizing import broadcast_if_small
from tripmill.plans.facts import ROUTE_KEY
from tripmill.sinks.scratch import materialize

_ZONE_PAIR_KEY = ("from_locationid", "to_locationid")


def travel_times(fact: DataFrame) -> DataFrame:
    """Compute the shortest travel time for each zone pair connected by legs from ``build_direct_legs``."""
    return find_shortest_paths(build_direct_legs(fact))


def build_direct_legs(fact: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the median duration in whole seconds of inter-zone routes with at least ``min_trips`` trips."""
    durations = (
        fact.filter(has_positive_duration())
        .filter("pickup_locationid != dropoff_locationid")
        .select(*ROUTE_KEY, ceil(trip_duration_seconds()))
        .toDF(*_ZONE_PAIR_KEY, "seconds")
    )
    medians = order_statistics(
        durations, _ZONE_PAIR_KEY, "seconds", {"direct_seconds": nearest_rank(1, 2)}
    )
    return medians.filter(col("value_count") >= min_trips).drop("value_count")


def find_shortest_paths(legs: DataFrame) -> DataFrame:
    """Find the shortest time for each connected zone pair, and the fewest legs that achieve it.

    Each iteration self-joins the current shortest paths, doubling the maximum number of legs, until
    no path reaches that limit. Seconds and legs are encoded in a single ``cost`` so that the best
    path is a plain minimum, which Spark partially aggregates before the shuffle without sorting.
    """
    legs = materialize(legs)
    cost_per_second = 2 * legs.select("from_locationid").distinct().count() + 1
    encode_expr = f"fastest_seconds * {cost_per_second} + legs AS cost"
    decode_exprs = (
        f"cost DIV {cost_per_second} AS fastest_seconds",
        f"int(cost % {cost_per_second}) AS legs",
    )
    num_partitions = legs.sparkSession.sparkContext.defaultParallelism

    paths = legs.selectExpr(
        *_ZONE_PAIR_KEY, "direct_seconds AS fastest_seconds", "1 AS legs"
    )
    max_legs = 1
    while not paths.filter(col("legs") == max_legs).isEmpty():
        path_costs = paths.selectExpr(*_ZONE_PAIR_KEY, encode_expr)
        prefixes = path_costs.toDF("from_locationid", "via", "first").repartition(
            num_partitions, "from_locationid"
        )
        suffixes = broadcast_if_small(path_costs.toDF("via", "to_locationid", "second"))
        extended = prefixes.join(suffixes, "via").selectExpr(
            *_ZONE_PAIR_KEY, "first + second AS cost"
        )
        candidates = path_costs.unionByName(
            extended.filter("from_locationid != to_locationid")
        )
        min_costs = candidates.groupBy(*_ZONE_PAIR_KEY).agg(F.min("cost").alias("cost"))
        paths = materialize(min_costs.selectExpr(*_ZONE_PAIR_KEY, *decode_exprs))
        max_legs *= 2
    return paths.join(legs, list(_ZONE_PAIR_KEY), "left")
