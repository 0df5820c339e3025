"""Network analysis queries, each computed from a dataset's raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.network.allocation import allocate_missing_zones
from tripmill.network.catchments import find_catchments
from tripmill.network.communities import find_communities
from tripmill.network.ranking import rank_zones
from tripmill.network.travel_times import travel_times
from tripmill.plans.facts import read_trip_times_and_locations
from tripmill.schemas import FHV
from tripmill.sources.dataset import read_trips, read_zones


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the taxi trip graph."""
    return rank_zones(read_trip_times_and_locations(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into monthly catchments by linking each zone to its top destination."""
    return find_catchments(read_trip_times_and_locations(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times between zones, including pairs with no direct trips."""
    return travel_times(read_trip_times_and_locations(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones that most taxi trips stay within."""
    return find_communities(read_trip_times_and_locations(spark, data_dir))


def allocate_fhv_missing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate for-hire trips per route, allocating trips with one missing zone to likely routes."""
    return allocate_missing_zones(
        read_trips(spark, data_dir, FHV), read_zones(spark, data_dir)
    )
