"""The zone dimension and the joins that enrich trips with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, floor, lit, replace
from pyspark.sql.types import FractionalType

from tripmill.functions.money import to_numeric
from tripmill.operators.sizing import broadcast_if_small
from tripmill.plans.descriptions import with_column_comments
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import ZONE_LOOKUP

DIM_ZONES = "dim_zones"
UNKNOWN_BOROUGH = "Unknown"


def dim_zones(lookup: DataFrame) -> DataFrame:
    """Return every zone in the lookup, replacing ``Boro`` with ``Green`` in ``service_zone``."""
    return lookup.select(
        to_numeric("locationid"),
        "borough",
        "zone",
        replace("service_zone", lit("Boro"), lit("Green")),
    ).toDF("locationid", "borough", "zone", "service_zone")


def build_dim_zones(warehouse: Warehouse) -> DataFrame:
    """Rebuild the stored zone dimension from the warehouse's lookup table."""
    zones = with_column_comments(dim_zones(warehouse.table(ZONE_LOOKUP)))
    return warehouse.store(
        zones, DIM_ZONES, description="Every taxi zone, unknown ones included."
    )


def require_unique_ids(lookup: DataFrame) -> DataFrame:
    """Return the lookup, or raise if it has duplicate ids, which would double-count trips."""
    duplicate = lookup.groupBy("locationid").count().filter("count > 1").first()
    if duplicate:
        raise ValueError(f"the zone lookup has the id {duplicate[0]} more than once")
    return lookup


def known_zones(zones: DataFrame) -> DataFrame:
    """Filter a zone lookup or dimension to known boroughs and cast its ids to ``bigint``.

    Casting on the small side of the join lets the trips keep their integer join keys.
    """
    zone_id = col("locationid")
    known_df = zones.filter(col("borough") != UNKNOWN_BOROUGH)
    if isinstance(zones.select(zone_id).schema[0].dataType, FractionalType):
        known_df = known_df.filter(floor(zone_id) == ceil(zone_id))
    return known_df.withColumn("locationid", zone_id.try_cast("bigint"))


def join_zone(
    trips: DataFrame, zones: DataFrame, role: str, how: str = "inner"
) -> DataFrame:
    """Add ``<role>_borough`` and ``<role>_zone`` by joining on ``<role>_locationid``.

    ``role`` is ``pickup`` or ``dropoff``. An inner join drops trips that don't match a known zone;
    a left join keeps them with nulls.
    """
    join_key = f"{role}_locationid"
    zone_names = known_zones(zones).select("locationid", "borough", "zone")
    lookup = zone_names.toDF(join_key, f"{role}_borough", f"{role}_zone")
    return trips.join(broadcast_if_small(lookup), join_key, how)


def join_both_zones(
    trips: DataFrame, zones: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply ``join_zone`` for both the pickup and dropoff locations."""
    return join_zone(join_zone(trips, zones, "pickup", how), zones, "dropoff", how)
