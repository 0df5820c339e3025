"""The for-hire fact table, modelled separately because these trips have no vendor or fare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trim, upper, when

from tripmill.operators.rows import drop_null_rows
from tripmill.plans.facts import LOCATION_COLUMNS, ROUTE_KEY, with_route
from tripmill.plans.zones import join_both_zones
from tripmill.schemas import FHV
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import ZONE_LOOKUP, read_trips, read_zones

FACT_FHV_TRIPS = "fact_fhv_trips"


def normalize_dispatch_base() -> Column:
    """Trim and uppercase the dispatch base, returning null if it is blank."""
    trimmed = trim("dispatching_base_num")
    return when(trimmed != "", upper(trimmed))


def fact_fhv_trips(raw_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the distinct for-hire trips that have a dispatch base and run between known zones."""
    leading_columns = ("base", "pickup_datetime", "dropoff_datetime")
    trips = drop_null_rows(
        with_route(raw_df).withColumn("base", normalize_dispatch_base()), "base"
    )
    deduped_df = trips.select(*leading_columns, *ROUTE_KEY, "sr_flag").distinct()
    return join_both_zones(deduped_df, zones).select(
        *leading_columns, *LOCATION_COLUMNS, "sr_flag"
    )


def build_fact_fhv_trips(warehouse: Warehouse) -> DataFrame:
    """Rebuild the stored for-hire fact table from the warehouse's trips and zone lookup."""
    fact = fact_fhv_trips(warehouse.table(FHV.table), warehouse.table(ZONE_LOOKUP))
    return warehouse.store(fact, FACT_FHV_TRIPS)


def read_fhv_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a dataset's for-hire fact table on the fly."""
    return fact_fhv_trips(read_trips(spark, data_dir, FHV), read_zones(spark, data_dir))
