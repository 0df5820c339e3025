"""Upsert a new version of the zone file into the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    max_by,
    struct,
    when,
)

from tripmill.plans.facts import ROUTE_KEY
from tripmill.sinks.scratch import materialize
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import ZONE_LOOKUP
from tripmill.sources.delimited import parse_zone_lines


def upsert_zone_lookup(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert a zone file's lines into the lookup table and return every zone with its ``action``.

    The actions are ``insert``, ``update``, ``same`` and ``absent``. For duplicate ids, the last line
    is used. Zones absent from the file are retained because historical trips still reference them.
    """
    attributes = struct("borough", "zone", "service_zone")
    parsed_df = parse_zone_lines(lines).rows
    incoming_df = parsed_df.groupBy("locationid").agg(
        max_by(attributes, "position").alias("new")
    )
    existing_df = warehouse.table(ZONE_LOOKUP).select(
        "locationid", attributes.alias("old")
    )

    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "absent")
        .when(old != new, "update")
        .otherwise("same")
    )
    merged_df = materialize(
        existing_df.join(incoming_df, "locationid", "full")
        .select("locationid", coalesce(new, old).alias("names"), action.alias("action"))
        .select("locationid", "names.*", "action")
    )
    warehouse.store(merged_df.drop("action"), ZONE_LOOKUP)
    return merged_df


def count_trips_by_zone(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the number of ``trips`` that start or end in each zone."""
    endpoints = trips.select(
        explode(array_distinct(array(*ROUTE_KEY))).alias("locationid")
    )
    counts = endpoints.groupBy("locationid").agg(count("*").alias("trips"))
    return zones.join(counts, "locationid", "left").fillna(0, ["trips"])
