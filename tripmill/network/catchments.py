"""Catchments: connected components of the graph that links each zone to its top destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripmill.functions.trips import pickup_month
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import ROUTE_KEY, filter_by_pickup_period
from tripmill.sinks.scratch import materialize


def find_catchments(fact: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return each zone's ``main_destination`` and catchment per month.

    A catchment is a connected component of these edges, identified by its smallest zone id.
    """
    routes = (
        filter_by_pickup_period(fact, period)
        .filter("pickup_locationid != dropoff_locationid")
        .groupBy(pickup_month(), *ROUTE_KEY)
        .count()
    )
    endpoints = routes.selectExpr(
        "pickup_month",
        "stack(2, pickup_locationid, struct(-count AS rank, dropoff_locationid), "
        "dropoff_locationid, NULL) AS (locationid, outflow)",
    )
    zones = endpoints.groupBy("pickup_month", "locationid").agg(
        F.min("outflow")["dropoff_locationid"].alias("main_destination")
    )
    catchment_window = Window.partitionBy("pickup_month", "label")
    return _label_components(zones).select(
        *zones.columns,
        F.min("locationid").over(catchment_window).alias("catchment_id"),
        count("*").over(catchment_window).alias("catchment_zones"),
    )


def _label_components(zones: DataFrame) -> DataFrame:
    """Label each zone with the smallest id on the cycle it leads to, using pointer jumping.

    Each zone has at most one outgoing edge, so a component has exactly one cycle or one sink. Each
    iteration doubles the length of every zone's walk and labels it with the smallest id in the new
    half. Once the label is unchanged between iterations, the walk has covered the whole cycle.
    """
    walks = materialize(
        zones.selectExpr(
            "*",
            "coalesce(main_destination, locationid) AS reached",
            "locationid AS smallest",
            "CAST(NULL AS BIGINT) AS label",
            "false AS settled",
        )
    )
    while not walks.filter("NOT settled").isEmpty():
        successors = walks.selectExpr(
            "pickup_month",
            "locationid AS reached",
            "struct(reached, smallest) AS onward",
        )
        walks = materialize(
            walks.join(successors, ["pickup_month", "reached"]).selectExpr(
                *zones.columns,
                "onward.reached",
                "least(smallest, onward.smallest) AS smallest",
                "onward.smallest AS label",
                "label <=> onward.smallest AS settled",
            )
        )
    return walks
