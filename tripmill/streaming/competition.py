"""Match the taxi and for-hire vehicle (FHV) streams by pickup zone and time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, expr, lit

from tripmill.functions.clock import month_of
from tripmill.functions.trips import pickup_date
from tripmill.operators.rows import drop_null_rows
from tripmill.operators.running import sum_in_time_range
from tripmill.schemas import FHV, Service
from tripmill.sinks.partitioned import BatchLedger, PartitionedTable, collect_partitions
from tripmill.streaming.arrivals import FileStream, Batch, is_on_time

MATCH_WINDOW = timedelta(minutes=30)


def track_competition(
    spark: SparkSession,
    source: str,
    folder: str,
    service: Service,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count a taxi service's pickups and the matching FHV pickups per zone and day.

    Pickups match if they are in the same zone and within ``MATCH_WINDOW`` of each other. Only rows
    picked up in their file's month or the previous month are counted. A stream-stream join would
    emit every pair in a busy zone, so both sides are instead stored by month and each batch
    recomputes the affected partitions. The result does not depend on which stream is ahead.
    """
    empty_df = _extract_pickups(Batch(spark), service)
    pickups = BatchLedger(spark, f"{folder}/pickups", empty_df.schema, ["month"])
    schema = _count_matches(empty_df, service).schema
    results = PartitionedTable(spark, f"{folder}/competition", schema, ["month"])

    def process_batch(batch: Batch) -> None:
        batch_df = _extract_pickups(batch, service)
        pickups.record(batch_df, batch.number)
        results.write(
            _count_matches(
                pickups.read(collect_partitions(batch_df, ["month"])), service
            )
        )

    FileStream(spark, source, folder, [service, FHV], files_per_batch).consume(
        process_batch
    )
    return results.read().drop("month")


def _extract_pickups(batch: Batch, service: Service) -> DataFrame:
    """Union taxi and FHV pickups, replicating FHV rows to every month within ``MATCH_WINDOW``."""

    def select_pickups(feed: Service, margin: timedelta) -> DataFrame:
        pickup_ts = col(feed.pickup)
        months = array(
            month_of(pickup_ts - lit(margin)), month_of(pickup_ts + lit(margin))
        )
        return drop_null_rows(
            batch.rows(feed).filter(is_on_time(feed)), "pulocationid"
        ).select(
            "pulocationid",
            pickup_ts.alias("pickup_datetime"),
            lit(int(feed is not FHV)).alias("taxis"),
            lit(int(feed is FHV)).alias("rivals"),
            explode(array_distinct(months)).alias("month"),
        )

    return select_pickups(service, timedelta(0)).unionByName(
        select_pickups(FHV, MATCH_WINDOW)
    )


def _count_matches(pickups: DataFrame, service: Service) -> DataFrame:
    keys = ("month", "pulocationid")
    counts_df = sum_in_time_range(
        pickups,
        keys,
        "pickup_datetime",
        ["taxis"],
        "rivals",
        MATCH_WINDOW,
        MATCH_WINDOW,
    )
    return counts_df.groupBy(*keys, pickup_date()).agg(
        F.sum("taxis").alias(f"{service.name}_pickups"),
        F.sum(expr("if(nearby > 0, taxis, 0)")).alias("contested_pickups"),
        F.sum(expr("taxis * nearby")).alias("matches"),
    )
