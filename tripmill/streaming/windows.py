"""Sliding window and session window aggregations over streaming pickups.

Only rows picked up in their file's month or the previous month are counted. Files are processed in
month order, and a file that arrives too late for that is rejected before anything is written. This
bounds row lateness, so finalized windows can be evicted from the state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    session_window,
    window,
)

from tripmill.functions.clock import from_utc_ntz, to_utc_ntz
from tripmill.operators.rows import empty_dataframe, drop_null_rows, union_all
from tripmill.plans.facts import with_route
from tripmill.plans.fhv import normalize_dispatch_base
from tripmill.plans.zones import join_zone
from tripmill.schemas import FHV, Service
from tripmill.session import session_settings
from tripmill.sources import files
from tripmill.streaming.arrivals import FileStream, Batch, is_on_time, run_to_completion

# The longest two consecutive months, which is the maximum span of on-time pickups in one file.
_WATERMARK_DELAY = "62 days"
_MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
# Controls whether finalized windows are evicted in a no-data micro-batch or with the next batch.
_FLUSH = "spark.sql.streaming.noDataMicroBatches.enabled"

Transform = Callable[[DataFrame], DataFrame]


def zone_demand_windows(
    spark: SparkSession,
    source: str,
    folder: str,
    service: Service,
    zones: DataFrame,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count pickups and passengers per known zone in one-hour windows sliding every 30 minutes."""
    zone_cols = ("pulocationid", "pickup_borough")

    def prepare(pickups: DataFrame) -> DataFrame:
        enriched_df = join_zone(with_route(pickups), zones, "pickup")
        return enriched_df.select(*zone_cols, "event_time", "passenger_count")

    def aggregate(events: DataFrame) -> DataFrame:
        windows = events.groupBy(
            *zone_cols, window("event_time", "1 hour", "30 minutes")
        )
        return windows.agg(
            count("*").alias("pickups"), expr("sum(passenger_count) passengers")
        )

    def format_output(df: DataFrame) -> DataFrame:
        return df.select(
            "pulocationid",
            to_utc_ntz("window.start").alias("window_start"),
            col("pickup_borough").alias("borough"),
            "pickups",
            coalesce("passengers", lit(0)).alias("passengers"),
        )

    state_exprs = ("key.*", "value.count AS pickups", "value.sum AS passengers")
    stream = FileStream(
        spark, source, folder, [service], files_per_batch, in_order=True
    )
    return _run_windowed_aggregation(
        stream, prepare, aggregate, state_exprs, format_output
    )


def base_sessions(
    spark: SparkSession,
    source: str,
    folder: str,
    files_per_batch: int | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize pickups by dispatch base.

    A session ends after more than ``gap`` without a pickup. Sessions are merged within each
    partition before the shuffle to reduce skew from high-volume bases.
    """

    def prepare(pickups: DataFrame) -> DataFrame:
        return drop_null_rows(
            pickups.select(normalize_dispatch_base().alias("base"), "event_time"),
            "base",
        )

    def aggregate(events: DataFrame) -> DataFrame:
        session = session_window("event_time", f"{gap.total_seconds()} seconds")
        return events.groupBy("base", session).agg(count("*").alias("pickups"))

    def format_output(df: DataFrame) -> DataFrame:
        return df.select(
            "base",
            to_utc_ntz("session_window.start").alias("session_start"),
            (to_utc_ntz("session_window.end") - lit(gap)).alias("session_end"),
            "pickups",
        )

    state_exprs = ("value.base", "value.session_window", "value.count AS pickups")
    stream = FileStream(spark, source, folder, [FHV], files_per_batch, in_order=True)
    return _run_windowed_aggregation(
        stream, prepare, aggregate, state_exprs, format_output
    )


def _run_windowed_aggregation(
    stream: FileStream,
    prepare: Transform,
    aggregate: Transform,
    state_exprs: Sequence[str],
    format_output: Transform,
) -> DataFrame:
    """Run a windowed aggregation over the pickup stream and return finalized and open windows.

    Each batch is transformed by ``prepare`` and written to the ``events`` folder, where the
    stateful query reads it as one micro-batch. Windows that the watermark has passed are appended
    to the ``final`` table. The rest may still change, so after each run they are copied from the
    state store to the ``open`` table, using ``state_exprs`` to select the aggregation's columns.
    """
    spark, folder, (service,) = stream.spark, stream.folder, stream.services

    def extract_events(batch: Batch) -> DataFrame:
        # Watermarks require a timezone-aware timestamp, so interpret the local time as UTC.
        on_time_df = batch.rows(service).filter(is_on_time(service))
        return prepare(
            on_time_df.withColumn("event_time", from_utc_ntz(service.pickup))
        )

    events = spark.readStream.schema(extract_events(Batch(spark)).schema).parquet(
        f"{folder}/events/*"
    )
    output_df = format_output(
        aggregate(events.withWatermark("event_time", _WATERMARK_DELAY))
    )

    def process_batch(batch: Batch) -> None:
        path = f"{folder}/events/{batch.number}"
        if not files.exists(spark, f"{path}/_SUCCESS"):
            extract_events(batch).write.parquet(path, mode="overwrite")
        writer = output_df.writeStream.format("parquet").option(
            "path", f"{folder}/final"
        )
        with session_settings(
            spark, {_MERGE_EARLY: "true", _FLUSH: str(batch.ends_run)}
        ):
            run_to_completion(writer, f"{folder}/state")

    stream.consume(process_batch)
    checkpoint = f"{folder}/state/checkpoint"
    if files.glob(spark, f"{checkpoint}/commits/[0-9]*"):
        open_windows = format_output(
            spark.read.load(checkpoint, format="statestore").selectExpr(*state_exprs)
        )
    else:
        open_windows = empty_dataframe(spark, output_df.schema)
    open_windows.write.parquet(f"{folder}/open", mode="overwrite")
    table_paths = files.glob(spark, f"{folder}/{{final,open}}")
    return union_all(
        spark.read.schema(output_df.schema).parquet(path) for path in table_paths
    )
