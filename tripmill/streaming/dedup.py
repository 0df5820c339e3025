"""Deduplicate trips across batches, regardless of how late duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmill.maintenance.delivery_log import select_candidate_records
from tripmill.operators.dedup import deduplicate_by_order
from tripmill.operators.joins import join_null_safe
from tripmill.plans.staging import TRIP_KEY, meter_records
from tripmill.schemas import Service
from tripmill.sinks.partitioned import BatchLedger, collect_partitions
from tripmill.streaming.arrivals import FileStream, Batch


def deduplicate_arrivals(
    spark: SparkSession,
    source: str,
    folder: str,
    service: Service,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one meter record for each trip key not seen in an earlier batch.

    Duplicates can arrive at any time, so keys can never expire. To avoid an unbounded state store,
    existing keys are looked up in the output table. Each batch reads only the key columns, and only
    the partitions for its own pickup months.
    """

    def extract_records(batch: Batch) -> DataFrame:
        return select_candidate_records(
            meter_records(batch.rows(service), service, "source_month")
        )

    trips = BatchLedger(
        spark, f"{folder}/trips", extract_records(Batch(spark)).schema, ["pickup_month"]
    )

    def process_batch(batch: Batch) -> None:
        records = extract_records(batch)
        months = collect_partitions(records, ["pickup_month"])
        seen_keys = (
            trips.read(months).filter(col("batch_id") < batch.number).select(*TRIP_KEY)
        )
        new_df = join_null_safe(
            deduplicate_by_order(records, TRIP_KEY), seen_keys, TRIP_KEY, "left_anti"
        )
        trips.record(new_df, batch.number)

    FileStream(spark, source, folder, [service], files_per_batch).consume(process_batch)
    return trips.read().drop("pickup_month", "batch_id")
