"""Incrementally update the revenue table as trip files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tripmill.functions.clock import day_of
from tripmill.functions.columns import matches_any_combination
from tripmill.maintenance.delivery_log import SERVICE_MONTH, select_candidate_records
from tripmill.operators.joins import join_null_safe
from tripmill.operators.sizing import broadcast_if_small
from tripmill.plans.facts import fact_trips
from tripmill.plans.revenue import merge_revenue_deltas, compute_revenue_deltas
from tripmill.plans.staging import TRIP_KEY, stage_records
from tripmill.schemas import TAXI_SERVICES
from tripmill.sinks.layout import short_scans
from tripmill.sinks.partitioned import BatchLedger, Partition, PartitionedTable
from tripmill.sources.monthly import PublishedFile
from tripmill.streaming.arrivals import FileStream, Batch


def maintain_revenue(
    spark: SparkSession,
    source: str,
    folder: str,
    zones: DataFrame,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the revenue table after each batch to match a full rebuild over all files so far.

    A late duplicate can supersede a trip that was already counted, so records are retained,
    partitioned by service and pickup month. Each batch writes deltas that retract its trips'
    previous contributions and add their current ones. Revenue for the affected months is then
    recomputed from the deltas.
    """

    def build_deltas(changelog_df: DataFrame) -> DataFrame:
        staged_df = stage_records(changelog_df, apart=["withdrawn"])
        return _with_pickup_month(
            compute_revenue_deltas(fact_trips(staged_df, zones, "withdrawn"))
        )

    empty_df = _get_candidate_records(Batch(spark))
    empty_deltas = build_deltas(empty_df.withColumn("withdrawn", lit(False)))
    records = BatchLedger(spark, f"{folder}/records", empty_df.schema, SERVICE_MONTH)
    deltas = BatchLedger(spark, f"{folder}/bookings", empty_deltas.schema)
    schema = _with_pickup_month(merge_revenue_deltas(empty_deltas)).schema
    revenue = PartitionedTable(spark, f"{folder}/revenue", schema, SERVICE_MONTH)

    def process_batch(batch: Batch) -> None:
        records.record(_get_candidate_records(batch), batch.number, clustered=True)
        last_batch_id = max(
            (n for n in deltas.batches() if n < batch.number), default=-1
        )
        pending = {
            (*p, n)
            for n, partitions in records.batches().items()
            if n > last_batch_id
            for p in partitions
        }
        deltas_df = build_deltas(
            _build_changelog(
                records, pending, last_batch_id, _get_source_partitions(batch)
            )
        )
        with short_scans(spark):
            deltas.record(deltas_df, batch.number)
        months = {partition[:-1] for partition in pending}
        affected_df = deltas.read().filter(
            matches_any_combination(SERVICE_MONTH, months)
        )
        revenue.replace(months, _with_pickup_month(merge_revenue_deltas(affected_df)))

    FileStream(spark, source, folder, TAXI_SERVICES, files_per_batch).consume(
        process_batch
    )
    return revenue.read().drop("pickup_month")


def _get_candidate_records(batch: Batch) -> DataFrame:
    return select_candidate_records(batch.records()).drop("source_month")


def _with_pickup_month(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_month", day_of("revenue_month"))


def _get_source_partitions(batch: Batch) -> set[Partition]:
    labels = {service.table: service.label for service in TAXI_SERVICES}
    return {
        (labels[file.table], str(file.month))
        for file in map(PublishedFile.at, batch.paths)
    }


def _build_changelog(
    records: BatchLedger,
    pending: set[Partition],
    last_batch_id: int,
    source_months: set[Partition],
) -> DataFrame:
    """Return the records in ``pending`` partitions and the previous records they may supersede.

    Each previous record is emitted twice: once alongside the new records and once as a retraction
    (``withdrawn``). The two cancel out for a trip with no new record, so all previous records can
    be included for ``source_months``, where most records are new. Only the few late-arriving keys
    need a lookup.
    """

    def read_previous(partitions: set[Partition]) -> DataFrame:
        months = {partition[:-1] for partition in partitions}
        return records.read(months).filter(col("batch_id") <= last_batch_id)

    source_partitions = {
        partition for partition in pending if partition[:-1] in source_months
    }
    late_df = records.read(pending - source_partitions)
    late_keys = broadcast_if_small(late_df.select(*TRIP_KEY).distinct())
    matched_df = join_null_safe(
        read_previous(pending - source_partitions), late_keys, TRIP_KEY, "semi"
    )
    new_df = (
        records.read(source_partitions)
        .unionByName(late_df)
        .withColumn("withdrawn", lit(False))
    )
    previous_df = read_previous(source_partitions).unionByName(matched_df)
    return new_df.unionByName(
        previous_df.withColumn("withdrawn", explode(lit([False, True])))
    )
