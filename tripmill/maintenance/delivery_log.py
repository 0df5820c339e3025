"""A log of the meter records in every delivered file, partitioned by service and pickup month.

The trip key includes the pickup time, so all duplicates of a trip fall in the same pickup month
regardless of source file. A service's pickup month is therefore the unit of incremental processing:
it can be updated from its own records without reading or writing any other month.
"""

from __future__ import annotations

import time
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tripmill.functions.clock import HOUR, time_bucket
from tripmill.functions.columns import matches_any_combination
from tripmill.functions.trips import pickup_month
from tripmill.operators.dedup import deduplicate_by_order
from tripmill.operators.joins import CROWDED_ROWS, join_null_safe
from tripmill.operators.rows import empty_dataframe, drop_null_rows
from tripmill.operators.sizing import broadcast_if_small
from tripmill.plans.staging import DEDUP_ORDER, TRIP_KEY, meter_records
from tripmill.schemas import GREEN
from tripmill.sinks.partitioned import BatchLedger, Partition, collect_partitions
from tripmill.sinks.scratch import Materializer, scratch_tables
from tripmill.sources.monthly import issue_rank

SERVICE_MONTH = ("service_type", "pickup_month")
_FILE_KEY = ("service_type", "source_month")
_FILE_VERSION_KEY = (*_FILE_KEY, "issue_no")


class Delivery(NamedTuple):
    """The logged ``files`` and the pickup ``months`` affected by any version of those files.

    Both are sets of (service, month) pairs.
    """

    files: set[Partition]
    months: set[Partition]


def select_candidate_records(records: DataFrame) -> DataFrame:
    """Drop records with a null ``vendorid`` and add the ``pickup_month`` partition column."""
    return drop_null_rows(records, "vendorid").select("*", pickup_month())


class DeliveryLog:
    """An append-only log of deliveries.

    A file's current version is the one with the highest ``issue_no``, with ties going to the latest
    delivery. The log retains each file's top-ranked record for a trip even if another file's record
    outranks it, because a correction may later remove that record. The file's other duplicates may
    be retained too, except for hot keys. A delivery is committed when it is written to the log's
    index, which has one row per file and pickup month.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        empty_file = empty_dataframe(spark, GREEN.issue_schema)
        empty_records = meter_records(empty_file, GREEN, "source_month", "issue_no")
        self.no_records = select_candidate_records(empty_records.drop("issue_no"))
        self._records = BatchLedger(
            spark, f"{root}/records", self.no_records.schema, SERVICE_MONTH
        )
        self._index = BatchLedger(
            spark, f"{root}/index", _build_delivery_index(empty_records).schema
        )

    def add(self, delivery: DataFrame) -> Delivery:
        """Append the meter records of complete files, with ``source_month`` and ``issue_no``."""
        last_batch_id = self._index.read().agg(F.max("batch_id")).first()[0] or 0
        # Use a timestamp to avoid reusing the batch id of an interrupted delivery.
        batch_id = max(time.time_ns(), last_batch_id + 1)
        versions = sorted(
            collect_partitions(delivery, _FILE_VERSION_KEY),
            key=lambda version: issue_rank(version[-1]),
        )
        latest = {version[:-1]: version for version in versions}
        if len(latest) < len(versions):
            delivery = delivery.filter(
                matches_any_combination(_FILE_VERSION_KEY, latest.values())
            )
        with scratch_tables(delivery.sparkSession) as materializer:
            records = _deduplicate_hot_keys(
                select_candidate_records(delivery), materializer
            )
            self._records.record(records, batch_id, clustered=True)
        self._index.record(_build_delivery_index(delivery), batch_id)
        entries = self._index.read().filter(matches_any_combination(_FILE_KEY, latest))
        return Delivery(set(latest), collect_partitions(entries, SERVICE_MONTH))

    def read(self, months: Collection[Partition]) -> DataFrame:
        """Read the records of current file versions in the given (service, month) partitions."""
        latest_batch_id = F.max(struct("issue_no", "batch_id"))["batch_id"].alias(
            "batch_id"
        )
        current = self._index.read().groupBy(*_FILE_KEY).agg(latest_batch_id)
        return self._records.read(months).join(
            broadcast_if_small(current), current.columns, "semi"
        )

    def trips_of(self, delivery: Delivery, months: Collection[Partition]) -> DataFrame:
        """Return the trip keys in ``months`` that appear in any version of the delivered files."""
        return (
            self._records.read(months)
            .filter(matches_any_combination(_FILE_KEY, delivery.files))
            .select(*TRIP_KEY)
        )


def _deduplicate_hot_keys(records: DataFrame, materializer: Materializer) -> DataFrame:
    """Keep the top-ranked record per trip and file in hours with over ``CROWDED_ROWS`` records.

    Readers must deduplicate across files anyway, so the other hours skip the shuffle here.
    """
    bucket_key = ["service_type", "_slot"]
    bucketed = records.withColumn("_slot", time_bucket("pickup_datetime", HOUR))
    hot_buckets = (
        bucketed.groupBy(*bucket_key).count().filter(col("count") > CROWDED_ROWS)
    )
    hot_buckets = broadcast_if_small(materializer(hot_buckets))
    non_skewed, skewed = (
        join_null_safe(bucketed, hot_buckets, bucket_key, how)
        for how in ("anti", "semi")
    )
    deduplicated = deduplicate_by_order(
        skewed, (*TRIP_KEY, "source_month"), DEDUP_ORDER
    )
    return non_skewed.unionByName(deduplicated).drop("_slot")


def _build_delivery_index(delivery: DataFrame) -> DataFrame:
    return delivery.select(*_FILE_VERSION_KEY, pickup_month()).distinct()
