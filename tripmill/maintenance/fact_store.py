"""Incrementally maintained fact and revenue tables that match the result of a full rebuild."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tripmill.functions import money
from tripmill.functions.clock import day_of
from tripmill.maintenance.delivery_log import SERVICE_MONTH, Delivery, DeliveryLog
from tripmill.operators.changes import apply_changes, find_changes
from tripmill.operators.joins import join_null_safe
from tripmill.operators.rows import project, union_all
from tripmill.operators.sizing import broadcast_if_small
from tripmill.plans.facts import FACT_COLUMNS, FACT_KEY, fact_trips
from tripmill.plans.revenue import REVENUE_KEY, monthly_zone_revenue
from tripmill.plans.staging import STAGED_COLUMNS, TRIP_KEY, deduplicate_trips
from tripmill.session import run_concurrently
from tripmill.sinks.layout import sized_shuffle_partitions
from tripmill.sinks.partitioned import Partition, PartitionedTable, collect_partitions
from tripmill.sinks.scratch import Materializer, materialize, scratch_tables


@dataclass(frozen=True)
class Correction:
    """Changes from corrected files: fact ``trips`` with their action, and restated ``revenue``."""

    trips: DataFrame
    revenue: DataFrame


class FactStore:
    """The ``fact`` and ``revenue`` tables under ``root``, partitioned by service and pickup month.

    Both are derived solely from the delivery log, so an interrupted job can safely be rerun. Apart
    from a delivery's own months, only partitions with changed trips are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, zones: DataFrame) -> None:
        self._zones = zones
        self._log = DeliveryLog(spark, f"{root}/deliveries")
        fact = self._fact_of(self._log.no_records)
        revenue = revenue_by_service_month(fact)
        self.fact = PartitionedTable(spark, f"{root}/fact", fact.schema, SERVICE_MONTH)
        self.revenue = PartitionedTable(
            spark, f"{root}/revenue", revenue.schema, SERVICE_MONTH
        )

    def merge_delivery(self, records: DataFrame) -> None:
        """Merge the meter records of complete monthly files, identified by ``source_month``.

        New trips are inserted. A late-arriving duplicate that ranks higher in the staging
        deduplication order replaces the stored trip, or deletes it if the duplicate has an unknown
        zone. Files without an ``issue_no`` are original versions and never supersede a correction.
        """
        delivery = self._log.add(_with_issue_no(records, default=None))
        # The files' own months are mostly new; other stored months only get a few late trips.
        patch_months = self.fact.existing(delivery.months) - delivery.files
        rebuild_months = delivery.months - patch_months
        steps = [
            partial(self._rebuild, rebuild_months),
            partial(self._patch, delivery, patch_months),
        ]
        run_concurrently(records.sparkSession, operator.call, steps)
        self.revenue.replace(
            delivery.months, revenue_by_service_month(self.fact.read(delivery.months))
        )

    def apply_reissues(self, reissued: DataFrame) -> Correction:
        """Apply corrected files, superseding earlier versions for the same service and month.

        A missing ``issue_no`` defaults to 1.
        """
        delivery = self._log.add(_with_issue_no(reissued, default=1))
        # Nearly all keys fall in the files' own months. Processing the many other months separately
        # leaves few enough keys to broadcast, which avoids shuffling their stored trips.
        month_groups = [
            delivery.months & delivery.files,
            delivery.months - delivery.files,
        ]
        with scratch_tables(reissued.sparkSession) as materializer:

            def compute_changes(months: set[Partition]) -> DataFrame:
                return materialize(self._changes(delivery, months, materializer))

            changes = run_concurrently(
                reissued.sparkSession, compute_changes, month_groups
            )
            self._apply(*changes)
            revenue = materializer(
                revenue_by_service_month(self.fact.read(delivery.months))
            )
            revenue_diff = materialize(
                diff_revenue(self.revenue.read(delivery.months), revenue)
            )
            self.revenue.replace(delivery.months, revenue)
        trips = (
            union_all(changes)
            .filter("action != 'touch'")
            .select(*FACT_COLUMNS, "action")
        )
        return Correction(trips, revenue_diff)

    def _rebuild(self, months: set[Partition]) -> None:
        """Rebuild the given month partitions from the log.

        The log has no hot keys left, so a single range repartition by time colocates both the
        duplicates of a trip and the trips of a month, in evenly sized tasks.
        """
        records = self._log.read(months).repartitionByRange(
            "service_type", "pickup_datetime"
        )
        with sized_shuffle_partitions(records):
            self.fact.replace(months, self._fact_of(records), clustered=True)

    def _patch(self, delivery: Delivery, months: set[Partition]) -> None:
        """Update the trips affected by a delivery in the given existing partitions."""
        if months:
            with scratch_tables(self.fact.spark) as materializer:
                self._apply(materializer(self._changes(delivery, months, materializer)))

    def _changes(
        self, delivery: Delivery, months: set[Partition], materializer: Materializer
    ) -> DataFrame:
        """Diff the stored trips affected by a delivery against the current state of the log."""
        keys = broadcast_if_small(materializer(self._log.trips_of(delivery, months)))
        before = join_null_safe(self.fact.read(months), keys, TRIP_KEY, "left_semi")
        after = self._fact_of(
            join_null_safe(self._log.read(months), keys, TRIP_KEY, "left_semi")
        )
        return find_changes(before, after, FACT_KEY, ["first_source_month"])

    def _apply(self, *change_sets: DataFrame) -> None:
        """Apply change sets in a single write. They must cover disjoint months.

        Unchanged trips are already partitioned by month, so they are copied without a shuffle.
        """
        affected_months, updated_facts = set(), []
        for changes in change_sets:
            if months := collect_partitions(changes, SERVICE_MONTH):
                affected_months |= months
                updated_facts.append(
                    apply_changes(self.fact.read(months), changes, FACT_KEY)
                )
        if affected_months:
            self.fact.replace(affected_months, union_all(updated_facts), clustered=True)

    def _fact_of(self, records: DataFrame) -> DataFrame:
        """Build fact rows from logged ``records``, each with its trip's earliest source month."""
        first_source_month = F.min("source_month").over(Window.partitionBy(*TRIP_KEY))
        trips = deduplicate_trips(
            records.withColumn("first_source_month", first_source_month)
        )
        extra_columns = ("first_source_month", "pickup_month")
        staged = project(trips, STAGED_COLUMNS, "service_type", *extra_columns)
        return fact_trips(staged, self._zones, *extra_columns)


def _with_issue_no(records: DataFrame, default: int | None) -> DataFrame:
    issue_no = col("issue_no") if "issue_no" in records.columns else lit(None)
    return records.withColumn("issue_no", coalesce(issue_no, lit(default)).cast("int"))


def revenue_by_service_month(fact: DataFrame) -> DataFrame:
    """Aggregate monthly zone revenue and add the ``pickup_month`` partition column."""
    return monthly_zone_revenue(fact).withColumn(
        "pickup_month", day_of("revenue_month")
    )


def diff_revenue(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the groups whose trip count or billed total differs between two revenue tables."""

    def select_metrics(revenue: DataFrame, prefix: str) -> DataFrame:
        trips = col("total_monthly_trips").alias(f"{prefix}_trips")
        total = col("revenue_monthly_total_amount").alias(f"{prefix}_total")
        return revenue.select(*REVENUE_KEY, trips, total)

    total_change = money.subtract(
        money.or_zero("new_total"), money.or_zero("old_total")
    )
    return (
        join_null_safe(
            select_metrics(old, "old"), select_metrics(new, "new"), REVENUE_KEY, "full"
        )
        .fillna(0, ["old_trips", "new_trips"])
        .filter("old_trips != new_trips OR old_total IS DISTINCT FROM new_total")
        .select(*REVENUE_KEY, "old_trips", "new_trips", "old_total", "new_total")
        .withColumn("total_change", total_change)
    )
