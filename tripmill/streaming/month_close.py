"""Close each month once the next month's file arrives, and record late trips as adjustments."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tripmill.functions import money
from tripmill.functions.clock import month_index, month_of
from tripmill.functions.columns import matches_any_combination
from tripmill.operators.rows import drop_null_rows
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.schemas import Service
from tripmill.sinks.partitioned import BatchLedger, PartitionedTable, collect_partitions
from tripmill.sources.monthly import get_complete_months
from tripmill.streaming.arrivals import FileStream, Batch


def close_months(
    spark: SparkSession,
    source: str,
    folder: str,
    service: Service,
    files_per_batch: int | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Close each pickup month and report its booked and late row counts and totals.

    A row with a non-null vendor is booked if it arrives no later than the file for the month after
    its pickup. Once that file is complete, or a later one arrives, the month's booked totals are
    written to the ``closed`` table and become immutable. All other rows for that month go to the
    ``adjustments`` table, including rows from out-of-order files.
    """
    tables = _MonthCloseTables(
        spark, folder, service, period, get_complete_months(spark, source, service)
    )
    FileStream(spark, source, folder, [service], files_per_batch).consume(tables.enter)
    tables.close()
    return tables.report()


class _MonthCloseTables:
    """Manage the tables of late rows, per-batch aggregates and closed-month totals."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        service: Service,
        period: Period,
        complete_months: Collection[date],
    ) -> None:
        self._service = service
        self._period = period
        self._complete_files = complete_months
        empty_df = self._sorted_out(Batch(spark), closed=())
        self.adjustments = BatchLedger(
            spark, f"{folder}/adjustments", empty_df.drop("is_late").schema
        )
        self.tallies = BatchLedger(
            spark, f"{folder}/tallies", _aggregate_batch(empty_df).schema
        )
        schema = _compute_monthly_totals(self.tallies.read(), "booked").schema.add(
            "closed_by", "long"
        )
        self.closed = PartitionedTable(
            spark, f"{folder}/closed", schema, ["pickup_month"]
        )

    def enter(self, batch: Batch) -> None:
        """Process a batch. On a retry, months closed by this same batch are treated as open."""
        closed_df = self.closed.read().filter(col("closed_by") < batch.number)
        batch_df = self._sorted_out(
            batch, collect_partitions(closed_df, ["pickup_month"])
        )
        self.adjustments.record(batch_df.filter("is_late"), batch.number)
        self.tallies.record(_aggregate_batch(batch_df), batch.number)
        self.close()

    def close(self) -> None:
        """Close the open months that precede the latest file's month.

        If more parts of that file may still arrive, the month just before it stays open.
        """
        latest_month, batch_id = (
            self.tallies.read().agg(F.max("latest_file"), F.max("batch_id")).first()
        )
        if latest_month:
            lag = 1 if latest_month.replace(day=1) in self._complete_files else 2
            is_due = month_index("pickup_month") + lag <= month_index(lit(latest_month))
            due_df = self._open_months().filter(is_due)
            self.closed.write(due_df.withColumn("closed_by", lit(batch_id)))

    def report(self) -> DataFrame:
        """Return the booked and late row counts and totals for every month."""
        booked_df = (
            self.closed.read().drop("closed_by").withColumn("is_closed", lit(True))
        )
        booked_df = booked_df.unionByName(
            self._open_months().withColumn("is_closed", lit(False))
        )
        return booked_df.join(
            _compute_monthly_totals(self.tallies.read(), "late"), "pickup_month"
        ).select(
            "pickup_month",
            "booked_rows",
            "booked_total",
            "late_rows",
            "late_total",
            "is_closed",
        )

    def _sorted_out(self, batch: Batch, closed: Collection[tuple[date]]) -> DataFrame:
        """Add ``pickup_month`` (null for ineligible rows) and ``is_late`` to a batch's rows."""
        pickup_col = self._service.pickup
        is_eligible = isnotnull("vendorid") & self._period.contains(pickup_col)
        is_overdue = month_index("source_month") > month_index(pickup_col) + 1
        month = when(is_eligible, month_of(pickup_col))
        df = batch.rows(self._service).withColumn("pickup_month", month)
        return df.withColumn(
            "is_late",
            is_eligible
            & (is_overdue | matches_any_combination(["pickup_month"], closed)),
        )

    def _open_months(self) -> DataFrame:
        booked_df = _compute_monthly_totals(self.tallies.read(), "booked")
        return booked_df.join(self.closed.read(), "pickup_month", "left_anti")


def _aggregate_batch(batch_df: DataFrame) -> DataFrame:
    """Aggregate a batch by ``pickup_month`` and ``is_late``.

    Ineligible rows have a null month, but are retained to record that their file has arrived.
    """
    return batch_df.groupBy("pickup_month", "is_late").agg(
        count("*").alias("rows"),
        F.sum(money.to_numeric("total_amount")).alias("total"),
        F.max("source_month").alias("latest_file"),
    )


def _compute_monthly_totals(
    batch_totals: DataFrame, kind: Literal["booked", "late"]
) -> DataFrame:
    """Return each month's row count and total for ``kind``, or 0 if it only has the other kind."""
    matches_kind = col("is_late") == (kind == "late")
    return (
        drop_null_rows(batch_totals, "pickup_month")
        .groupBy("pickup_month")
        .agg(
            F.sum(when(matches_kind, col("rows")).otherwise(0)).alias(f"{kind}_rows"),
            money.total(when(matches_kind, col("total"))).alias(f"{kind}_total"),
        )
    )
