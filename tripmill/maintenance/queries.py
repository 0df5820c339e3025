"""Maintenance jobs. Each job runs against a dataset using its own scratch tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tripmill.maintenance import reissues
from tripmill.maintenance.fact_store import Correction, FactStore
from tripmill.maintenance.zone_editions import count_trips_by_zone, upsert_zone_lookup
from tripmill.operators.rows import conform_to_schema, union_all
from tripmill.plans import models
from tripmill.plans.facts import ROUTE_KEY
from tripmill.plans.staging import meter_records, read_meter_records, read_staged
from tripmill.plans.zones import DIM_ZONES
from tripmill.quality.suite import check_staging
from tripmill.schemas import GREEN, TAXI_SERVICES, YELLOW, Service
from tripmill.session import run_concurrently
from tripmill.sinks.lake import Lake
from tripmill.sinks.partitioned import collect_partitions
from tripmill.sinks.scratch import materialize, new_scratch_path, scratch_tables
from tripmill.sources import dataset

# The schema column missing from each service's reissued files, which must be excluded from diffs.
_COLUMN_MISSING_FROM_REISSUES = {YELLOW: "airport_fee", GREEN: "congestion_surcharge"}


def merge_monthly_fact(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Merge the monthly files into the fact table in sequential batches and return the table."""
    store = _create_empty_store(spark, data_dir)
    records = read_meter_records(spark, data_dir)
    months = sorted(month for (month,) in collect_partitions(records, ["source_month"]))
    batch_size = max(math.ceil(len(months) / num_batches), 1)
    for start in range(0, len(months), batch_size):
        in_batch = col("source_month").isin(months[start : start + batch_size])
        store.merge_delivery(records.filter(in_batch))
    return store.fact.read().drop("pickup_month")


def upsert_reissued_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reissued files and return the fact table's inserts, updates and deletes."""
    return _load_and_apply_reissues(spark, data_dir).trips


def restate_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reissued files and return the changes to the published revenue table."""
    return _load_and_apply_reissues(spark, data_dir).revenue


def reland_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the reissued months in the lake and summarize the stored file versions."""
    lake = Lake.scratch(spark)

    def load_and_overwrite(service: Service) -> DataFrame:
        original_trips = conform_to_schema(
            dataset.read_trips(spark, data_dir, service), service.issue_schema
        )
        lake.land_rows(original_trips, service)
        reissues.overwrite_reissued_months(
            lake, service, dataset.read_reissues(spark, data_dir, service)
        )
        return reissues.summarize_file_versions(lake, service)

    return union_all(run_concurrently(spark, load_and_overwrite, TAXI_SERVICES))


def diff_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each reissued file keeps, removes and adds relative to its previous version."""

    def diff_service_files(service: Service) -> DataFrame:
        columns = [
            name
            for name in service.schema.names
            if name != _COLUMN_MISSING_FROM_REISSUES[service]
        ]
        counts = reissues.diff_file_versions(
            dataset.read_all_file_versions(spark, data_dir, service), columns
        )
        return counts.select(lit(service.name).alias("service"), "*")

    return union_all(run_concurrently(spark, diff_service_files, TAXI_SERVICES))


def merge_zone_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloaded zone file into the zone lookup and count the trips for each zone."""
    merged = upsert_zone_lookup(
        dataset.open_dataset(spark, data_dir), _read_zone_lines(spark, data_dir)
    )
    return count_trips_by_zone(merged, read_staged(spark, data_dir, *ROUTE_KEY))


def refresh_selected_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models before and after rebuilding ``dim_zones`` and its dependants from a new zone file."""
    warehouse = dataset.open_dataset(spark, data_dir, *TAXI_SERVICES)
    with scratch_tables(spark) as store:
        read = models.make_cached_staging_reader(warehouse, store)
        models.raise_first_error(models.build_models(warehouse, read=read))
        totals_before = models.control_totals(read, models.MODEL_INPUTS)
        totals_before = materialize(
            totals_before.drop("total_amount").toDF("model", "old_rows")
        )

    upsert_zone_lookup(warehouse, _read_zone_lines(spark, data_dir))
    with scratch_tables(spark) as store:
        read = models.make_cached_staging_reader(warehouse, store)
        build_results = models.build_models(warehouse, [DIM_ZONES], read=read)
        models.raise_first_error(build_results)
        totals_after = models.control_totals(read, build_results)
        totals_after = materialize(totals_after.toDF("model", "new_rows", "new_total"))
        report = check_staging(warehouse, staged=read)
    rebuilt_models = [
        model
        for model, result in build_results.items()
        if result.status == models.REPLACED
    ]
    action = when(col("model").isin(rebuilt_models), "rebuilt").otherwise("kept")
    failure_counts = report.groupBy("model").agg(expr("sum(failures) check_failures"))
    return (
        totals_before.select("model", action.alias("action"), "old_rows")
        .join(totals_after, "model")
        .join(failure_counts, "model", "left")
    )


def _read_zone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = dataset.read_table(spark, data_dir, dataset.ZONE_CSV)
    return lines.withColumnRenamed("line_no", "position")


def _create_empty_store(spark: SparkSession, data_dir: str) -> FactStore:
    return FactStore(
        spark, new_scratch_path(spark, "facts"), dataset.read_zones(spark, data_dir)
    )


def _load_and_apply_reissues(spark: SparkSession, data_dir: str) -> Correction:
    """Load the original files, then apply the latest reissue of each month."""

    def read_reissued_records(service: Service) -> DataFrame:
        reissued_trips = dataset.read_reissues(spark, data_dir, service)
        return meter_records(reissued_trips, service, "source_month", "issue_no")

    store = _create_empty_store(spark, data_dir)
    store.merge_delivery(read_meter_records(spark, data_dir))
    return store.apply_reissues(union_all(map(read_reissued_records, TAXI_SERVICES)))
