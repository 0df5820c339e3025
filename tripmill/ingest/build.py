"""End-to-end warehouse build, from monthly files to stored models and the data quality report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tripmill.ingest.landing import land_months
from tripmill.ingest.loading import write_by_pickup_date
from tripmill.ingest.lookups import read_zone_lookup
from tripmill.period import Period
from tripmill.plans.models import (
    MODEL_INPUTS,
    Outcome,
    build_models,
    control_totals,
    make_cached_staging_reader,
)
from tripmill.plans.zones import require_unique_ids
from tripmill.quality.suite import (
    CHECK_REPORT,
    has_errors,
    run_checks,
    worst_status_by_model,
)
from tripmill.schemas import SERVICES, Service
from tripmill.session import run_concurrently
from tripmill.sinks.lake import Lake
from tripmill.sinks.scratch import scratch_tables
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.dataset import ZONE_LOOKUP

# Table that records each built relation's row count, billed total and worst check status.
BUILD_REPORT = "build_report"


@dataclass(frozen=True)
class BuildOutcome:
    """Per-relation build outcomes, missing months, and whether any check reported an error."""

    relations: dict[str, Outcome]
    missing_months: dict[str, list[date]]
    checks_failed: bool = False

    @property
    def failed(self) -> list[str]:
        """Names of the tables and models whose rebuild raised an error."""
        return [name for name, outcome in self.relations.items() if outcome.error]


def build_warehouse(
    source_dir: str,
    zones_path: str,
    lake: Lake,
    warehouse: Warehouse,
    period: Period,
    test_run: bool = False,
) -> BuildOutcome:
    """Land and load the files for ``period``, build all models, then run the data quality checks.

    Months and trip tables with unchanged files are skipped. A failed table retains its last good
    data and blocks only downstream models and the checks, so a failed or interrupted build is safe
    to rerun. Failed checks don't trigger a rollback. ``test_run`` caps rows in both staging views.
    """
    spark, missing_months = warehouse.spark, {}

    def ingest(service: Service) -> DataFrame | None:
        missing_months[service.name] = land_months(source_dir, lake, service, period)
        inputs = {
            "landings": lake.landings(service),
            "period": f"{period.start}/{period.end}",
        }
        if warehouse.inputs_of(service.table) == inputs:
            return None
        return write_by_pickup_date(warehouse, lake.read(service), service, inputs)

    def try_ingest(service: Service) -> tuple[str, Outcome]:
        return service.table, Outcome.of(service.table, partial(ingest, service))

    warehouse.store(
        require_unique_ids(read_zone_lookup(warehouse, zones_path)), ZONE_LOOKUP
    )
    load_result = BuildOutcome(
        dict(run_concurrently(spark, try_ingest, SERVICES)), missing_months
    )
    with scratch_tables(spark) as store:
        reader = make_cached_staging_reader(warehouse, store)
        models = build_models(
            warehouse, test_run=test_run, failed=load_result.failed, read=reader
        )
        build_result = BuildOutcome(load_result.relations | models, missing_months)
        if build_result.failed:
            return build_result
        check_report = warehouse.store(run_checks(reader), CHECK_REPORT)
        statuses = worst_status_by_model(check_report).toDF(
            "relation_name", "check_status"
        )
        totals = control_totals(reader, [*load_result.relations, *MODEL_INPUTS])
        warehouse.store(totals.join(statuses, "relation_name", "left"), BUILD_REPORT)
    return BuildOutcome(
        build_result.relations, missing_months, has_errors(check_report)
    )
