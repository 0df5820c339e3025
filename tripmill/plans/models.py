"""Build all or selected models from existing warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tripmill.functions.money import to_numeric
from tripmill.operators.rows import union_all
from tripmill.plans.facts import FACT_TRIPS, build_fact_trips
from tripmill.plans.revenue import MONTHLY_ZONE_REVENUE, build_monthly_zone_revenue
from tripmill.plans.staging import (
    STAGED_COLUMNS,
    publish_staging_view,
    staging_view_name,
)
from tripmill.plans.zones import DIM_ZONES, build_dim_zones
from tripmill.schemas import TAXI_SERVICES
from tripmill.session import run_concurrently
from tripmill.sinks.layout import short_scans
from tripmill.sinks.scratch import Materializer
from tripmill.sinks.warehouse import ReadTable, Warehouse
from tripmill.sources.dataset import ZONE_LOOKUP

log = logging.getLogger(__name__)

REPLACED = "replaced"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"

STAGING_VIEWS = {staging_view_name(service): service for service in TAXI_SERVICES}

# Each model's direct dependencies. Models are listed in build order.
MODEL_INPUTS = {
    **{view: {service.table} for view, service in STAGING_VIEWS.items()},
    DIM_ZONES: {ZONE_LOOKUP},
    FACT_TRIPS: {*STAGING_VIEWS, DIM_ZONES},
    MONTHLY_ZONE_REVENUE: {FACT_TRIPS},
}

_TOTAL_AMOUNT_COLUMNS = {
    **dict.fromkeys([*STAGING_VIEWS, FACT_TRIPS], "total_amount"),
    MONTHLY_ZONE_REVENUE: "revenue_monthly_total_amount",
}


@dataclass(frozen=True)
class Outcome:
    """The build result for a table or view, which is unchanged unless its status is ``replaced``."""

    status: str
    error: Exception | None = None

    @classmethod
    def of(cls, name: str, rebuild: Callable[[], DataFrame | None]) -> Outcome:
        """Capture the outcome of ``rebuild``, which returns the new rows or ``None`` for a no-op."""
        try:
            return cls(KEPT if rebuild() is None else REPLACED)
        except Exception as error:
            log.error("%s failed and keeps its earlier contents: %s", name, error)
            return cls(FAILED, error)


def raise_first_error(outcomes: dict[str, Outcome]) -> None:
    """Raise the first error in ``outcomes``, if any."""
    for outcome in outcomes.values():
        if outcome.error:
            raise outcome.error


def with_dependants(names: Iterable[str]) -> set[str]:
    """Return the given tables or models plus all direct and transitive downstream models."""
    affected = set(names)
    for model, inputs in MODEL_INPUTS.items():
        if inputs & affected:
            affected.add(model)
    return affected


def restore_staging_views(warehouse: Warehouse) -> None:
    """Recreate the staging views of stored trip tables if they were lost when a session ended."""
    for view, service in STAGING_VIEWS.items():
        if warehouse.exists(service.table) and not warehouse.exists(view):
            publish_staging_view(warehouse, service)


def make_cached_staging_reader(
    warehouse: Warehouse, materializer: Materializer
) -> ReadTable:
    """Return a table reader that deduplicates trips once for the fact table, checks and totals.

    Trip ids would take up half of the materialized data, so they are recomputed on each read.
    """

    def materialize_view(view: str) -> DataFrame:
        trips = materializer(warehouse.table(view).drop("tripid"))
        return trips.select(expr(STAGED_COLUMNS["tripid"]).alias("tripid"), "*")

    @cache
    def get_staged_tables() -> dict[str, DataFrame]:
        with short_scans(warehouse.spark):
            tables = run_concurrently(warehouse.spark, materialize_view, STAGING_VIEWS)
        return dict(zip(STAGING_VIEWS, tables))

    return lambda name: (
        get_staged_tables()[name] if name in STAGING_VIEWS else warehouse.table(name)
    )


def build_models(
    warehouse: Warehouse,
    selected: Collection[str] = tuple(MODEL_INPUTS),
    test_run: bool = False,
    failed: Collection[str] = (),
    read: ReadTable | None = None,
) -> dict[str, Outcome]:
    """Rebuild the ``selected`` models and their dependants, leaving the others unchanged.

    A failed model blocks only its downstream models, which are marked ``skipped``, as are those
    downstream of the previously ``failed`` tables. ``test_run`` limits the rows in both staging
    views, and ``read`` overrides how the fact table reads its inputs.
    """
    if unknown := sorted(set(selected) - MODEL_INPUTS.keys()):
        raise ValueError(f"there is no model {', '.join(unknown)}")
    builders = {
        **{
            view: partial(publish_staging_view, warehouse, service, test_run)
            for view, service in STAGING_VIEWS.items()
        },
        DIM_ZONES: partial(build_dim_zones, warehouse),
        FACT_TRIPS: partial(build_fact_trips, warehouse, read),
        MONTHLY_ZONE_REVENUE: partial(build_monthly_zone_revenue, warehouse),
    }
    restore_staging_views(warehouse)
    targets = with_dependants(selected)
    blocked = with_dependants(failed)
    outcomes = {}
    for model, builder in builders.items():
        if model not in targets or model in blocked:
            outcomes[model] = Outcome(SKIPPED if model in targets else KEPT)
            continue
        outcomes[model] = Outcome.of(model, builder)
        if outcomes[model].error:
            blocked |= with_dependants([model])
    return outcomes


def control_totals(read: ReadTable, names: Iterable[str]) -> DataFrame:
    """Return ``row_count`` and, where applicable, ``total_amount`` for each ``relation_name``."""

    def compute_totals(name: str) -> DataFrame:
        total_amount = (
            F.sum(_TOTAL_AMOUNT_COLUMNS[name])
            if name in _TOTAL_AMOUNT_COLUMNS
            else lit(None)
        )
        return read(name).agg(
            lit(name).alias("relation_name"),
            count("*").alias("row_count"),
            to_numeric(total_amount).alias("total_amount"),
        )

    return union_all(map(compute_totals, names))
