"""What can be run by name: queries on a dataset, analyses of a fact table, streams and models."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmill.estimates import sketches
from tripmill.learning import (
    durations,
    surcharge,
    tariff,
    tips,
    unusual_trips,
    zone_profiles,
)
from tripmill.learning.phases import demand_phases
from tripmill.network import catchments, communities, ranking, travel_times
from tripmill.quality import duplicates, fares
from tripmill.reports import fleet, flows, revenue, trips
from tripmill.streaming import competition, dedup, monitor, month_close, windows
from tripmill.streaming.revenue import maintain_revenue

Query = Callable[[SparkSession, str], DataFrame]

# Every public function of these modules is a query.
_QUERY_MODULES = (
    "plans.queries",
    "ingest.queries",
    "maintenance.queries",
    "quality.queries",
    "reports.queries",
    "streaming.queries",
    "network.queries",
    "estimates.queries",
    "learning.queries",
    "steps.storage",
    "steps.staging",
    "steps.modelling",
    "steps.checking",
)

# The functions that need nothing but a fact table.
ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "trips": trips.trip_report,
    "payments": trips.payment_mix,
    "fare-percentiles": trips.fare_percentiles,
    "weekly-profile": trips.weekly_profile,
    "revenue-rollup": revenue.rollup,
    "revenue-growth": revenue.quarterly_growth,
    "revenue-trend": revenue.daily_trend,
    "revenue-change": revenue.change_breakdown,
    "routes": flows.route_matrix,
    "net-flow": flows.net_flow,
    "spikes": flows.demand_spikes,
    "peaks": fleet.peak_concurrency,
    "waits": fleet.next_pickups,
    "fleet": fleet.minimum_fleet,
    "shared-ids": duplicates.cross_service_trips,
    "mismatched-totals": fares.total_mismatches,
    "fare-drift": fares.fare_drift,
    "fare-outliers": fares.route_outliers,
    "zone-ranks": ranking.rank_zones,
    "catchments": catchments.find_catchments,
    "communities": communities.find_communities,
    "travel-times": travel_times.travel_times,
    "quantiles": sketches.trip_quantiles,
    "tariff": tariff.fit_tariff,
    "demand-phases": demand_phases,
    "zone-clusters": zone_profiles.cluster_zones,
    "unusual-trips": unusual_trips.rank_unusual_trips,
    "surcharge-effect": surcharge.surcharge_effect,
}

# Each streaming job, with the inputs that it needs besides its source and its folder.
STREAMS = {
    "dedup": (dedup.deduplicate_arrivals, ("service",)),
    "revenue": (maintain_revenue, ("zones",)),
    "quality": (monitor.monitor_quality, ("zones",)),
    "month-close": (month_close.close_months, ("service",)),
    "demand": (windows.zone_demand_windows, ("service", "zones")),
    "sessions": (windows.base_sessions, ()),
    "competition": (competition.track_competition, ("service",)),
}

# How each model of taxi trips is trained, and how it is applied.
MODELS = {
    "duration": (durations.train_duration_model, durations.predict_durations),
    "tip": (tips.train_tip_model, tips.predict_tips),
}


def named_queries() -> dict[str, Query]:
    """All functions of a session and a dataset folder, by name."""
    modules = (importlib.import_module(f"tripmill.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
