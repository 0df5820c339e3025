"""Detect change points in each zone's demand."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_add, date_diff, first, lit, try_divide

from tripmill.period import REPORTING_PERIOD, Period
from tripmill.reports.flows import daily_pickups

_PHASE_SCHEMA = "pickup_locationid long, phase int, start int, days int, trips long"


def demand_phases(
    fact: DataFrame,
    period: Period = REPORTING_PERIOD,
    n_phases: int = 4,
    min_days: int = 28,
) -> DataFrame:
    """Segment each zone's daily pickups into consecutive phases of near-constant demand.

    The segmentation minimizes the sum of squared deviations from each phase's mean, and is solved
    exactly by dynamic programming. Trips are pre-aggregated by zone and day, so each zone's input
    is bounded by the number of days. ``relative_level`` is the phase's mean relative to phase 1.
    """
    n_days = len(period.days())
    if min(n_phases, min_days) < 1 or n_phases * min_days > n_days:
        raise ValueError(
            f"{n_days} days can't be cut into {n_phases} phases of {min_days} or more"
        )

    def segment_zone(zone_pdf: pd.DataFrame) -> pd.DataFrame:
        prefix_sums = np.zeros(n_days + 1, np.int64)
        prefix_sums[zone_pdf["day"] + 1] = zone_pdf["trips"]
        prefix_sums = prefix_sums.cumsum()
        edges = np.arange(n_days + 1)
        # The squared error is a constant minus each phase's gain (squared excess / length).
        excess = prefix_sums - edges * prefix_sums[-1] / n_days
        lengths = edges - edges[:, None]
        gains = (excess - excess[:, None]) ** 2 / np.maximum(lengths, 1)
        gains[lengths < min_days] = -np.inf

        best_gains = np.where(edges == 0, 0, -np.inf)
        backpointers = []
        for _ in range(n_phases):
            total_gains = best_gains[:, None] + gains
            best_gains = total_gains.max(axis=0)
            backpointers.append(total_gains.argmax(axis=0))
        bounds = [n_days]
        for start_by_end in reversed(backpointers):
            bounds.insert(0, start_by_end[bounds[0]])
        segments = {
            "start": bounds[:-1],
            "days": np.diff(bounds),
            "trips": np.diff(prefix_sums[bounds]),
        }
        zone_id = zone_pdf["pickup_locationid"].iloc[0]
        return pd.DataFrame(
            {"pickup_locationid": zone_id, "phase": range(1, n_phases + 1), **segments}
        )

    first_day = date_add(lit(period.start), "start")
    level = col("trips") / col("days")
    first_level = first(level).over(
        Window.partitionBy("pickup_locationid").orderBy("phase")
    )
    return (
        daily_pickups(fact, period)
        .withColumn("day", date_diff("pickup_date", lit(period.start)))
        .groupBy("pickup_locationid")
        .applyInPandas(segment_zone, _PHASE_SCHEMA)
        .select(
            "pickup_locationid",
            "phase",
            first_day.alias("first_day"),
            date_add(first_day, col("days") - 1).alias("last_day"),
            "trips",
            level.alias("trips_per_day"),
            try_divide(level, first_level).alias("relative_level"),
        )
    )
