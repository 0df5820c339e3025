"""Forecast each zone's daily pickups."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_diff,
    lit,
    posexplode,
    when,
)

from tripmill.period import Period

_TREND_HALF_LIFE_DAYS = 28
_SHARE_HALF_LIFE_DAYS = 90
# A day's weight is halved when its trip count is this multiple of the rolling median.
_OUTLIER_RATIO = 4
# Prior strength: pickups needed for a zone's weekly seasonality to weigh as much as the city's.
_PRIOR_PICKUPS = 50


def forecast_demand(
    daily: DataFrame, history: Period, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily pickups after ``history`` for every zone with pickups in that period.

    ``daily`` has ``pickup_locationid``, ``pickup_date`` and ``trips``, and is read three times.
    Most zones have too few trips to fit a trend, so the citywide daily total is forecast and then
    allocated by each zone's recent share on that weekday. The full history is used, with older
    days downweighted. ``actual_trips`` is included only for evaluation.
    """
    historical = daily.filter(history.contains("pickup_date"))
    trips_by_date = dict(
        historical.groupBy("pickup_date").agg(F.sum("trips")).collect()
    )
    totals = np.array(
        [trips_by_date.get(day, 0) for day in history.days()], dtype=float
    )
    weights = _recency_weights(totals, _SHARE_HALF_LIFE_DAYS) * _robust_weights(totals)
    zone_shares = _weekday_shares(historical, history, totals, weights)

    horizon = Period(history.end, history.end + timedelta(days=horizon_days))
    actual = daily.filter(horizon.contains("pickup_date"))
    city_forecast = lit(_forecast_city(totals, horizon_days).tolist())
    share = col("shares")[F.weekday("pickup_date")]
    return (
        zone_shares.select(
            "*", posexplode(city_forecast).alias("days_ahead", "city_trips")
        )
        .withColumn("pickup_date", date_add(lit(history.end), "days_ahead"))
        .join(actual, ["pickup_locationid", "pickup_date"], "left")
        .select(
            "pickup_locationid",
            "pickup_date",
            coalesce("trips", lit(0)).alias("actual_trips"),
            (col("city_trips") * share).alias("forecast_trips"),
        )
    )


def _recency_weights(series: np.ndarray, half_life_days: int) -> np.ndarray:
    return 0.5 ** (np.arange(len(series))[::-1] / half_life_days)


def _robust_weights(totals: np.ndarray) -> np.ndarray:
    """Return weights near 1 for normal days and near 0 for isolated spikes of misdated rows.

    Each day is compared with the rolling median over a week on either side, so a sustained
    increase is not treated as an outlier.
    """
    medians = np.array(
        [np.median(totals[max(day - 7, 0) : day + 8]) for day in range(len(totals))]
    )
    return 1 / (1 + ((totals + 1) / (medians + 1) / _OUTLIER_RATIO) ** 4)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order][np.searchsorted(weights[order].cumsum(), weights.sum() / 2)]


def _weekday_shares(
    historical: DataFrame, history: Period, totals: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Return each zone's smoothed ``shares`` of the citywide daily ``totals``, Monday to Sunday."""
    weekdays = [day.weekday() for day in history.days()]
    city_totals = np.bincount(weekdays, totals * weights, minlength=7).tolist()
    weight = lit(weights)[date_diff("pickup_date", lit(history.start))]
    overall_share = F.sum("weighted") / (sum(city_totals) or 1)

    def estimate_share(weekday: int) -> Column:
        observed = F.sum(
            when(F.weekday("pickup_date") == weekday, col("weighted")).otherwise(0)
        )
        expected = overall_share * city_totals[weekday]
        return overall_share * (observed + _PRIOR_PICKUPS) / (expected + _PRIOR_PICKUPS)

    by_zone = historical.withColumn("weighted", col("trips") * weight).groupBy(
        "pickup_locationid"
    )
    return by_zone.agg(array(*map(estimate_share, range(7))).alias("shares"))


def _forecast_city(trips: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast citywide daily pickups using a linear trend with multiplicative weekly seasonality.

    The trend uses a Theil-Sen estimator, which is robust to outliers such as storms or events. Its
    slope is the median of the slopes between all pairs of days, weighted by the recency of both.
    """
    days = np.arange(len(trips))
    robust_weights = _robust_weights(trips)
    weight_sums = np.bincount(days % 7, robust_weights, 7)
    weekday_means = np.bincount(days % 7, robust_weights * trips, 7) / np.where(
        weight_sums, weight_sums, 1
    )
    seasonality = (weekday_means + 1) / (weekday_means + 1).mean()

    levels = trips / seasonality[days % 7]
    weights = _recency_weights(trips, _TREND_HALF_LIFE_DAYS)
    first, second = np.triu_indices(len(days), k=1)
    slopes = (levels[second] - levels[first]) / (second - first)
    slope = (
        _weighted_median(slopes, weights[first] * weights[second])
        if len(slopes)
        else 0.0
    )
    intercept = _weighted_median(levels - slope * days, weights)

    future_days = len(trips) + np.arange(horizon_days)
    return np.maximum(intercept + slope * future_days, 0) * seasonality[future_days % 7]
