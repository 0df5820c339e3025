"""Estimate the congestion surcharge's effect on demand and tips by difference-in-differences."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    ln,
    log,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tripmill.functions.clock import timestamp_ntz_literal
from tripmill.functions.trips import card_tip_rate
from tripmill.operators.rows import drop_null_rows
from tripmill.period import Period
from tripmill.sinks.scratch import materialize

SURCHARGE_START = date(2019, 2, 1)

# Minimum share of surcharged pickups for a treated (covered) zone, and maximum share for a
# control zone. Zones between the two thresholds are excluded.
_MIN_TREATED_SHARE = 0.9
_MAX_CONTROL_SHARE = 0.25
_SIZE_CLASS_RATIO = 4.0
_Z_95 = 1.959964


def surcharge_effect(
    fact: DataFrame, start: date = SURCHARGE_START, weeks: int = 4
) -> DataFrame:
    """Compare changes in treated and control zones over ``weeks`` before and after ``start``.

    Returns one row for ``log_pickups`` and one for ``card_tip_rate``. Treated zones are matched to
    control zones in the nearest size class and weighted by trip count. The ``effect`` is
    attributable to the surcharge under the parallel trends assumption; its standard error treats
    each zone as one observation.

    ``placebo_effect`` tests that assumption. It applies the same estimator to the two halves of the
    pre-treatment period, and should lie within about two ``placebo_error`` of zero. If riders
    changed their behavior before the surcharge was billed, set ``start`` to the day they did.
    """
    span = timedelta(weeks=weeks)
    half_span = timedelta(days=span.days // 2)
    comparisons = {"actual": (start, span), "placebo": (start - half_span, half_span)}
    zones = materialize(_zone_changes(fact, comparisons))
    actual, placebo = (
        _estimate_effect(zones.select("covered", f"{name}.*")) for name in comparisons
    )
    placebo = placebo.selectExpr(
        "outcome", "effect placebo_effect", "standard_error placebo_error"
    )
    return actual.join(placebo, "outcome", "left")


def _estimate_effect(zones: DataFrame) -> DataFrame:
    """Estimate the treatment effect for each outcome, stratified by zone size.

    Size uses trips from both periods; the pre-period alone would introduce regression to the mean.
    """
    size_class = floor(log(_SIZE_CLASS_RATIO, "trips"))
    zones = zones.filter("trips > 0").withColumn("size_class", size_class)
    changes = _with_comparable_sizes(zones).unpivot(
        ["covered", "size_class", "trips"],
        ["log_pickups", "card_tip_rate"],
        "outcome",
        "change",
    )
    class_stats = _mean_changes(drop_null_rows(changes, "change"))

    def pool_classes(expr: str, power: int = 1) -> Column:
        weight = col("treated.trips")
        return F.sum(weight**power * F.expr(expr)) / F.sum(weight) ** power

    effect = pool_classes("treated.mean - control.mean")
    standard_error = sqrt(pool_classes("treated.variance + control.variance", power=2))
    return (
        drop_null_rows(class_stats, "treated", "control")
        .groupBy("outcome")
        .agg(
            F.sum("treated.zones").alias("covered_zones"),
            F.sum("control.zones").alias("comparison_zones"),
            pool_classes("treated.mean").alias("covered_change"),
            pool_classes("control.mean").alias("comparison_change"),
            effect.alias("effect"),
            standard_error.alias("standard_error"),
            (effect - _Z_95 * standard_error).alias("lower_95"),
            (effect + _Z_95 * standard_error).alias("upper_95"),
        )
    )


def _zone_changes(
    fact: DataFrame, comparisons: Mapping[str, tuple[date, timedelta]]
) -> DataFrame:
    """Return each treated or control zone's trip count and pre/post changes per comparison."""

    def compute_change(start: date, span: timedelta) -> Column:
        before = Period(start - span, start).contains("pickup_datetime")
        after = Period(start, start + span).contains("pickup_datetime")
        return struct(
            count_if(before | after).alias("trips"),
            ln((count_if(after) + 0.5) / (count_if(before) + 0.5)).alias("log_pickups"),
            (card_tip_rate(after) - card_tip_rate(before)).alias("card_tip_rate"),
        )

    surcharge_active = col("pickup_datetime") >= timestamp_ntz_literal(SURCHARGE_START)
    surcharged_share = avg(
        when(surcharge_active, (col("congestion_surcharge") != 0).cast("int"))
    )
    is_treated = when(surcharged_share >= _MIN_TREATED_SHARE, True).when(
        surcharged_share <= _MAX_CONTROL_SHARE, False
    )
    changes = (
        compute_change(*comparison).alias(name)
        for name, comparison in comparisons.items()
    )
    zones = fact.groupBy("pickup_locationid").agg(is_treated.alias("covered"), *changes)
    return drop_null_rows(zones, "covered")


def _with_comparable_sizes(zones: DataFrame) -> DataFrame:
    """Assign each zone to the nearest size class that has at least two control zones."""
    comparable = (
        zones.filter("NOT covered").groupBy("size_class").count().filter("count > 1")
    )
    classes = lit([row.size_class for row in comparable.collect()]).cast(
        "array<bigint>"
    )
    distances = transform(
        classes, lambda size: array(F.abs(size - col("size_class")), size)
    )
    return zones.withColumn("size_class", array_min(distances)[1])


def _mean_changes(changes: DataFrame) -> DataFrame:
    """Return ``treated`` and ``control`` summary statistics for each outcome and size class.

    The mean change is weighted by trips; its variance sums the squared weighted deviations.
    A single-zone group has no deviation, so it uses the pooled per-trip variance of the others.
    """
    group_cols = ("outcome", "size_class", "covered")
    group_window = Window.partitionBy(*group_cols)
    weighted = changes.withColumn(
        "weight", col("trips") / F.sum("trips").over(group_window)
    )
    with_mean = weighted.withColumn(
        "mean", F.sum(F.expr("weight * change")).over(group_window)
    )
    outcome_window = Window.partitionBy("outcome")
    variance_per_trip = try_divide(
        F.sum(F.expr("trips * pow(change - mean, 2)")).over(outcome_window),
        F.sum(1 - col("weight")).over(outcome_window),
    )
    n_zones = count("*")
    sum_squares = F.sum(F.expr("pow(weight * (change - mean), 2)"))
    fallback_variance = F.max("variance_per_trip") / F.sum("trips")
    stats = struct(
        n_zones.alias("zones"),
        F.sum("trips").alias("trips"),
        F.max("mean").alias("mean"),
        when(n_zones > 1, sum_squares * n_zones / (n_zones - 1))
        .otherwise(fallback_variance)
        .alias("variance"),
    )
    with_mean = with_mean.withColumn("variance_per_trip", variance_per_trip)
    group_stats = with_mean.groupBy(*group_cols).agg(stats.alias("figures"))
    return group_stats.groupBy("outcome", "size_class").agg(
        F.max(F.expr("if(covered, figures, NULL)")).alias("treated"),
        F.max(F.expr("if(covered, NULL, figures)")).alias("control"),
    )
