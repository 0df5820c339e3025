"""Billing audits: total amount mismatches, fare distribution drift and fare outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    ln,
    struct,
    when,
    zip_with,
)

from tripmill.functions import money
from tripmill.functions.clock import lag_months
from tripmill.functions.trips import pickup_month, total_amount_residual
from tripmill.operators.rows import drop_null_rows
from tripmill.operators.running import nearest_rank, order_statistics
from tripmill.operators.sizing import broadcast_if_small
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import ROUTE_KEY, filter_by_pickup_period
from tripmill.sinks.scratch import materialize, scratch_tables

FARE_BIN_WIDTH = 5
FARE_BINS = 11


def total_mismatches(fact: DataFrame) -> DataFrame:
    """Summarize mismatches between totals and summed charges per service, vendor and month.

    A difference of at least one cent is a mismatch. ``commonest_gap`` usually identifies the charge
    that a vendor omits.
    """
    group_keys = ("service_type", "vendorid", "pickup_month")
    residuals = (
        drop_null_rows(fact, "total_amount")
        .select(
            "service_type",
            "vendorid",
            pickup_month(),
            total_amount_residual().alias("gap"),
        )
        .groupBy(
            *group_keys,
            expr("CASE WHEN abs(gap) >= 0.01 THEN gap END").alias("mismatch"),
        )
        .agg(count("*").alias("trips"), F.sum("gap").alias("gaps"))
    )

    def when_mismatched(value: Column) -> Column:
        return when(isnotnull("mismatch"), value)

    most_frequent = F.min(when_mismatched(struct(-col("trips"), "mismatch")))
    return residuals.groupBy(*group_keys).agg(
        F.sum("trips").alias("trips"),
        F.sum(when_mismatched(col("trips")).otherwise(0)).alias("mismatched_trips"),
        money.total(when_mismatched(col("gaps"))).alias("net_gap"),
        most_frequent["mismatch"].alias("commonest_gap"),
    )


def fare_drift(fact: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of each service's fares.

    Fares use bins of width 5, with 50 and above in the last bin. Add-one smoothing keeps the
    logarithm defined for empty bins. The PSI is null if the previous month has no fares.
    """
    last_edge = FARE_BIN_WIDTH * (FARE_BINS - 1)
    fare_bin = expr(f"least(fare_amount, {last_edge}) DIV {FARE_BIN_WIDTH}")
    trip_count = count("*")
    shares = [
        (count_if(col("bin") == n) + 1) / (trip_count + FARE_BINS)
        for n in range(FARE_BINS)
    ]
    monthly_df = (
        filter_by_pickup_period(fact, period)
        .filter("fare_amount >= 0")
        .withColumn("bin", fare_bin)
        .groupBy("service_type", pickup_month())
        .agg(trip_count.alias("trips"), array(*shares).alias("shares"))
    )
    previous_shares = lag_months("shares", ["service_type"], "pickup_month")
    psi_terms = zip_with("shares", "earlier", lambda p, q: (p - q) * ln(p / q))
    return monthly_df.withColumn("earlier", previous_shares).select(
        "service_type",
        "pickup_month",
        "trips",
        aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("drift"),
    )


def route_outliers(fact: DataFrame, min_trips: int = 8) -> DataFrame:
    """Return the trips whose fare exceeds their route's upper fence, Q3 + 3 * IQR.

    Only routes with at least ``min_trips`` positive fares are evaluated. The fares are materialized
    first because they are read twice: to compute the quartiles and to compare against them.
    """
    columns = ("service_type", "tripid", *ROUTE_KEY, "fare_amount")
    quartile_ranks = {
        "lower_quartile": nearest_rank(1, 4),
        "upper_quartile": nearest_rank(3, 4),
    }
    iqr = money.subtract("upper_quartile", "lower_quartile")
    with scratch_tables(fact.sparkSession) as materializer:
        fares = materializer(fact.filter("fare_amount > 0").select(*columns))
        fences = materializer(
            order_statistics(fares, ROUTE_KEY, "fare_amount", quartile_ranks)
            .filter(col("value_count") >= min_trips)
            .withColumn("fence", money.add("upper_quartile", iqr, iqr, iqr))
        )
        joined_df = fares.join(broadcast_if_small(fences), list(ROUTE_KEY))
        return materialize(
            joined_df.filter("fare_amount > fence").select(*columns, *quartile_ranks)
        )
