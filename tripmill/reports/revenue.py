"""Revenue reports: totals, drill-downs, trends and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    grouping_id,
    lit,
    map_from_entries,
    rank,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from tripmill.functions import money
from tripmill.functions.clock import lag_months, quarter_of
from tripmill.functions.trips import pickup_date, pickup_month
from tripmill.operators.rows import drop_null_rows
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.plans.facts import filter_by_pickup_period
from tripmill.plans.revenue import REVENUE_COMPONENTS

_SERVICE_BOROUGH_KEY = ("service_type", "pickup_borough")


def trips_and_revenue() -> list[Column]:
    """Return the aggregates ``trips`` and ``revenue`` (the exact billed total, with nulls as 0)."""
    return [count("*").alias("trips"), money.total("total_amount").alias("revenue")]


def revenue_report(zone_revenue: DataFrame) -> DataFrame:
    """Sum the revenue components and trip count across zones, by month and service."""
    measures = (*REVENUE_COMPONENTS, "total_monthly_trips")
    by_month = zone_revenue.groupBy("revenue_month", "service_type")
    return by_month.agg(*(F.sum(name).alias(name) for name in measures))


def rollup(fact: DataFrame) -> DataFrame:
    """Roll up revenue from zone (``depth`` 3) through borough and service to the grand total (0).

    Trips are pre-aggregated by zone and day, and the subtotals and distinct day counts are derived
    from that result. Siblings sum to their parent, so ``share_of_parent`` is computed with a window
    over the sibling rows.
    """
    levels = (*_SERVICE_BOROUGH_KEY, "pickup_zone")
    daily_df = fact.groupBy(*levels, pickup_date()).agg(*trips_and_revenue())
    measures = [
        coalesce(F.sum("trips"), lit(0)).alias("trips"),
        money.total("revenue").alias("revenue"),
        count_distinct("pickup_date").alias("active_days"),
    ]
    depth = len(levels) - bit_count(grouping_id())
    subtotals_df = daily_df.groupingSets([levels[:1], levels[:2], levels], *levels).agg(
        depth.alias("depth"), *measures
    )
    grand_total_df = daily_df.agg(lit(0).alias("depth"), *measures)

    parent_keys = [
        when(col("depth") > n, col(name))
        for n, name in enumerate(_SERVICE_BOROUGH_KEY, start=1)
    ]
    parent_revenue = F.sum("revenue").over(Window.partitionBy("depth", *parent_keys))
    return (
        subtotals_df.withColumn(
            "share_of_parent", money.ratio("revenue", parent_revenue)
        )
        .unionByName(grand_total_df, allowMissingColumns=True)
        .select("depth", *levels, "trips", "revenue", "active_days", "share_of_parent")
    )


def quarterly_growth(fact: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return quarterly revenue by service and borough, with QoQ and YoY growth."""

    def growth_rate(months: int) -> Column:
        previous_revenue = lag_months(
            "revenue", _SERVICE_BOROUGH_KEY, "quarter_start", months
        )
        return money.ratio(
            money.subtract("revenue", previous_revenue), previous_revenue
        )

    return (
        filter_by_pickup_period(fact, period)
        .groupBy(
            *_SERVICE_BOROUGH_KEY, quarter_of("pickup_datetime").alias("quarter_start")
        )
        .agg(*trips_and_revenue())
        .withColumns({"quarter_growth": growth_rate(3), "year_growth": growth_rate(12)})
    )


def top_zones(
    zone_revenue: DataFrame, top_n: int = 10, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the top zones by revenue per service and month, with their previous month's rank."""
    rank_window = Window.partitionBy("service_type", "revenue_month").orderBy(
        desc("revenue")
    )
    revenue = col("revenue_monthly_total_amount").alias("revenue")
    zones_df = zone_revenue.select(
        "service_type", "revenue_month", "revenue_zone", revenue
    )
    previous_rank = lag_months(
        "zone_rank", ("service_type", "revenue_zone"), "revenue_month"
    )
    return (
        drop_null_rows(zones_df, "revenue")
        .filter(period.contains("revenue_month"))
        .withColumn("zone_rank", rank().over(rank_window))
        .withColumn("previous_rank", previous_rank)
        .filter(col("zone_rank") <= top_n)
    )


def daily_trend(fact: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return daily revenue by service and borough, with rolling 7-day and year-to-date totals.

    Days in ``period`` without trips are zero-filled. To fill the gaps, each series is collected
    into a map, which is bounded at one entry per day.
    """
    daily_df = (
        filter_by_pickup_period(fact, period)
        .groupBy(*_SERVICE_BOROUGH_KEY, pickup_date())
        .agg(*trips_and_revenue())
    )
    entries = collect_list(struct("pickup_date", struct("trips", "revenue")))
    series_df = daily_df.groupBy(*_SERVICE_BOROUGH_KEY).agg(
        map_from_entries(entries).alias("days")
    )
    date_spine = explode(sequence(lit(period.start), lit(period.last_day)))
    day_totals = try_element_at("days", "pickup_date")
    filled_df = series_df.withColumn("pickup_date", date_spine).select(
        *_SERVICE_BOROUGH_KEY,
        "pickup_date",
        coalesce(day_totals["trips"], lit(0)).alias("trips"),
        money.or_zero(day_totals["revenue"]).alias("revenue"),
    )
    rolling_window = (
        Window.partitionBy(*_SERVICE_BOROUGH_KEY)
        .orderBy("pickup_date")
        .rowsBetween(-6, Window.currentRow)
    )
    ytd_window = Window.partitionBy(*_SERVICE_BOROUGH_KEY, year("pickup_date")).orderBy(
        "pickup_date"
    )
    return filled_df.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(rolling_window),
            "revenue_ytd": F.sum("revenue").over(ytd_window),
        }
    )


def change_breakdown(fact: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Decompose each service's month-over-month revenue change into price, volume and mix effects.

    ``volume_effect`` comes from the change in trip count, ``price_effect`` from the change in
    revenue per trip within each pickup zone, and ``mix_effect`` is the residual: trips shifting
    between cheaper and more expensive zones. A month is omitted if the previous one had no trips.
    """
    zone_keys = ("service_type", "pickup_locationid")
    revenue_per_trip = money.ratio("revenue", "trips")
    price_effect = col("trips") * (
        revenue_per_trip - lag_months(revenue_per_trip, zone_keys, "pickup_month")
    )
    monthly_df = (
        filter_by_pickup_period(fact, period)
        .groupBy(*zone_keys, pickup_month())
        .agg(*trips_and_revenue())
        .withColumn("price_effect", coalesce(price_effect, lit(0.0)))
        .groupBy("service_type", "pickup_month")
        .agg(
            *(F.sum(name).alias(name) for name in ("trips", "revenue", "price_effect"))
        )
    )

    def lag_one_month(column: Column | str) -> Column:
        return lag_months(column, ["service_type"], "pickup_month")

    return drop_null_rows(
        monthly_df.withColumn(
            "revenue_change", money.subtract("revenue", lag_one_month("revenue"))
        )
        .withColumn(
            "volume_effect",
            (col("trips") - lag_one_month("trips")) * lag_one_month(revenue_per_trip),
        )
        .withColumn(
            "mix_effect", expr("revenue_change - volume_effect - price_effect")
        ),
        "revenue_change",
    )
