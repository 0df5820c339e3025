"""Estimate monthly data completeness, accounting for late-arriving trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    ln,
    sequence,
    try_divide,
)

from tripmill.functions.clock import month_index
from tripmill.functions.trips import pickup_month
from tripmill.period import REPORTING_PERIOD, Period


def expected_rows(pickups: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return the reported and projected final row counts per service and pickup month.

    ``pickups`` must have ``service``, ``source_month`` and ``pickup_datetime``. Uses the actuarial
    chain-ladder method: with each new file, a month is assumed to grow by the same factor as older
    months did at the same age. Months after the service's latest file are excluded.
    """
    row_counts = pickups.groupBy("service", "source_month", pickup_month()).count()
    latest_source_month = F.max("source_month").over(Window.partitionBy("service"))
    pickup_index = month_index("pickup_month")
    triangle = (
        row_counts.withColumn("age", month_index(latest_source_month) - pickup_index)
        .filter(period.contains("pickup_month") & (col("age") >= 0))
        .withColumn(
            "came_at", greatest(month_index("source_month") - pickup_index, lit(0))
        )
        .withColumn("step", explode(sequence(lit(0), "age")))
    )

    def sum_counts_if(condition: str) -> Column:
        return F.sum(expr(f"if({condition}, count, 0)"))

    growth_factor = try_divide(
        sum_counts_if("came_at <= step"), sum_counts_if("came_at < step")
    )
    development_steps = triangle.groupBy("service", "step").agg(
        ln(growth_factor).alias("log_growth"),
        F.max(expr("if(age = step, pickup_month, NULL)")).alias("pickup_month"),
        sum_counts_if("age = step").alias("reported_rows"),
    )
    window = (
        Window.partitionBy("service")
        .orderBy("step")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    remaining_growth = exp(coalesce(F.sum("log_growth").over(window), lit(0.0)))
    return development_steps.select(
        "service",
        "pickup_month",
        "reported_rows",
        (col("reported_rows") * remaining_growth).alias("expected_rows"),
        (1 / remaining_growth).alias("completeness"),
    ).filter("reported_rows > 0")
