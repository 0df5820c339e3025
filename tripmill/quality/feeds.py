"""Data quality audits of the raw feeds: late arrivals, column profiles and vendor data gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, nanvl, struct, when
from pyspark.sql.types import IntegralType

from tripmill.functions.clock import day_of, month_index, seconds_between, time_bucket
from tripmill.operators.rows import drop_null_rows
from tripmill.period import REPORTING_PERIOD, Period
from tripmill.schemas import CHARGES

PROFILED_COLUMNS = (
    "vendorid",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "total_amount",
    *CHARGES,
)


def summarize_late_arrivals(pickups: DataFrame) -> DataFrame:
    """Count each monthly file's rows by arrival lag, in calendar months since pickup.

    ``pickups`` must have ``service``, ``source_month`` and ``pickup_datetime``. The lag is negative
    for trips dated after their source month, and null when the pickup time is null.
    """
    file_key = ("service", "source_month")
    daily_counts = pickups.groupBy(
        *file_key, day_of("pickup_datetime").alias("day")
    ).count()
    lag = month_index("source_month") - month_index("day")
    lag_counts = daily_counts.groupBy(*file_key, lag.alias("lag_months")).agg(
        F.sum("count").alias("row_count"), count("day").alias("pickup_days")
    )
    file_row_count = F.sum("row_count").over(Window.partitionBy(*file_key))
    return lag_counts.withColumn("share_of_file", F.col("row_count") / file_row_count)


def profile_columns(
    df: DataFrame, by: Sequence[str], columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile numeric columns per ``by`` group: missing, negative and distinct counts, min and max.

    NaN counts as missing. Value frequencies for all columns are computed in a single scan. Integral
    columns are also grouped as bigint, because adjacent large integers cast to the same double.
    """

    def to_struct(index: int, name: str) -> Column:
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        return struct(
            lit(index).alias("place"),
            nanvl(F.col(name).cast("double"), lit(None)).alias("value"),
            (F.col(name) if is_integral else lit(None))
            .cast("bigint")
            .alias("whole_value"),
        )

    unpivoted = df.select(
        *by, inline(array(*(to_struct(*col) for col in enumerate(columns))))
    )
    frequencies = unpivoted.groupBy(*by, "place", "value", "whole_value").count()
    value, row_count = F.col("value"), F.col("count")
    column_name = lit(list(columns))[F.col("place")]
    return frequencies.groupBy(*by, column_name.alias("column_name")).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("missing_count"),
        F.sum(when(value < 0, row_count).otherwise(0)).alias("negative_count"),
        count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def vendor_gaps(
    records: DataFrame,
    min_gap: timedelta = timedelta(hours=6),
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Find gaps of at least ``min_gap`` between a vendor's consecutive pickups.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last
    pickup need sorting. This leaves a few rows per vendor per day, regardless of trip volume.
    """
    vendor_key = ("service_type", "vendorid")
    buckets = (
        drop_null_rows(records, "vendorid")
        .filter(period.contains("pickup_datetime"))
        .groupBy(*vendor_key, time_bucket("pickup_datetime", min_gap).alias("slot"))
        .agg(
            F.min("pickup_datetime").alias("first"),
            F.max("pickup_datetime").alias("last"),
        )
    )
    prev_pickup = F.lag("last").over(Window.partitionBy(*vendor_key).orderBy("slot"))
    return (
        buckets.select(
            *vendor_key, prev_pickup.alias("gap_start"), F.col("first").alias("gap_end")
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(F.col("gap_seconds") >= min_gap.total_seconds())
    )
