"""Land a range of monthly files in the raw lake."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, concat, count, lit, when

from tripmill.functions.clock import period_label
from tripmill.period import Period
from tripmill.schemas import Service
from tripmill.session import run_concurrently
from tripmill.sinks.lake import Lake, raw_folder
from tripmill.sources.monthly import get_latest_files_by_month

log = logging.getLogger(__name__)


def land_months(
    source: str, lake: Lake, service: Service, period: Period, resume: bool = False
) -> list[date]:
    """Land a service's files for ``period`` from ``source`` and return the months with no rows.

    Each month runs as a separate job, so a missing or unreadable file doesn't block the others.
    A month is overwritten if its file has changed, even if the new file is empty. With ``resume``,
    months already in the lake are skipped.
    """
    source_files = get_latest_files_by_month(lake.spark, source, service)
    landed_months = lake.landed_months(service) if resume else {}
    pending_months = [month for month in period.months() if month not in landed_months]

    def land_month(month: date) -> bool:
        has_rows = month in source_files and lake.land_file(
            source_files[month], service
        )
        if not has_rows:
            log.warning(
                "%s %s failed: no rows in %s", service.name, f"{month:%Y-%m}", source
            )
        return has_rows

    results = run_concurrently(lake.spark, land_month, pending_months)
    return [month for month, has_rows in zip(pending_months, results) if not has_rows]


def describe_months(lake: Lake, service: Service, period: Period) -> DataFrame:
    """Return the lake location, status, row count and pickup range of each month in ``period``."""
    calendar = lake.spark.range(len(period.months())).select(
        add_months(lit(period.months()[0]), col("id").cast("int")).alias("file_month")
    )
    monthly_stats = (
        lake.read(service, period.months())
        .groupBy("file_month")
        .agg(
            count("*").alias("row_count"),
            F.min(service.pickup).alias("first_pickup"),
            F.max(service.pickup).alias("last_pickup"),
        )
    )

    def format_label(prefix: str, pattern: str) -> Column:
        return concat(lit(prefix), period_label("file_month", pattern))

    return calendar.join(monthly_stats, "file_month", "left").select(
        format_label("", "yyyy-MM").alias("file_month"),
        format_label(f"{raw_folder(service.table)}/", "yyyy").alias("year_folder"),
        format_label(f"{service.table}_", "yyyy_MM").alias("table_label"),
        when(col("row_count") > 0, "landed").otherwise("missing").alias("status"),
        coalesce("row_count", lit(0)).alias("row_count"),
        "first_pickup",
        "last_pickup",
    )
