"""The raw data lake, which stores each published month as received at a deterministic path."""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DateType

from tripmill.functions.clock import period_label
from tripmill.schemas import Service
from tripmill.session import run_concurrently
from tripmill.sinks.layout import SPLIT_BYTES, parquet_writer, short_scans
from tripmill.sinks.partitioned import collect_partitions
from tripmill.sinks.scratch import new_scratch_path
from tripmill.sources import files
from tripmill.sources.monthly import (
    PublishedFile,
    issue_rank,
    month_from_label,
    extract_month_from_path,
)
from tripmill.sources.parquet import read_with_stored_types, read_conformed


def raw_folder(name: str) -> str:
    """Return a feed's folder, relative to the lake root."""
    return f"raw/{name}"


@dataclass(frozen=True)
class Lake:
    """A folder that keeps months like ``raw/yellow_tripdata/2019/file_month=2019-01``.

    Rows lie under the month of their file, never of their pickup, so a misdated trip can't make
    one month overwrite another. A month's folder is swapped in only once it is fully written: a
    landing that is stopped leaves the month as it was.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def land_file(self, file: PublishedFile, service: Service) -> bool:
        """Overwrite a month's partition with a published file and return whether it has rows.

        All columns are kept, and there is no shuffle. A marker file records the source fingerprint.
        The write is skipped if the source is unchanged or the lake holds a later revision. Small
        part files are coalesced, because each lake file fans out to one file per date when loaded.
        """
        spark = self.spark
        month_label = f"{file.month:%Y-%m}"
        folder = f"{self.root}/{raw_folder(service.table)}/{file.month.year}/file_month={month_label}"
        source_files = files.list_data_files(spark, file.path)
        fingerprint = hashlib.sha256(repr(sorted(source_files.items())).encode())
        source_marker = f"{folder}/_from_{fingerprint.hexdigest()}"
        previous_part_file = files.first_part_file(spark, folder)
        empty_marker = f"{folder}/_without_rows"
        if previous_part_file and (
            files.exists(spark, source_marker) or self._has_later_issue(file, service)
        ):
            return not files.exists(spark, empty_marker)

        num_files = sum(size for size, _ in source_files.values()) // SPLIT_BYTES + 1
        df = read_with_stored_types(spark, file.path, service.schema).coalesce(
            num_files
        )
        if file.issue_no is not None:
            df = df.withColumn("issue_no", lit(file.issue_no))
        self._replace(df, service, file.month.year, lit(month_label))
        has_rows = files.first_part_file(spark, folder) != previous_part_file
        if not has_rows:
            # Dynamic partition overwrite only replaces partitions that receive rows.
            df.write.parquet(folder, mode="overwrite")
            files.touch(spark, empty_marker)
            if file.issue_no is not None:
                files.touch(spark, f"{folder}/_issue_{file.issue_no}")
        files.touch(spark, source_marker)
        return has_rows

    def land_rows(self, df: DataFrame, service: Service) -> None:
        """Overwrite the partition for each ``source_month`` in ``df`` with that month's rows."""

        def land_year(year: int) -> None:
            first_day = date(year, 1, 1)
            last_day = date(year, 12, 31)
            year_df = df.filter(col("source_month").between(first_day, last_day))
            self._replace(
                year_df, service, year, period_label("source_month", "yyyy-MM")
            )

        years = {month.year for (month,) in collect_partitions(df, ["source_month"])}
        with short_scans(self.spark):
            run_concurrently(self.spark, land_year, sorted(years))

    def landed_months(self, service: Service) -> dict[date, str]:
        """Map each ingested month of a service to its partition folder."""
        pattern = f"{self.root}/{raw_folder(service.table)}/*/file_month=*"
        return {
            month_from_label(folder): folder
            for folder in files.glob(self.spark, pattern)
        }

    def landings(self, service: Service) -> dict[str, str]:
        """Map each ingested month's label to a version token that changes on every rewrite."""
        folders = self.landed_months(service).values()
        return {
            folder[-7:]: files.first_part_file(self.spark, folder) or ""
            for folder in folders
        }

    def read(
        self, service: Service, months: Collection[date] | None = None
    ) -> DataFrame:
        """Read all or selected months, conformed to ``service.issue_schema`` plus ``file_month``."""
        month_folders = self.landed_months(service)
        df = read_conformed(
            self.spark,
            [
                folder
                for month, folder in month_folders.items()
                if months is None or month in months
            ],
            service.issue_schema.add("file_month", DateType()),
            derived={"file_month": extract_month_from_path("file_month=")},
        )
        return df.withColumn("source_month", coalesce("source_month", "file_month"))

    def _has_later_issue(self, file: PublishedFile, service: Service) -> bool:
        """Return whether the lake holds a later revision of the file's month.

        The stored revision comes from ``issue_no``, or from a marker file if it has no rows.
        """
        markers = files.glob(
            self.spark, f"{self.landed_months(service)[file.month]}/_issue_*"
        )
        issue_numbers = [int(marker.rpartition("_")[2]) for marker in markers]
        issue_numbers += self.read(service, [file.month]).agg(F.max("issue_no")).first()
        return max(map(issue_rank, issue_numbers)) > issue_rank(file.issue_no)

    def _replace(
        self, df: DataFrame, service: Service, year: int, month: Column
    ) -> None:
        parquet_writer(df.withColumn("file_month", month)).save(
            f"{self.root}/{raw_folder(service.table)}/{year}",
            mode="overwrite",
            partitionBy="file_month",
            partitionOverwriteMode="dynamic",
        )
