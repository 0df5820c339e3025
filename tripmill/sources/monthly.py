"""Published trip files: one per service and month, such as ``fhv_tripdata_2019-01.parquet``.

A reissue is a numbered correction, such as ``fhv_tripdata_2019-01_issue2.parquet``, that replaces
the whole month. A large file may also be published as a directory of part files with the same name,
in which a ``_SUCCESS`` marker indicates that all parts have arrived.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, substring_index

from tripmill.period import Period
from tripmill.schemas import Service
from tripmill.sources import files
from tripmill.sources.parquet import read_conformed

_MONTH_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]"
_FILE_PATH_COLUMN = "_metadata.file_path"
_FILE_NAME_PATTERN = r"^.*/([a-z]+_tripdata)_(\d{4}-\d\d)(?:_issue(-?\d+))?\.parquet"


class PublishedFile(NamedTuple):
    """Metadata parsed from a file name. ``issue_no`` is ``None`` for an original file."""

    path: str
    table: str
    month: date
    issue_no: int | None

    @classmethod
    def at(cls, path: str) -> PublishedFile:
        """Parse the path of a published file or one of its part files."""
        match = re.match(_FILE_NAME_PATTERN, path)
        if not match:
            raise ValueError(f"{path} is not named like a monthly file")
        return cls(
            match[0], match[1], month_from_label(match[2]), match[3] and int(match[3])
        )


def issue_rank(issue_no: int | None) -> float:
    """Return a sort key for file versions that puts the original before all reissues."""
    return float("-inf") if issue_no is None else issue_no


def file_path(source_dir: str, service: Service, label: str) -> str:
    """Return the file path for a label such as ``2019-01`` or ``2019-01_issue2``."""
    return f"{source_dir}/{service.table}_{label}.parquet"


def file_pattern(
    source_dir: str, services: Iterable[Service], with_reissues: bool
) -> str:
    """Build a glob pattern matching the services' files for all months."""
    tables = ",".join(service.table for service in services)
    suffixes = ".parquet,_issue*[0-9].parquet" if with_reissues else ".parquet"
    return f"{source_dir}/{{{tables}}}_{_MONTH_GLOB}{{{suffixes}}}"


def month_from_label(text: str) -> date:
    """Parse the trailing ``YYYY-MM`` of ``text`` and return the first day of that month."""
    return date.fromisoformat(f"{text[-7:]}-01")


def extract_month_from_path(prefix: str) -> Column:
    """Extract the month after the last occurrence of ``prefix`` in the input file path."""
    return substring_index(_FILE_PATH_COLUMN, prefix, -1).substr(1, 7).cast("date")


def latest_by_month(paths: Iterable[str]) -> dict[date, PublishedFile]:
    """Return the latest version per month, given one service's file or part file paths."""
    sorted_files = sorted(
        map(PublishedFile.at, paths), key=lambda file: issue_rank(file.issue_no)
    )
    return {file.month: file for file in sorted_files}


def get_latest_files_by_month(
    spark: SparkSession, source_dir: str, service: Service, with_reissues: bool = True
) -> dict[date, PublishedFile]:
    """Return the latest version of each of a service's monthly files in ``source_dir``."""
    return latest_by_month(
        files.glob(spark, file_pattern(source_dir, [service], with_reissues))
    )


def get_complete_months(
    spark: SparkSession, source_dir: str, service: Service
) -> set[date]:
    """Return the months whose original is a single file or a directory with a ``_SUCCESS`` file."""
    return {
        month
        for month, file in get_latest_files_by_month(
            spark, source_dir, service, with_reissues=False
        ).items()
        if files.exists(spark, f"{file.path}/_SUCCESS")
        or not files.is_folder(spark, file.path)
    }


def read_published_files(
    spark: SparkSession, paths: Iterable[str], service: Service
) -> DataFrame:
    """Read published files or their part files, conformed to ``service.issue_schema``.

    Missing ``source_month`` and ``issue_no`` columns are derived from the file name.
    """
    filename_columns = {
        f"named_{column}": nullif(
            regexp_extract(_FILE_PATH_COLUMN, _FILE_NAME_PATTERN, group), lit("")
        )
        for column, group in (("month", 2), ("issue", 3))
    }
    schema = service.issue_schema.add("named_month", "date").add(
        "named_issue", "integer"
    )
    return read_conformed(spark, list(paths), schema, filename_columns).select(
        *service.schema.names,
        coalesce("source_month", "named_month").alias("source_month"),
        coalesce("named_issue", "issue_no").alias("issue_no"),
    )


def read_months(
    spark: SparkSession, source_dir: str, service: Service, period: Period
) -> DataFrame:
    """Read the latest version of each month in ``period`` using ``read_published_files``.

    Raises ``FileNotFoundError`` if a month has no file.
    """
    latest_files = get_latest_files_by_month(spark, source_dir, service)
    missing = [
        f"{month:%Y-%m}" for month in period.months() if month not in latest_files
    ]
    if missing:
        raise FileNotFoundError(
            f"{source_dir} has no {service.name} file for {', '.join(missing)}"
        )
    return read_published_files(
        spark, (latest_files[month].path for month in period.months()), service
    )
