"""Streaming source for incoming monthly files, with helpers for exactly-once processing.

Structured Streaming tracks which files are new, but only yields their paths. The files are then
processed in month order, in batches of whole months, so batching doesn't depend on part file counts
or modification times. Each file is read using its own stored schema.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripmill.functions.clock import month_index
from tripmill.operators.rows import union_all
from tripmill.plans.staging import meter_records
from tripmill.schemas import TAXI_SERVICES, Service
from tripmill.sources import files
from tripmill.sources.monthly import (
    PublishedFile,
    file_pattern,
    month_from_label,
    read_published_files,
)

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"
_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"
_MAX_BATCHES_PER_RUN = 1_000_000


@dataclass(frozen=True)
class Batch:
    """A batch of new files or part files. Batch numbers increase monotonically."""

    spark: SparkSession
    number: int = -1
    paths: Sequence[str] = ()
    ends_run: bool = True

    def rows(self, service: Service) -> DataFrame:
        """Read a service's rows in this batch, with the declared columns and ``source_month``."""
        service_paths = (
            path for path in self.paths if PublishedFile.at(path).table == service.table
        )
        return read_published_files(self.spark, service_paths, service).drop("issue_no")

    def records(self) -> DataFrame:
        """Read both taxi services' rows as meter records with ``source_month``."""
        return union_all(
            meter_records(self.rows(s), s, "source_month") for s in TAXI_SERVICES
        )


@dataclass(frozen=True)
class FileStream:
    """A stream of the services' files in ``source``, checkpointed in ``folder``.

    Each batch covers at most ``files_per_batch`` months, defaulting to the smallest value among the
    services. With ``in_order``, a file for a month earlier than the latest one processed raises an
    error, and the job is blocked until that file is removed.
    """

    spark: SparkSession
    source: str
    folder: str
    services: Sequence[Service]
    files_per_batch: int | None = None
    with_reissues: bool = False
    in_order: bool = False

    def consume(self, process_batch: Callable[[Batch], None]) -> None:
        """Call ``process_batch`` on each batch of new files, replaying the last after a failure."""
        file_stream = self.spark.readStream.schema(_FILE_COLUMNS).load(
            file_pattern(self.source, self.services, self.with_reissues),
            format="binaryFile",
            maxFileAge=_MAX_FILE_AGE,
        )
        writer = file_stream.select("path").writeStream
        run_to_completion(
            writer.foreachBatch(
                lambda df, run_id: self._take(df, run_id, process_batch)
            ),
            self.folder,
        )

    def _take(
        self, new_files: DataFrame, run_id: int, process_batch: Callable[[Batch], None]
    ) -> None:
        """Split one run's files into batches and process them in month order.

        A marker file records each batch's last month before the batch starts. A retried run resumes
        from the last started batch, using the same batch boundaries.
        """
        paths_by_month = defaultdict(list)
        for (path,) in new_files.collect():
            paths_by_month[PublishedFile.at(path).month].append(path)
        marker_dir = f"{self.folder}/batches"
        if self.in_order and paths_by_month:
            self._require_order(min(paths_by_month), run_id, marker_dir)

        started_ends = list(
            map(month_from_label, files.glob(self.spark, f"{marker_dir}/{run_id}_*"))
        )
        pending_months = sorted(
            month
            for month in paths_by_month
            if month > max(started_ends, default=date.min)
        )
        size = self.files_per_batch or min(
            service.files_per_batch for service in self.services
        )
        batch_ends = started_ends + [
            pending_months[i : i + size][-1]
            for i in range(0, len(pending_months), size)
        ]
        batches = list(enumerate(itertools.pairwise([date.min, *batch_ends])))
        for index, (prev_end, end) in batches[max(len(started_ends) - 1, 0) :]:
            files.touch(self.spark, f"{marker_dir}/{run_id}_{end.isoformat()[:7]}")
            batch_paths = sorted(
                path
                for m in paths_by_month
                if prev_end < m <= end
                for path in paths_by_month[m]
            )
            process_batch(
                Batch(
                    self.spark,
                    run_id * _MAX_BATCHES_PER_RUN + index,
                    batch_paths,
                    end == batch_ends[-1],
                )
            )

    def _require_order(
        self, earliest_month: date, run_id: int, marker_dir: str
    ) -> None:
        for marker in files.glob(self.spark, f"{marker_dir}/*"):
            marker_run_id, _, label = marker.rpartition("/")[2].partition("_")
            if int(marker_run_id) < run_id and earliest_month < month_from_label(label):
                raise RuntimeError(
                    f"the file of {earliest_month:%Y-%m} came out of month order, after that of {label}: "
                    "withdraw it, or run the job in a new folder"
                )


def is_on_time(service: Service) -> Column:
    """Return whether a row's pickup falls in its source month or the previous month."""
    return (month_index("source_month") - month_index(service.pickup)).between(0, 1)


def run_to_completion(writer: DataStreamWriter, job_dir: str) -> None:
    """Run a streaming query on all available data, checkpointing under ``job_dir``."""
    writer.option("checkpointLocation", f"{job_dir}/checkpoint")
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
