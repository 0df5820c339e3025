"""Recreate a dataset's source files so that history can be replayed through the file-based jobs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit

from tripmill.functions.clock import period_label
from tripmill.schemas import Service
from tripmill.session import run_concurrently
from tripmill.sinks.layout import parquet_writer, short_scans
from tripmill.sinks.scratch import new_scratch_path
from tripmill.sources import files
from tripmill.sources.dataset import ZONE_CSV, read_table, reissue_path, table_path
from tripmill.sources.monthly import file_path
from tripmill.sources.parquet import read_with_stored_types


def replay_monthly_files(spark: SparkSession, data_dir: str, *services: Service) -> str:
    """Publish the services' original files to a new scratch directory and return its path."""
    output_dir = new_scratch_path(spark, "published")
    label = period_label("source_month", "yyyy-MM")

    def publish(service: Service) -> None:
        _publish(spark, table_path(data_dir, service.table), output_dir, service, label)

    run_concurrently(spark, publish, services)
    return output_dir


def replay_reissues(
    spark: SparkSession, data_dir: str, output_dir: str, *services: Service
) -> None:
    """Publish the services' reissued files to ``output_dir``, preserving their stored types."""
    label = concat(period_label("source_month", "yyyy-MM"), lit("_issue"), "issue_no")

    def publish(service: Service) -> None:
        _publish(spark, reissue_path(data_dir, service), output_dir, service, label)

    run_concurrently(spark, publish, services)


def replay_zone_file(spark: SparkSession, data_dir: str) -> str:
    """Publish the downloaded zone file to a new scratch directory and return the file's path."""
    path = f"{new_scratch_path(spark, 'published')}/zone_lookup.csv"
    lines = read_table(spark, data_dir, ZONE_CSV).orderBy("line_no").select("line_text")
    lines.write.text(path, lineSep="\r\n")
    return path


def _publish(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    service: Service,
    label: Column,
) -> None:
    """Write one file per label, or a directory of part files if its rows span multiple tasks."""
    df = read_with_stored_types(spark, input_path, service.file_schema).withColumn(
        "label", label
    )
    with files.temporary_folder(spark, output_dir) as temp_dir:
        with short_scans(spark):
            parquet_writer(df).save(temp_dir, mode="append", partitionBy="label")
        for partition_dir in files.glob(spark, f"{temp_dir}/label=*"):
            first_part, *other_parts = files.glob(spark, f"{partition_dir}/part-*")
            if other_parts:
                files.touch(spark, f"{partition_dir}/_SUCCESS")
            target_path = file_path(
                output_dir, service, partition_dir.rpartition("=")[2]
            )
            files.rename(
                spark, partition_dir if other_parts else first_part, target_path
            )
