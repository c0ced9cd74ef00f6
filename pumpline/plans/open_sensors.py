"""Refresh from readings exports whose sensors aren't known ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import BRONZE_READINGS, BRONZE_RUNS, DEFAULT_MIN_VALID_SHARE, DEFAULT_TZ, EXPORT_STOPPAGES
from pumpline.operators.bronze import LoadRun
from pumpline.plans import jobs
from pumpline.plans.refresh import fresh_lake
from pumpline.session import stored
from pumpline.sources.csv_files import csv_records, refused_files, typed_readings
from pumpline.sources.exports import DATE_TEXTS, Exports, table_path
from pumpline.sources.tables import Lake


def refresh_from_files(
    lake: Lake, files: DataFrame, runs: DataFrame, tz: str = DEFAULT_TZ, min_share: float = DEFAULT_MIN_VALID_SHARE
) -> DataFrame:
    """Take CSV files (``file_name, landed_at, content``) through bronze, silver and gold of ``lake``.

    A file with a sensor cell that is no number is refused whole and listed,
    with the offending columns, in the bronze table ``refused_files``. The
    accepted files' sensors, in byte order, are the columns of all readings
    tables. Returns the daily chunks.
    """
    records = stored(csv_records(files), "csv-records")  # refused files too, so not in the lake
    lake.replace_table("bronze", "refused_files", refused_files(records))
    lake.register("bronze", "refused_files")
    refused = lake.read("bronze", "refused_files").select(F.col("file_name").alias("source_file"))
    readings = typed_readings(records.join(refused, "source_file", "left_anti"))

    dates, _ = DATE_TEXTS[EXPORT_STOPPAGES]
    no_stoppages = runs.limit(0).select("source_file", "landed_at", *[F.lit(None).cast("string").alias(c) for c in dates])
    plan = jobs.plan_ingest(lake, Exports(readings, runs, no_stoppages, None), refresh=True)
    jobs.write_bronze(lake, plan, LoadRun(), tables=(BRONZE_READINGS, BRONZE_RUNS))
    jobs.write_lecturas(lake, jobs.read_bronze_readings(lake), lake.read("bronze", BRONZE_RUNS))
    jobs.write_coverage(lake, min_share)
    jobs.write_chunks(lake, tz)
    return jobs.read_chunks(lake)


def open_sensor_refresh(
    spark: SparkSession, source_dir: str, tz: str = DEFAULT_TZ, min_share: float = DEFAULT_MIN_VALID_SHARE
) -> DataFrame:
    """Daily chunks of the exports in ``export_files``, with every sensor their headers name."""
    files = spark.read.parquet(table_path(source_dir, "export_files"))
    runs = spark.read.parquet(table_path(source_dir, "pump_runs"))
    return refresh_from_files(fresh_lake(spark, "open_sensors"), files, runs, tz, min_share)
