"""Bronze-level queries over a folder of export tables.

The export tables hold, per row, the CSV text of one export file row, its file
name and when it landed. These queries type, stamp and report on those rows
without writing anything; the write jobs live in :mod:`pumpline.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import BRONZE_READINGS, BRONZE_RUNS, BRONZE_STOPPAGES, DEFAULT_FIELD
from pumpline.functions.filenames import well_from_routed_name
from pumpline.functions.sensors import named, sensor_columns
from pumpline.functions.timeparse import parse_reading_time, parse_run_date
from pumpline.operators import quality
from pumpline.operators.bronze import LoadRun, with_lineage
from pumpline.plans.frames import LakeFrames
from pumpline.sources.exports import load_exports


def bronze_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """``sensor_data``: every reading row with parsed time, double sensors and lineage."""
    return LakeFrames.from_folder(spark, source_dir).bronze_readings


def bronze_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """``equipos``: run rows with parsed start and end, plus lineage."""
    return LakeFrames.from_folder(spark, source_dir).bronze_runs


def bronze_stoppages(spark: SparkSession, source_dir: str) -> DataFrame:
    """``eventos``: stoppage rows with renamed, parsed start and end, plus lineage."""
    return LakeFrames.from_folder(spark, source_dir).bronze_stoppages


def parse_reading_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading time text next to the instant it parses to (null when it does not fit)."""
    readings = load_exports(spark, source_dir, with_ledger=False).readings
    return readings.select(
        "source_file",
        F.col("timestamp").alias("timestamp_text"),
        parse_reading_time(F.col("timestamp")).alias("timestamp"),
    )


def parse_run_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-null run and stoppage date cell with the instant it parses to."""
    e = load_exports(spark, source_dir, with_ledger=False)
    return quality.run_date_cells(e.runs, e.stoppages)


def parse_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and date column: non-null texts and parse failures."""
    e = load_exports(spark, source_dir, with_ledger=False)
    return quality.parse_failures(e.readings, e.runs, e.stoppages)


def well_from_filename(spark: SparkSession, source_dir: str, field: str = DEFAULT_FIELD) -> DataFrame:
    """Per export file and kind, the well id in its name; a name that does not fit fails the query."""
    files = load_exports(spark, source_dir, with_ledger=False).files()
    return files.select(
        "file_name",
        "table_name",
        well_from_routed_name(F.col("file_name"), F.col("table_name"), field).alias("pozo"),
    )


def lineage_stamp(spark: SparkSession, source_dir: str, run: LoadRun | None = None) -> DataFrame:
    """Per file: well, per-file load id, load time and row count.

    The stamp is a function of the file name and the load run, so it is
    computed on the per-file counts rather than on every row.
    """
    run = run or LoadRun()
    files = load_exports(spark, source_dir, with_ledger=False).files()
    parts = []
    for table_name in (BRONZE_READINGS, BRONZE_RUNS, BRONZE_STOPPAGES):
        one = files.where(F.col("table_name") == table_name).withColumnRenamed("file_name", "source_file")
        parts.append(with_lineage(one, table_name, run))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("source_file", "pozo", "id_ingestion", "ingestion_timestamp", "rows")


def ingest_file_report(spark: SparkSession, source_dir: str, field: str = DEFAULT_FIELD) -> DataFrame:
    """Per export file: rows, rows with an unusable main time, and the time range covered."""
    e = load_exports(spark, source_dir, with_ledger=False)
    reports = (
        quality.file_report(e.readings, BRONZE_READINGS, parse_reading_time(F.col("timestamp")))
        .unionByName(quality.file_report(e.runs, BRONZE_RUNS, parse_run_date(F.col("fecha_entrada_operacion"))))
        .unionByName(quality.file_report(e.stoppages, BRONZE_STOPPAGES, parse_run_date(F.col("fecha_paro"))))
    )
    return reports.select(
        "file_name",
        "table_name",
        well_from_routed_name(F.col("file_name"), F.col("table_name"), field).alias("pozo"),
        F.col("rows").cast("long"),
        F.col("null_times").cast("long"),
        "first_time",
        "last_time",
    )


def new_files_to_ingest(
    spark: SparkSession, source_dir: str, run_time: dt.datetime | str | None = None
) -> DataFrame:
    """Export files present by ``run_time`` whose exact name is not in the ledger."""
    e = load_exports(spark, source_dir).landed_by(run_time)
    files = e.files()
    ledger = e.ledger.select("file_name")
    return files.join(ledger, "file_name", "left_anti").select("file_name", "first_landed_at")


def duplicate_reading_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instants where a well has more than one reading, split into exact repeats and conflicts."""
    return quality.duplicate_reading_times(LakeFrames.from_folder(spark, source_dir).bronze_readings)


def file_header_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading files grouped by the CSV header their export carries.

    A file's header is ``timestamp`` plus the sensors non-null (NaN included) in
    at least one of its rows, in column order. One aggregate per file, then one
    per header.
    """
    readings = load_exports(spark, source_dir, with_ledger=False).readings
    sensors = sensor_columns(readings)
    per_file = readings.groupBy("source_file").agg(*[F.count(named(s)).alias(s) for s in sensors])
    names = F.array(F.lit("timestamp"), *[F.when(named(s) > 0, F.lit(s)) for s in sensors])
    headers = per_file.select(
        "source_file", F.array_join(F.filter(names, lambda x: x.isNotNull()), ",").alias("header")
    )
    return headers.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_list("source_file")).alias("files")
    )
