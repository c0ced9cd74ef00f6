"""Silver queries over a folder of export tables.

Each function takes a Spark session and the folder holding the export tables
(``well_readings``, ``pump_runs``, ``pump_stoppages``, ``ingest_ledger`` as
Parquet) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pumpline.operators import intervals, profile, timeseries
from pumpline.plans.frames import LakeFrames


def readings_in_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings paired with each run of their well whose operating period covers them."""
    return LakeFrames.from_folder(spark, source_dir).readings_in_runs


def readings_outside_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per well, readings lost because no run covers their time."""
    f = LakeFrames.from_folder(spark, source_dir)
    return intervals.readings_outside_runs(f.bronze_readings, f.bronze_runs)


def series_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series: readings count, time range, grid slots, and whether it is resampled."""
    return timeseries.series_bounds(LakeFrames.from_folder(spark, source_dir).readings_in_runs)


def readings_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each series on its 10-minute grid, off-grid readings discarded, no filling."""
    return timeseries.readings_grid(LakeFrames.from_folder(spark, source_dir).readings_in_runs)


def off_grid_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per resampled series, readings the grid discards."""
    return timeseries.off_grid_counts(LakeFrames.from_folder(spark, source_dir).readings_in_runs)


def interpolated_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """``lecturas_silver``: resampled series with interior gaps filled linearly."""
    return LakeFrames.from_folder(spark, source_dir).lecturas


def sensor_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """``sensor_coverage_silver``: every sensor for every resampled well-run."""
    return LakeFrames.from_folder(spark, source_dir).sensor_catalog


def catalog_without_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog entries for sensors a well-run never reported."""
    return profile.catalog_without_data(LakeFrames.from_folder(spark, source_dir).coverage)


def equipment_status(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """``equipos_silver``: each run with its status as of ``as_of`` (default now)."""
    return LakeFrames.from_folder(spark, source_dir, as_of=as_of).equipment_status


def latest_run_per_well(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Each well's most recently started run with its start, end and status."""
    return profile.latest_run_per_well(LakeFrames.from_folder(spark, source_dir, as_of=as_of).equipment_status)


def run_count_per_well(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct runs per well, a null run number counting once."""
    return profile.run_count_per_well(LakeFrames.from_folder(spark, source_dir).bronze_runs)


def well_summary(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """``pozos_silver``: latest run and run count per well."""
    return LakeFrames.from_folder(spark, source_dir, as_of=as_of).well_summary


def overlapping_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of runs of one well whose operating periods intersect."""
    return intervals.overlapping_runs(LakeFrames.from_folder(spark, source_dir).bronze_runs)


def stoppages_standardized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stoppages with categories renamed to event type and description."""
    return LakeFrames.from_folder(spark, source_dir).stoppages_standardized


def stoppages_in_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """``eventos_silver``: each stoppage with the run that wholly contains it."""
    return LakeFrames.from_folder(spark, source_dir).stoppages_in_runs


def stoppages_outside_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stoppages dropped from ``eventos_silver``, with the reason."""
    f = LakeFrames.from_folder(spark, source_dir)
    return intervals.stoppages_outside_runs(f.stoppages_standardized, f.bronze_runs)
