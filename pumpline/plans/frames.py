"""Lazy frames of every layer, derived from the export tables in one place.

``LakeFrames`` wires the operators together exactly as the daily jobs do, but
without writing anything: each property is a lazy DataFrame, so a query that
asks for ``daily_chunks`` gets one Catalyst plan from the export scans to the
chunks, with pruning and pushdown across every step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pumpline.config import DEFAULT_MIN_VALID_SHARE, DEFAULT_TZ
from pumpline.operators import bronze, documents, intervals, profile, timeseries
from pumpline.session import stored
from pumpline.sources.exports import Exports, load_exports


@dataclass
class LakeFrames:
    exports: Exports
    run: bronze.LoadRun = field(default_factory=bronze.LoadRun)
    tz: str = DEFAULT_TZ
    as_of: dt.datetime | str | None = None
    min_share: float = DEFAULT_MIN_VALID_SHARE

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "LakeFrames":
        return cls(load_exports(spark, folder), **kwargs)

    # Bronze
    @cached_property
    def bronze_readings(self) -> DataFrame:
        return bronze.bronze_readings(self.exports.readings, self.run)

    @cached_property
    def bronze_runs(self) -> DataFrame:
        return bronze.bronze_runs(self.exports.runs, self.run)

    @cached_property
    def bronze_stoppages(self) -> DataFrame:
        return bronze.bronze_stoppages(self.exports.stoppages, self.run)

    # Silver
    @cached_property
    def readings_in_runs(self) -> DataFrame:
        return intervals.readings_in_runs(self.bronze_readings, self.bronze_runs)

    @cached_property
    def lecturas(self) -> DataFrame:
        return timeseries.interpolate(self.readings_in_runs)

    @cached_property
    def equipment_status(self) -> DataFrame:
        return profile.equipment_status(self.bronze_runs, self.as_of)

    @cached_property
    def stoppages_standardized(self) -> DataFrame:
        return intervals.standardize_stoppages(self.bronze_stoppages)

    @cached_property
    def stoppages_in_runs(self) -> DataFrame:
        return intervals.stoppages_in_runs(self.stoppages_standardized, self.bronze_runs)

    @cached_property
    def well_summary(self) -> DataFrame:
        return profile.well_summary(self.bronze_runs, self.as_of)

    @cached_property
    def sensor_catalog(self) -> DataFrame:
        return profile.sensor_catalog(self.lecturas)

    @cached_property
    def lecturas_stored(self) -> DataFrame:
        """The silver readings stored in the shared folder, for plans that read them twice.

        Gold reads the readings once for coverage and again for the chunks;
        materializing them once (as the daily jobs do with the written table)
        keeps the resampling from running twice.
        """
        return stored(self.lecturas, "lecturas")

    # Gold
    @cached_property
    def coverage(self) -> DataFrame:
        return profile.sensor_coverage(self.lecturas)

    @cached_property
    def coverage_valid(self) -> DataFrame:
        return profile.coverage_valid(self.coverage, self.min_share)

    @cached_property
    def stored_coverage_valid(self) -> DataFrame:
        return profile.coverage_valid(profile.sensor_coverage(self.lecturas_stored), self.min_share)

    @cached_property
    def valid_long(self) -> DataFrame:
        return documents.valid_sensor_readings(self.lecturas_stored, self.stored_coverage_valid)

    @cached_property
    def daily_chunks(self) -> DataFrame:
        return documents.chunks_of_readings(self.lecturas_stored, self.stored_coverage_valid, self.tz)
