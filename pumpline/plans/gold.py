"""Gold queries over a folder of export tables: coverage and daily documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpline.config import DEFAULT_MIN_VALID_SHARE, DEFAULT_TZ
from pumpline.operators import documents
from pumpline.plans.frames import LakeFrames


def sensor_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per well, run and sensor: rows, valid values and their rounded share."""
    return LakeFrames.from_folder(spark, source_dir).coverage


def sensor_coverage_valid(
    spark: SparkSession, source_dir: str, min_share: float = DEFAULT_MIN_VALID_SHARE
) -> DataFrame:
    """``sensor_cobertura_real``: sensors whose rounded valid share reaches ``min_share``."""
    return LakeFrames.from_folder(spark, source_dir, min_share=min_share).coverage_valid


def readings_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resampled readings unpivoted to one row per time and sensor, nulls kept."""
    return documents.readings_long(LakeFrames.from_folder(spark, source_dir).lecturas)


def valid_sensor_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long readings of sensors that passed the coverage threshold."""
    return LakeFrames.from_folder(spark, source_dir).valid_long


def reading_lines(spark: SparkSession, source_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each valid long reading rendered as one document line."""
    return documents.reading_lines(LakeFrames.from_folder(spark, source_dir, tz=tz).valid_long, tz)


def daily_chunks(spark: SparkSession, source_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """``document_chunks``: one text document per well, run and local day."""
    return LakeFrames.from_folder(spark, source_dir, tz=tz).daily_chunks
