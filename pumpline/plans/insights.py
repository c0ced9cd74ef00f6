"""Queries that build on the lake's tables: pump life, monthly KPIs, chunk search and stoppage risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pumpline.config import DEFAULT_TZ
from pumpline.operators import kpis, retrieval, stoppage_audit, stoppage_risk, warning_signs
from pumpline.plans.frames import LakeFrames
from pumpline.plans.refresh import fresh_lake
from pumpline.session import stored
from pumpline.sources.exports import load_exports, table_path
from pumpline.sources.tables import even_tasks


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def pump_run_life(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """How long installed pumps last, by model, counting those still running fairly."""
    as_of = as_of or _now()
    return kpis.pump_run_life(LakeFrames.from_folder(spark, source_dir, as_of=as_of).equipment_status, as_of)


def well_monthly_kpis(
    spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None, tz: str = DEFAULT_TZ
) -> DataFrame:
    """The gold table of each well's hours, availability and unscheduled stops per month, as written."""
    as_of = as_of or _now()
    frames = LakeFrames.from_folder(spark, source_dir, as_of=as_of)
    lake = fresh_lake(spark, "kpis")
    table = kpis.well_monthly_kpis(frames.equipment_status, frames.stoppages_in_runs, as_of, tz)
    lake.replace_table("gold", "well_monthly_kpis", table)
    lake.register("gold", "well_monthly_kpis")
    return lake.read("gold", "well_monthly_kpis")


def _daily_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily chunks, stored once in a few large files: searching reads them several times, but never by series."""
    chunks = LakeFrames(load_exports(spark, source_dir, with_ledger=False)).daily_chunks
    with even_tasks(spark):
        return stored(chunks, "daily-chunks")


def chunk_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """A vector for every daily chunk."""
    return retrieval.chunk_embeddings(_daily_chunks(spark, source_dir))


def chunk_retrieval(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily chunks that best answer each of the operators' questions."""
    questions = spark.read.parquet(table_path(source_dir, "operator_questions"))
    return retrieval.chunk_retrieval(_daily_chunks(spark, source_dir), questions)


def stoppage_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The risk of an unscheduled stoppage for closely watched wells, every 12 hours."""
    readings = spark.read.parquet(table_path(source_dir, "watch_readings"))
    stoppages = spark.read.parquet(table_path(source_dir, "watch_stoppages"))
    return stoppage_risk.stoppage_risk(readings, stoppages)


def stoppage_log_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops nobody logged, logged stops during which the pump ran, and when each pump ran again."""
    frames = LakeFrames.from_folder(spark, source_dir)
    stoppages = frames.bronze_stoppages.select("pozo", "fecha_inicio")
    return stoppage_audit.stoppage_log_audit(frames.bronze_readings, stoppages)


def stoppage_warning_signs(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each sensor leaves its normal level in the 72 hours before unscheduled stoppages, by cause."""
    readings = spark.read.parquet(table_path(source_dir, "watch_readings"))
    stoppages = spark.read.parquet(table_path(source_dir, "watch_stoppages"))
    return warning_signs.warning_signs(readings, stoppages)
