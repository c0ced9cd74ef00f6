"""Bring silver and gold up to date after late rows, recomputing only what they change.

Late readings change the series (well and run) that they fall into, late run
rows the series that they describe. Only those series are resampled, and only
their partitions replaced. Of their daily chunks, only those whose lines changed
are rendered again; the rest of a replaced partition is carried over as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.config import BRONZE_RUNS, DEFAULT_MIN_VALID_SHARE, DEFAULT_TZ
from pumpline.functions.localtime import local_day
from pumpline.functions.sensors import named
from pumpline.operators import bronze, documents, intervals, profile, timeseries
from pumpline.plans import jobs
from pumpline.session import stored
from pumpline.sources.exports import Exports
from pumpline.sources.tables import Lake, with_keys

SERIES = ("pozo", "numero_equipo")
CHUNK = (*SERIES, "fecha")


def touched_series(lake: Lake, late: Exports) -> DataFrame:
    """Series that the late export rows change; bronze must hold those rows already."""
    run = bronze.LoadRun()
    readings = intervals.readings_in_runs(bronze.bronze_readings(late.readings, run), lake.read("bronze", BRONZE_RUNS))
    runs = bronze.bronze_runs(late.runs, run)
    return stored(readings.select(*SERIES).union(runs.select(*SERIES)).distinct(), "touched-series")


def update_silver(lake: Lake, series: DataFrame, as_of: dt.datetime | str | None = None) -> None:
    """Resample ``series`` from all of bronze, then rebuild the small silver tables."""
    readings, runs, _ = jobs.read_bronze(lake)
    lecturas = timeseries.interpolate(intervals.readings_in_runs(readings, with_keys(runs, series)))
    lake.replace_partitions("silver", "lecturas_silver", lecturas, series, gathered=True)
    jobs.write_series_and_runs(lake, as_of)


def chunk_marks(lake: Lake, series: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Marks of the daily chunks that the written silver readings and coverage give for ``series``."""
    lecturas = with_keys(jobs.read_lecturas(lake), series)
    return stored(documents.chunk_marks(documents.valid_sensor_readings(lecturas, jobs.read_gold_cobertura(lake)), tz), "marks")


def update_gold(
    lake: Lake, series: DataFrame, before: DataFrame, tz: str = DEFAULT_TZ, min_share: float = DEFAULT_MIN_VALID_SHARE
) -> DataFrame:
    """Coverage of ``series``, then the chunks whose marks differ from those ``before`` the silver update.

    A sensor that crosses the coverage threshold changes every day of its
    series. Returns the changed days: ``pozo, numero_equipo, fecha``.
    """
    lecturas = jobs.read_lecturas(lake)
    coverage = profile.coverage_valid(profile.sensor_coverage(with_keys(lecturas, series)), min_share)
    others = with_keys(jobs.read_gold_cobertura(lake), series, "left_anti")
    lake.replace_table("gold", "sensor_cobertura_real", stored(others.unionByName(coverage), "coverage"))
    lake.register("gold", "sensor_cobertura_real")

    both = before.unionByName(chunk_marks(lake, series, tz))
    same = both.groupBy(*CHUNK, "lines", "hashes").count().where("count = 2")
    changed = stored(both.join(same, list(CHUNK), "left_anti").select(*CHUNK).distinct(), "changed-chunks")

    days = lecturas.withColumn("fecha", local_day(F.col("timestamp"), tz)).join(changed, list(CHUNK), "left_semi")
    rendered = documents.chunks_of_readings(days.select(*map(named, lecturas.columns)), jobs.read_gold_cobertura(lake), tz)
    replaced = changed.select(*SERIES).distinct()
    kept = jobs.read_chunks(lake).join(replaced, list(SERIES), "left_semi").join(changed, list(CHUNK), "left_anti")
    chunks = kept.select("id", "content", *CHUNK).unionByName(rendered)
    lake.replace_partitions("gold", "document_chunks", stored(chunks, "chunks"), replaced)
    return changed
