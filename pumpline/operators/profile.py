"""Profiles of runs and series: status, latest run per well, run counts, sensor catalog and coverage.

Everything here is an aggregate keyed by well or series, so Spark combines it
map-side before the shuffle and a hot well never concentrates rows in a task.
The latest run per well is a ``max`` over an ordering struct rather than a
ranked window for the same reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpline.config import DEFAULT_MIN_VALID_SHARE
from pumpline.functions.sensors import named, sensor_columns
from pumpline.sources.exports import as_instant


def equipment_status(runs: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Each run row with ``estado_equipo``: ``activo`` when its end is null or after ``as_of``.

    The comparison is strict, so an end equal to ``as_of`` is ``inactivo``; the
    start is ignored. ``as_of`` defaults to the query's current time.
    """
    now = as_instant(as_of) if as_of is not None else F.current_timestamp()
    end = F.col("fecha_salida_operacion")
    status = F.when(end.isNull() | (end > now), F.lit("activo")).otherwise(F.lit("inactivo"))
    return runs.select(
        "pozo",
        "numero_equipo",
        "modelo_bomba",
        "marca_bomba",
        "modelo_motor",
        "fecha_entrada_operacion",
        "fecha_salida_operacion",
        status.alias("estado_equipo"),
    )


def latest_run_per_well(status: DataFrame) -> DataFrame:
    """Per well, the run with the latest start (a null start counts as latest).

    Ties go to the highest run number, a null number lowest.
    """
    start, run = F.col("fecha_entrada_operacion"), F.col("numero_equipo")
    best = F.max(
        F.struct(
            start.isNull().alias("k1"),
            start.alias("k2"),
            run.isNotNull().alias("k3"),
            run.alias("numero_equipo"),
            start.alias("fecha_entrada"),
            F.col("fecha_salida_operacion").alias("ultima_salida"),
            F.col("estado_equipo").alias("estado_actual"),
        )
    )
    picked = status.groupBy("pozo").agg(best.alias("_best"))
    return picked.select(
        "pozo",
        "_best.numero_equipo",
        "_best.fecha_entrada",
        "_best.ultima_salida",
        "_best.estado_actual",
    )


def run_count_per_well(runs: DataFrame) -> DataFrame:
    """Distinct run numbers per well, a null number counting as one more value."""
    agg = runs.groupBy("pozo").agg(
        F.count_distinct("numero_equipo").alias("_n"),
        F.max(F.col("numero_equipo").isNull().cast("long")).alias("_null"),
    )
    return agg.select("pozo", (F.col("_n") + F.col("_null")).cast("long").alias("cantidad_equipos"))


def well_summary(runs: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """``pozos_silver``: latest run's start, end and status, and the run count, per well with runs."""
    latest = latest_run_per_well(equipment_status(runs, as_of))
    counts = run_count_per_well(runs)
    return latest.join(counts, "pozo", "left").select(
        "pozo", "fecha_entrada", "ultima_salida", "estado_actual", "cantidad_equipos"
    )


def sensor_catalog(lecturas: DataFrame) -> DataFrame:
    """``sensor_coverage_silver``: every sensor name for every well-run in the resampled readings."""
    series = lecturas.select("pozo", "numero_equipo").distinct()
    names = F.array(*[F.lit(s) for s in sensor_columns(lecturas)])
    return series.select("pozo", "numero_equipo", F.explode(names).alias("sensor"))


def round3(ratio: Column) -> Column:
    """Round a ratio to 3 decimals, halves away from zero on the scaled double."""
    return F.round(ratio * F.lit(1000.0)) / F.lit(1000.0)


def sensor_coverage(lecturas: DataFrame) -> DataFrame:
    """Per series and sensor: rows, non-null values (NaN counts) and their rounded share.

    One wide aggregate over a single scan, then an unpivot of the counts.
    """
    sensors = [named(s) for s in sensor_columns(lecturas)]
    wide = lecturas.groupBy("pozo", "numero_equipo").agg(
        F.count(F.lit(1)).alias("total_registros"),
        *[F.count(named(s)).alias(s) for s in sensor_columns(lecturas)],
    )
    long = wide.unpivot(
        ["pozo", "numero_equipo", "total_registros"], sensors, "sensor", "registros_validos"
    )
    return long.select(
        "pozo",
        "numero_equipo",
        "sensor",
        "total_registros",
        F.col("registros_validos").cast("long").alias("registros_validos"),
        round3(F.col("registros_validos") / F.col("total_registros")).alias("porcentaje_valido"),
    )


def coverage_valid(coverage: DataFrame, min_share: float = DEFAULT_MIN_VALID_SHARE) -> DataFrame:
    """``sensor_cobertura_real``: coverage rows whose rounded share reaches ``min_share``."""
    return coverage.where(F.col("porcentaje_valido") >= F.lit(float(min_share)))


def catalog_without_data(coverage: DataFrame) -> DataFrame:
    """Catalog entries whose sensor never has a value in its series.

    The catalog and the coverage list the same (series, sensor) pairs, since
    both come from the resampled readings, so these are the coverage rows
    with no valid value.
    """
    return coverage.where(F.col("registros_validos") == 0).select("pozo", "numero_equipo", "sensor")
