"""Gold documents: long readings, valid sensors, text lines and daily chunks.

A daily chunk is one text document per well, run and local day, made of one
line per valid sensor reading, e.g. ``2022-11-01 00:10 | frecuencia: 55.125``.
Its id is ``pozo-run-YYYYMMDD``. Days and wall-clock text follow an explicit
zone, never the session's.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.config import DEFAULT_TZ
from pumpline.functions.localtime import compact_day, local_day, local_minute_text
from pumpline.functions.numtext import number_texts, value_text
from pumpline.functions.sensors import named, sensor_columns

# Python workers may not have this package on their path: ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def readings_long(lecturas: DataFrame) -> DataFrame:
    """One row per reading and sensor column, nulls kept: ``pozo, numero_equipo, timestamp, sensor, valor``."""
    return lecturas.unpivot(
        ["pozo", "numero_equipo", "timestamp"], [named(s) for s in sensor_columns(lecturas)], "sensor", "valor"
    ).select("pozo", "numero_equipo", "timestamp", "sensor", "valor")


def valid_sensor_readings(lecturas: DataFrame, valid: DataFrame) -> DataFrame:
    """Long readings whose (pozo, numero_equipo, sensor) passed the coverage threshold.

    Instead of unpivoting every sensor and then semi-joining (a shuffle of ten
    rows per reading), each wide reading row meets its series' set of valid
    sensors (at most one short array per series) and only those sensors are
    unpivoted. Equality on the run number means a null run never matches.
    """
    valid_sets = valid.groupBy("pozo", "numero_equipo").agg(F.collect_set("sensor").alias("_valid"))
    joined = lecturas.join(valid_sets, ["pozo", "numero_equipo"], "inner")
    cells = F.array(*[F.struct(F.lit(s).alias("sensor"), named(s).alias("valor")) for s in sensor_columns(lecturas)])
    kept = F.filter(cells, lambda c: F.array_contains(F.col("_valid"), c["sensor"]))
    return joined.select("pozo", "numero_equipo", "timestamp", F.explode(kept).alias("_c")).select(
        "pozo", "numero_equipo", "timestamp", "_c.sensor", "_c.valor"
    )


def _with_line(valid_long: DataFrame, tz: str) -> DataFrame:
    line = F.concat(
        local_minute_text(F.col("timestamp"), tz),
        F.lit(" | "),
        F.col("sensor"),
        F.lit(": "),
        value_text(F.col("valor")),
    )
    return valid_long.withColumn("line", line)


def reading_lines(valid_long: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each valid long reading as one document line: local time, sensor and value text."""
    return _with_line(valid_long, tz).select("pozo", "numero_equipo", "timestamp", "sensor", "line")


def chunk_marks(valid_long: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Number and hash sum of each daily chunk's readings: equal marks mean equal lines.

    Unlike the chunks themselves, the marks are combined before the shuffle.
    """
    # The hash takes -0.0 for 0.0, but their lines differ. Hashing every value's text would take far longer.
    line = F.xxhash64("timestamp", "sensor", "valor", F.when(F.col("valor") == 0, F.col("valor").cast("string")))
    return valid_long.groupBy("pozo", "numero_equipo", local_day(F.col("timestamp"), tz).alias("fecha")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line.cast("decimal(20,0)")).alias("hashes")
    )


def _documents(rows: pa.Table, at: np.ndarray, places: np.ndarray, sensors: list[str], values: pa.Array) -> pa.Table:
    """One text for each day of ``rows``. A cell has its row ``at``, its place in the sorted ``sensors`` and its value."""
    days, times = rows["_day"].to_numpy()[at], rows["_t"].to_numpy()[at]
    keys = (places, times, days)
    order = np.lexsort(keys)
    if np.logical_and.reduce([np.diff(k[order]) == 0 for k in keys]).any():  # only then do values decide
        numbers, absent = (x.to_numpy(zero_copy_only=False) for x in (values, values.is_null()))
        order = np.lexsort((~np.signbit(numbers), numbers, absent, *keys))
    heads = rows["_head"].combine_chunks().take(pa.array(at[order]))
    names = pa.array([f"{s}: " for s in sensors], pa.string()).take(pa.array(places[order]))
    lines = pc.binary_join_element_wise(heads, names, number_texts(values.take(pa.array(order))), "")
    starts = np.flatnonzero(np.diff(days[order], prepend=days[order[0]] - 1))
    by_day = pa.ListArray.from_arrays(pa.array([*starts, len(order)], pa.int32()), lines)
    first = rows.take(pa.array(at[order[starts]])).select(["pozo", "numero_equipo", "fecha"])
    return first.append_column("content", pc.binary_join(by_day, "\n"))


def _chunks(rows: DataFrame, tz: str, cells: Callable[[pa.Table], tuple]) -> DataFrame:
    """One document per series and local day of ``rows``; ``cells`` lists what some rows hold, see ``_documents``.

    Rows are gathered as numbers, each year of a series in one task, and become text there, month by month.
    So the documents of a series lie together, and can be written without gathering their text.
    """
    year = F.year(local_day(F.col("timestamp"), tz))
    gathered = rows.withColumn("_year", year).repartition("pozo", "numero_equipo", "_year")
    day = local_day(F.col("timestamp"), tz)
    dated = gathered.select(
        "*",
        day.alias("fecha"),
        F.month(day).alias("_month"),
        F.unix_date(day).alias("_day"),
        F.unix_micros("timestamp").alias("_t"),
        F.concat(local_minute_text(F.col("timestamp"), tz), F.lit(" | ")).alias("_head"),
    ).drop("timestamp")
    run = rows.schema["numero_equipo"].dataType.simpleString()
    chunks = dated.groupBy("pozo", "numero_equipo", "_year", "_month").applyInArrow(
        lambda month: _documents(month, *cells(month)), f"pozo string, numero_equipo {run}, fecha date, content string"
    )
    return chunks.select(
        F.concat(
            F.col("pozo"), F.lit("-"), F.col("numero_equipo").cast("string"), F.lit("-"), compact_day(F.col("fecha"))
        ).alias("id"),
        "content",
        "pozo",
        "numero_equipo",
        "fecha",
    )


def daily_chunks(valid_long: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``document_chunks``: lines per well, run and local day, joined by newlines.

    Lines are ordered by time, then sensor name (byte order), then value with
    nulls last. A group holds one month of one series (some ten thousand
    lines), so collecting it stays bounded however large a well is.
    """

    def cells(rows: pa.Table) -> tuple:
        found = rows["sensor"].to_pylist()
        sensors = sorted(set(found))
        place = {sensor: i for i, sensor in enumerate(sensors)}
        return np.arange(len(rows)), np.array([place[sensor] for sensor in found]), sensors, rows["valor"].combine_chunks()

    return _chunks(valid_long, tz, cells)


def chunks_of_readings(lecturas: DataFrame, valid: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The ``daily_chunks`` of the ``valid_sensor_readings``, with one row per reading instead of one per sensor."""
    sensors = sensor_columns(lecturas)
    passed = F.array(*[F.array_contains("_sensors", s) for s in sensors]) if sensors else F.array().cast("array<boolean>")
    flags = F.array_join(F.transform(passed, lambda p: p.cast("int").cast("string")), "")
    valid_sets = valid.groupBy("pozo", "numero_equipo").agg(F.collect_set("sensor").alias("_sensors"))
    plain = [named(s).alias(f"v{i}") for i, s in enumerate(sensors)]
    readings = lecturas.select("pozo", "numero_equipo", "timestamp", *plain).join(
        valid_sets.select("pozo", "numero_equipo", flags.alias("_passed")).where(F.col("_passed").contains("1")),
        ["pozo", "numero_equipo"],
    )

    def cells(rows: pa.Table) -> tuple:
        flags = rows["_passed"][0].as_py()
        chosen = sorted((sensors[i], i) for i, flag in enumerate(flags) if flag == "1")
        values = pa.concat_arrays([chunk for _, i in chosen for chunk in rows[f"v{i}"].chunks])
        at, places = np.tile(np.arange(len(rows)), len(chosen)), np.repeat(np.arange(len(chosen)), len(rows))
        return at, places, [sensor for sensor, _ in chosen], values

    return _chunks(readings, tz, cells)
