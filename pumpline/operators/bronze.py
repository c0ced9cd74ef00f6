"""Bronze rows: typed export rows with lineage.

Each function maps export rows (text dates, source file name) to the rows of
one bronze table. All work is per row, or a join with the short list of files, so these
steps never shuffle the rows: they run inside the scan's stage, whatever the size of a file or a well.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.config import (
    BRONZE_READINGS,
    BRONZE_RUNS,
    BRONZE_STOPPAGES,
    DEFAULT_FIELD,
)
from pumpline.functions.filenames import well_from_name
from pumpline.functions.ids import file_load_id, new_run_seed
from pumpline.functions.sensors import named, sensor_columns
from pumpline.functions.timeparse import parse_reading_time, parse_run_date


@dataclass(frozen=True)
class LoadRun:
    """Identity of one load: a random seed for per-file ids and the load instant."""

    seed: str = field(default_factory=new_run_seed)
    loaded_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    field_code: str = DEFAULT_FIELD


def with_lineage(
    df: DataFrame, table_name: str, run: LoadRun, file_col: str = "source_file", files: DataFrame | None = None
) -> DataFrame:
    """Append ``pozo, id_ingestion, source_file, ingestion_timestamp``.

    ``pozo`` comes from the file name and fails the query, naming the file, when
    the name does not fit the export kind. All rows of a file share one id and
    one load instant.

    ``files`` has each file to keep once, in the column ``source_file``. With it, wells and
    ids are made once for each file and joined to its rows.
    """
    name = F.col(file_col)
    origin = {"pozo": well_from_name(name, table_name, run.field_code), "id_ingestion": file_load_id(run.seed, name)}
    loaded_at = F.lit(run.loaded_at).cast("timestamp")
    if files is not None:
        rows = df.withColumn("source_file", name)
        return rows.join(files.select("source_file").withColumns(origin), "source_file").withColumn("ingestion_timestamp", loaded_at)
    return df.withColumns(origin | {"source_file": name, "ingestion_timestamp": loaded_at})


def _optional(df: DataFrame, name: str, dtype: str = "string"):
    return (F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name)


def bronze_readings(exports: DataFrame, run: LoadRun, files: DataFrame | None = None) -> DataFrame:
    """``sensor_data`` rows: parsed time, every sensor as double, lineage. Null times stay."""
    sensors = sensor_columns(exports)
    typed = exports.select(
        parse_reading_time(F.col("timestamp")).alias("timestamp"),
        *[named(s).cast("double").alias(s) for s in sensors],
        F.col("source_file"),
    )
    out = with_lineage(typed, BRONZE_READINGS, run, files=files)
    return out.select("timestamp", *map(named, sensors), "pozo", "id_ingestion", "source_file", "ingestion_timestamp")


def bronze_runs(exports: DataFrame, run: LoadRun, files: DataFrame | None = None) -> DataFrame:
    """``equipos`` rows: descriptive columns as given, parsed start and end, lineage."""
    typed = exports.select(
        _optional(exports, "numero_equipo", "int"),
        _optional(exports, "modelo_bomba"),
        _optional(exports, "marca_bomba"),
        _optional(exports, "modelo_motor"),
        parse_run_date(F.col("fecha_entrada_operacion")).alias("fecha_entrada_operacion"),
        parse_run_date(F.col("fecha_salida_operacion")).alias("fecha_salida_operacion"),
        F.col("source_file"),
    )
    out = with_lineage(typed, BRONZE_RUNS, run, files=files)
    return out.select(
        "numero_equipo",
        "modelo_bomba",
        "marca_bomba",
        "modelo_motor",
        "fecha_entrada_operacion",
        "fecha_salida_operacion",
        "pozo",
        "id_ingestion",
        "source_file",
        "ingestion_timestamp",
    )


def bronze_stoppages(exports: DataFrame, run: LoadRun, files: DataFrame | None = None) -> DataFrame:
    """``eventos`` rows: stop and restart renamed to ``fecha_inicio``/``fecha_fin`` and parsed.

    Text columns are kept exactly as exported; a file without ``comentario``
    gives nulls.
    """
    typed = exports.select(
        _optional(exports, "categoria_principal"),
        _optional(exports, "categoria_secundaria"),
        parse_run_date(F.col("fecha_paro")).alias("fecha_inicio"),
        parse_run_date(F.col("fecha_reinicio")).alias("fecha_fin"),
        _optional(exports, "comentario"),
        F.col("source_file"),
    )
    out = with_lineage(typed, BRONZE_STOPPAGES, run, files=files)
    return out.select(
        "categoria_principal",
        "categoria_secundaria",
        "fecha_inicio",
        "fecha_fin",
        "comentario",
        "pozo",
        "id_ingestion",
        "source_file",
        "ingestion_timestamp",
    )
