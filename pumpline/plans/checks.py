"""Data-check queries over a folder of export tables, and the lazily built tables they check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import BRONZE_READINGS
from pumpline.functions.sensors import named, sensor_columns
from pumpline.operators.bronze import with_lineage
from pumpline.operators import quality
from pumpline.plans.frames import LakeFrames
from pumpline.session import shared_dir
from pumpline.sources.exports import load_exports


def _frames(spark: SparkSession, source_dir: str, **kwargs) -> LakeFrames:
    return LakeFrames.from_folder(spark, source_dir, **kwargs)


def required_columns(f: LakeFrames) -> list[tuple[str, DataFrame, list[str]]]:
    """The ten not-null checks of the silver readings and the two gold tables."""
    return [
        ("lecturas_silver", f.lecturas_stored, ["timestamp", "pozo", "numero_equipo"]),
        ("sensor_cobertura_real", f.stored_coverage_valid, ["pozo", "numero_equipo", "sensor"]),
        ("document_chunks", f.daily_chunks, ["id", "pozo", "numero_equipo", "fecha"]),
    ]


def not_null_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the ten required columns; ``passed`` when none is null."""
    return quality.not_null_checks(required_columns(_frames(spark, source_dir)))


def chunk_id_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document chunk ids occurring more than once (empty when ids are unique)."""
    return quality.repeated_values(_frames(spark, source_dir).daily_chunks, "id", "n_rows")


def stoppage_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver stoppages numbered ``1..N`` with a surrogate ``id_evento``.

    The stoppages are checkpointed first (into the cluster's shared checkpoint
    folder), so the counting pass and the numbering pass see the same rows in
    the same partitions.
    """
    shared_dir(spark)
    stops = _frames(spark, source_dir).stoppages_in_runs.checkpoint(eager=True)
    return quality.with_surrogate_ids(stops, "id_evento")


def ledger_after_run(spark: SparkSession, source_dir: str, run_time: dt.datetime | str | None = None) -> DataFrame:
    """The ledger as a bronze run leaves it: old entries unchanged plus each new file once."""
    from pumpline.plans.bronze import new_files_to_ingest

    ledger = load_exports(spark, source_dir).ledger.select("file_name", "ingestion_timestamp")
    new = new_files_to_ingest(spark, source_dir, run_time).select(
        "file_name", F.current_timestamp().alias("ingestion_timestamp")
    )
    return ledger.unionByName(new)


def primary_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared keys of bronze, ledger and silver tables: rows, null keys and repeated keys."""
    f = _frames(spark, source_dir)
    return quality.primary_key_checks(
        [
            ("sensor_data", f.bronze_readings, ["id_ingestion"]),
            ("equipos", f.bronze_runs, ["id_ingestion"]),
            ("eventos", f.bronze_stoppages, ["id_ingestion"]),
            ("ingested_files", ledger_after_run(spark, source_dir), ["file_name"]),
            ("lecturas_silver", f.lecturas, ["timestamp", "pozo", "numero_equipo"]),
            ("sensor_coverage_silver", f.sensor_catalog, ["pozo", "numero_equipo", "sensor"]),
            ("equipos_silver", f.equipment_status, ["pozo", "numero_equipo"]),
            ("eventos_silver", stoppage_ids(spark, source_dir), ["id_evento"]),
        ]
    )


def raw_json_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw reading row as one JSON document beside its lineage.

    Keys: ``timestamp`` (the text as exported) and each sensor in the file's
    header (sensors with a value somewhere in the file), holding a JSON number,
    or null for an empty cell or NaN. The header per file is a small aggregate
    joined back on the file name.
    """
    f = _frames(spark, source_dir)
    readings = f.exports.readings
    sensors = sensor_columns(readings)
    per_file = readings.groupBy("source_file").agg(*[F.count(named(s)).alias(s) for s in sensors])
    headers = per_file.select(
        F.col("source_file").alias("_h_file"),
        F.filter(F.array(*[F.when(named(s) > 0, F.lit(s)) for s in sensors]), lambda x: x.isNotNull()).alias(
            "_header"
        ),
    )
    rows = readings.join(headers, readings["source_file"] == headers["_h_file"], "inner")
    cells = F.array(
        *[
            F.struct(
                F.lit(s).alias("k"),
                F.when(F.isnan(named(s)) | named(s).isNull(), F.lit(None).cast("double"))
                .otherwise(named(s))
                .alias("v"),
            )
            for s in sensors
        ]
    )
    sensor_json = F.to_json(
        F.map_from_entries(F.filter(cells, lambda c: F.array_contains(F.col("_header"), c["k"])))
    )
    # JSON text of the time string (or null): the one element of a JSON array, brackets removed.
    ts_value = F.expr("substring(to_json(array(timestamp)), 2, length(to_json(array(timestamp))) - 2)")
    raw = F.when(F.col("_sj") == F.lit("{}"), F.concat(F.lit('{"timestamp":'), ts_value, F.lit("}"))).otherwise(
        F.concat(F.lit('{"timestamp":'), ts_value, F.lit(","), F.expr("substring(_sj, 2)"))
    )
    stamped = rows.withColumn("_sj", sensor_json)
    out = with_lineage(stamped.withColumn("raw_data", raw), BRONZE_READINGS, f.run)
    return out.select("pozo", "id_ingestion", "source_file", "ingestion_timestamp", "raw_data")
