"""The daily jobs that write the lake: bronze ingest, silver refresh, gold refresh, and all three.

Ordering keeps retries safe on plain Parquet without transactions:

* bronze writes each new file's rows into that file's own partition (replacing
  any earlier copy), and only then appends the file to the ledger, so a crash
  between the two is repaired by rerunning: the file is still new, its
  partition is replaced, and nothing is doubled;
* silver and gold replace whole tables, so rerunning them gives identical tables.

Each job returns a small report DataFrame; the data itself never passes
through the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import (
    BRONZE_READINGS,
    BRONZE_RUNS,
    BRONZE_STOPPAGES,
    DEFAULT_FIELD,
    DEFAULT_MIN_VALID_SHARE,
    DEFAULT_TZ,
    LEDGER,
)
from pumpline.functions.filenames import well_from_routed_name
from pumpline.functions.sensors import named, sensor_columns
from pumpline.operators import bronze, documents, intervals, profile, quality, timeseries
from pumpline.session import stored
from pumpline.sources.exports import Exports
from pumpline.sources.tables import TABLES, Lake

BRONZE_TABLES = (BRONZE_READINGS, BRONZE_RUNS, BRONZE_STOPPAGES)
SILVER_TABLES = TABLES["silver"]


# Bronze


@dataclass(frozen=True)
class IngestPlan:
    """Files a bronze run will publish, and the export rows it will read for them."""

    files: DataFrame  # file_name, table_name, first_landed_at, rows, dates, pozo
    snapshot: Exports


def plan_ingest(
    lake: Lake,
    exports: Exports,
    run_time: dt.datetime | str | None = None,
    refresh: bool = False,
    field: str = DEFAULT_FIELD,
    only_files: DataFrame | None = None,
) -> IngestPlan:
    """Files present at ``run_time`` that this run publishes.

    Without ``refresh`` a file whose exact name is in the ledger is skipped;
    with it, every present file is reloaded whole. Every file name is checked
    against its kind's pattern first, failing the run (naming the file) before
    anything is written.
    """
    snapshot = exports.landed_by(run_time)
    files = snapshot.files()
    if only_files is not None:
        files = files.join(only_files.select("file_name"), "file_name", "left_semi")
    if not refresh:
        files = files.join(lake.read("bronze", LEDGER).select("file_name"), "file_name", "left_anti")
    files = files.withColumn("pozo", well_from_routed_name(F.col("file_name"), F.col("table_name"), field))
    # Storing the (small) file list fails on a bad name before any table is written,
    # and later steps see a fixed list while the ledger changes.
    return IngestPlan(stored(files, "new-files"), snapshot)


def write_bronze(lake: Lake, plan: IngestPlan, run: bronze.LoadRun, tables: tuple[str, ...] = BRONZE_TABLES) -> None:
    """Write the planned files' rows into their bronze partitions, replacing earlier copies.

    A kind of export of which no file has arrived yet gets an empty table, so that later layers can read it.
    """
    builders = {
        BRONZE_READINGS: (plan.snapshot.readings, bronze.bronze_readings),
        BRONZE_RUNS: (plan.snapshot.runs, bronze.bronze_runs),
        BRONZE_STOPPAGES: (plan.snapshot.stoppages, bronze.bronze_stoppages),
    }
    planned = {row.table_name for row in plan.files.select("table_name").distinct().collect()}
    for table in tables:
        source, build = builders[table]
        if table not in planned:
            if not lake.exists("bronze", table):
                lake.replace_table("bronze", table, build(source.limit(0), run))
                lake.register("bronze", table)
            continue
        names = plan.files.where(F.col("table_name") == table).select(F.col("file_name").alias("source_file"))
        # Rows are gathered by file as exported, before wells and load ids make them wider.
        rows = source.join(names, "source_file", "left_semi").hint("rebalance", "source_file")
        lake.replace_files(table, build(rows, run, names), gathered=True)
        lake.register("bronze", table)


def record_files(lake: Lake, plan: IngestPlan, run: bronze.LoadRun) -> None:
    """Append each published file to the ledger once; names already recorded keep their entry."""
    entries = plan.files.select("file_name", F.current_timestamp().alias("ingestion_timestamp"))
    lake.seed_ledger(entries)
    lake.register("bronze", LEDGER)


def ingest_bronze(
    lake: Lake,
    exports: Exports,
    run_time: dt.datetime | str | None = None,
    refresh: bool = False,
    run: bronze.LoadRun | None = None,
    field: str = DEFAULT_FIELD,
    only_files: DataFrame | None = None,
) -> DataFrame:
    """Daily bronze job. Returns one row per published file: ``file_name, table_name, pozo, rows``.

    ``refresh`` reloads files already in the ledger (exports grow in place);
    ``only_files`` limits the run to the named files.
    """
    run = run or bronze.LoadRun(field_code=field)
    plan = plan_ingest(lake, exports, run_time, refresh, field, only_files)
    write_bronze(lake, plan, run)
    log_parse_failures(lake, plan, run)
    record_files(lake, plan, run)
    return plan.files.select("file_name", "table_name", "pozo", F.col("rows").cast("long"))


def log_parse_failures(lake: Lake, plan: IngestPlan, run: bronze.LoadRun) -> None:
    """Append this run's date parse failures (per export table and column) to ``parse_failure_log``.

    Bad dates become nulls silently in bronze, so each run records how many
    date texts of the files it published did not parse. They were counted when
    the files were listed, so this reads no export rows.
    """
    counts = plan.files.select(F.inline("dates")).groupBy("table_name", "column_name")
    report = counts.agg(F.sum("non_null").alias("non_null"), F.sum("failures").alias("failures"))
    lake.append("bronze", "parse_failure_log", report.withColumn("ingestion_timestamp", F.lit(run.loaded_at).cast("timestamp")))


# Silver


def read_bronze_readings(lake: Lake) -> DataFrame:
    """``sensor_data`` with every sensor that any file has; a file without it reads as nulls."""
    readings = lake.read("bronze", BRONZE_READINGS)
    sensors = [named(s) for s in sensor_columns(readings)]
    return readings.select("timestamp", *sensors, "pozo", "id_ingestion", "source_file", "ingestion_timestamp")


def read_bronze(lake: Lake) -> tuple[DataFrame, DataFrame, DataFrame]:
    readings = read_bronze_readings(lake)
    runs = lake.read("bronze", BRONZE_RUNS)
    stops = lake.read("bronze", BRONZE_STOPPAGES)
    return readings, runs, stops


def read_lecturas(lake: Lake) -> DataFrame:
    lecturas = lake.read("silver", "lecturas_silver")
    return lecturas.select("timestamp", *[named(s) for s in sensor_columns(lecturas)], "pozo", "numero_equipo")


def write_lecturas(lake: Lake, readings: DataFrame, runs: DataFrame) -> None:
    """Resample bronze readings within their runs and write ``lecturas_silver``, one partition per series."""
    lecturas = timeseries.interpolate(intervals.readings_in_runs(readings, runs))
    lake.replace_table("silver", "lecturas_silver", lecturas, gathered=True)
    lake.register("silver", "lecturas_silver")


def refresh_silver(lake: Lake, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Daily silver job: rebuild the five silver tables from all of bronze. Returns ``table_name, row_count``."""
    readings, runs, _ = read_bronze(lake)
    write_lecturas(lake, readings, runs)
    write_series_and_runs(lake, as_of)
    return table_counts(lake, "silver", SILVER_TABLES)


def write_series_and_runs(lake: Lake, as_of: dt.datetime | str | None = None) -> None:
    """Rebuild the four silver tables that grow with runs and stoppages, from bronze and the written readings."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    _, runs, stops = read_bronze(lake)
    lake.replace_table("silver", "sensor_coverage_silver", profile.sensor_catalog(read_lecturas(lake)))
    lake.replace_table("silver", "equipos_silver", profile.equipment_status(runs, as_of))
    lake.replace_table(
        "silver", "eventos_silver", intervals.stoppages_in_runs(intervals.standardize_stoppages(stops), runs)
    )
    lake.replace_table("silver", "pozos_silver", profile.well_summary(runs, as_of))
    for t in SILVER_TABLES[1:]:
        lake.register("silver", t)


# Gold


def refresh_gold(lake: Lake, tz: str = DEFAULT_TZ, min_share: float = DEFAULT_MIN_VALID_SHARE) -> DataFrame:
    """Gold job: coverage, then chunks (which read it), then the eleven data checks.

    Returns ``table_name, row_count, failed_checks`` for the silver readings
    and the two gold tables.
    """
    write_coverage(lake, min_share)
    write_chunks(lake, tz)
    return gold_checks(lake)


def write_coverage(lake: Lake, min_share: float = DEFAULT_MIN_VALID_SHARE) -> None:
    """Write ``sensor_cobertura_real`` from the written silver readings."""
    valid = profile.coverage_valid(profile.sensor_coverage(read_lecturas(lake)), min_share)
    lake.replace_table("gold", "sensor_cobertura_real", valid)
    lake.register("gold", "sensor_cobertura_real")


def write_chunks(lake: Lake, tz: str = DEFAULT_TZ) -> None:
    """Write ``document_chunks`` from the written silver readings and coverage table."""
    chunks = documents.chunks_of_readings(read_lecturas(lake), read_gold_cobertura(lake), tz)
    lake.replace_table("gold", "document_chunks", chunks, gathered=True)
    lake.register("gold", "document_chunks")


def read_gold_cobertura(lake: Lake) -> DataFrame:
    return lake.read("gold", "sensor_cobertura_real").select(
        "pozo", "numero_equipo", "sensor", "total_registros", "registros_validos", "porcentaje_valido"
    )


def read_chunks(lake: Lake) -> DataFrame:
    return lake.read("gold", "document_chunks").select("id", "content", "pozo", "numero_equipo", "fecha")


def gold_checks(lake: Lake) -> DataFrame:
    """Row counts and failing-check counts of the three checked tables."""
    lecturas, cobertura, chunks = read_lecturas(lake), read_gold_cobertura(lake), read_chunks(lake)
    nulls = quality.not_null_checks(
        [
            ("lecturas_silver", lecturas, ["timestamp", "pozo", "numero_equipo"]),
            ("sensor_cobertura_real", cobertura, ["pozo", "numero_equipo", "sensor"]),
            ("document_chunks", chunks, ["id", "pozo", "numero_equipo", "fecha"]),
        ]
    ).select("table_name", (~F.col("passed")).cast("long").alias("failed"))
    dup_ids = quality.repeated_values(chunks, "id").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("document_chunks").alias("table_name"), (F.col("n") > 0).cast("long").alias("failed")
    )
    failed = nulls.unionByName(dup_ids).groupBy("table_name").agg(F.sum("failed").cast("long").alias("failed_checks"))
    counts = table_counts(lake, None, None, frames={
        "lecturas_silver": lecturas, "sensor_cobertura_real": cobertura, "document_chunks": chunks
    })
    return counts.join(failed, "table_name", "left").select(
        "table_name", "row_count", F.coalesce("failed_checks", F.lit(0)).alias("failed_checks")
    )


def table_counts(lake: Lake, layer: str | None, tables, frames: dict[str, DataFrame] | None = None) -> DataFrame:
    """``table_name, row_count`` for written tables, one aggregate each, unioned."""
    frames = frames or {t: lake.read(layer, t) for t in tables}
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# All layers


def run_all(
    spark: SparkSession,
    exports: Exports,
    root: str,
    run_time: dt.datetime | str | None = None,
    as_of: dt.datetime | str | None = None,
    tz: str = DEFAULT_TZ,
    field: str = DEFAULT_FIELD,
    db_prefix: str = "",
) -> DataFrame:
    """Bronze, silver and gold in order, into a new lake or one that exists; a failing layer stops the run.

    Returns ``layer, table_name, row_count`` for all eleven written tables.
    """
    lake = Lake(spark, root, db_prefix).create()
    ingest_bronze(lake, exports, run_time, refresh=False, field=field)
    refresh_silver(lake, as_of)
    refresh_gold(lake, tz)
    frames = {}
    for layer, tables in TABLES.items():
        for t in tables:
            frames[(layer, t)] = lake.read(layer, t)
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count"
        )
        for (layer, t), df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Export to an external SQL database

# Columns appended per silver table; None means every column.
JDBC_EXPORT_COLUMNS: dict[str, tuple[str, ...] | None] = {
    "lecturas_silver": None,
    "sensor_coverage_silver": ("pozo", "numero_equipo", "sensor"),
    "equipos_silver": (
        "pozo",
        "numero_equipo",
        "modelo_bomba",
        "marca_bomba",
        "modelo_motor",
        "fecha_entrada_operacion",
        "fecha_salida_operacion",
        "estado_equipo",
    ),
    "eventos_silver": ("pozo", "numero_equipo", "tipo_evento", "descripcion", "fecha_inicio", "fecha_fin", "comentario"),
}


def export_silver_jdbc(lake: Lake, url: str, properties: dict[str, str] | None = None, batch_size: int = 500) -> DataFrame:
    """Append four silver tables to same-named tables of a SQL database, ``batch_size`` rows per insert batch.

    Spark's JDBC writer creates missing target tables and appends otherwise
    (there is no merge, so appending twice doubles the rows). Each executor
    writes its own partitions over its own connection. Returns
    ``table_name, rows_appended, rows_after``.
    """
    props = dict(properties or {})
    reports = []
    for table, columns in JDBC_EXPORT_COLUMNS.items():
        source = read_lecturas(lake) if table == "lecturas_silver" else lake.read("silver", table)
        out = source.select(*columns) if columns else source
        out.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=props)
        appended = out.count()
        after = lake.spark.read.jdbc(url, table, properties=props).count()
        reports.append((table, appended, after))
    return lake.spark.createDataFrame(reports, "table_name string, rows_appended bigint, rows_after bigint")
