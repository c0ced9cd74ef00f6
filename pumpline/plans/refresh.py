"""Lake jobs run against a folder of export tables, each in a fresh lake.

Every function here builds its own lake under the cluster's shared folder
(``spark.checkpoint.dir``), runs the daily jobs against the export tables in
``source_dir`` and returns the job's report, or the table the job maintains,
read back from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import BRONZE_READINGS, BRONZE_RUNS, DEFAULT_MIN_VALID_SHARE, DEFAULT_TZ, LEDGER
from pumpline.operators.bronze import LoadRun
from pumpline.functions.localtime import next_daily_run
from pumpline.plans import jobs, late_rows
from pumpline.session import new_work_dir
from pumpline.sources.exports import Exports, load_exports
from pumpline.sources.tables import Lake


def fresh_lake(spark: SparkSession, label: str) -> Lake:
    """An empty lake in a new folder of the shared folder, with its own database names."""
    prefix = f"{label}_{uuid.uuid4().hex[:8]}_"
    return Lake(spark, new_work_dir(spark, label), prefix).create()


def bronze_ingest(spark: SparkSession, source_dir: str, run_time: dt.datetime | str | None = None) -> DataFrame:
    """Daily bronze job against a lake whose ledger starts as the given ledger."""
    exports = load_exports(spark, source_dir)
    lake = fresh_lake(spark, "bronze")
    lake.seed_ledger(exports.ledger)
    return jobs.ingest_bronze(lake, exports, run_time)


def new_files_to_ingest_counts(
    spark: SparkSession, source_dir: str, run_time: dt.datetime | str | None = None
) -> DataFrame:
    """New files (not in the ledger) present at ``run_time``, with their row counts."""
    exports = load_exports(spark, source_dir).landed_by(run_time)
    return exports.files().join(exports.ledger.select("file_name"), "file_name", "left_anti").select(
        "file_name", "table_name", F.col("rows").cast("long")
    )


def ledger_update(spark: SparkSession, source_dir: str, run_time: dt.datetime | str | None = None) -> DataFrame:
    """The ledger after one bronze run: earlier entries unchanged, each new file added once."""
    exports = load_exports(spark, source_dir)
    lake = fresh_lake(spark, "ledger")
    lake.seed_ledger(exports.ledger)
    jobs.ingest_bronze(lake, exports, run_time)
    return lake.read("bronze", LEDGER)


def refresh_known_files(spark: SparkSession, source_dir: str, run_time: dt.datetime | str | None = None) -> DataFrame:
    """Reload every export file, ledger or not; report each file's bronze rows after the run."""
    exports = load_exports(spark, source_dir)
    lake = fresh_lake(spark, "reload")
    lake.seed_ledger(exports.ledger)
    # A first, ordinary run publishes the new files; the refresh run then reloads everything.
    jobs.ingest_bronze(lake, exports, run_time)
    jobs.ingest_bronze(lake, exports, run_time, refresh=True)
    parts = [
        lake.read("bronze", t).groupBy(F.col("source_file").alias("file_name")).agg(
            F.count(F.lit(1)).alias("rows")
        ).withColumn("table_name", F.lit(t))
        for t in jobs.BRONZE_TABLES
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("file_name", "table_name", F.col("rows").cast("long"))


def publish_bronze_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """``sensor_data`` as written: one Parquet part per export file, read back from a fresh lake."""
    exports = load_exports(spark, source_dir, with_ledger=False)
    lake = fresh_lake(spark, "sensor_data")
    readings_files = exports.files().where(F.col("table_name") == BRONZE_READINGS).select("file_name")
    plan = jobs.plan_ingest(lake, exports, refresh=True, only_files=readings_files)
    jobs.write_bronze(lake, plan, LoadRun(), tables=(BRONZE_READINGS,))
    return jobs.read_bronze_readings(lake)


def _silver_readings_lake(spark: SparkSession, source_dir: str, label: str) -> Lake:
    """A fresh lake holding the bronze readings and runs and the silver readings built from them."""
    exports = load_exports(spark, source_dir, with_ledger=False)
    lake = fresh_lake(spark, label)
    needed = exports.files().where(F.col("table_name").isin(BRONZE_READINGS, BRONZE_RUNS)).select("file_name")
    plan = jobs.plan_ingest(lake, exports, refresh=True, only_files=needed)
    jobs.write_bronze(lake, plan, LoadRun(), tables=(BRONZE_READINGS, BRONZE_RUNS))
    jobs.write_lecturas(lake, jobs.read_bronze_readings(lake), lake.read("bronze", BRONZE_RUNS))
    return lake


def publish_lecturas(spark: SparkSession, source_dir: str) -> DataFrame:
    """``lecturas_silver`` as written by the silver job, read back."""
    return jobs.read_lecturas(_silver_readings_lake(spark, source_dir, "lecturas"))


def publish_coverage(
    spark: SparkSession, source_dir: str, min_share: float = DEFAULT_MIN_VALID_SHARE
) -> DataFrame:
    """``sensor_cobertura_real`` as written by the gold job, read back."""
    lake = _silver_readings_lake(spark, source_dir, "cobertura")
    jobs.write_coverage(lake, min_share)
    return jobs.read_gold_cobertura(lake)


def publish_chunks(spark: SparkSession, source_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """``document_chunks`` as written by the gold job (coverage first), read back."""
    lake = _silver_readings_lake(spark, source_dir, "chunks")
    jobs.write_coverage(lake)
    jobs.write_chunks(lake, tz)
    return jobs.read_chunks(lake)


def _bronze_all(spark: SparkSession, exports: Exports, label: str, run_time=None) -> Lake:
    lake = fresh_lake(spark, label)
    jobs.ingest_bronze(lake, exports, run_time, refresh=True)
    return lake


def silver_refresh(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Daily silver job over all export rows: the five silver tables and their row counts."""
    lake = _bronze_all(spark, load_exports(spark, source_dir, with_ledger=False), "silver")
    return jobs.refresh_silver(lake, as_of)


def gold_refresh(
    spark: SparkSession, source_dir: str, tz: str = DEFAULT_TZ, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Gold job after bronze and silver over all export rows: counts and failed checks."""
    lake = _bronze_all(spark, load_exports(spark, source_dir, with_ledger=False), "gold")
    jobs.refresh_silver(lake, as_of)
    return jobs.refresh_gold(lake, tz)


def end_to_end_refresh(
    spark: SparkSession,
    source_dir: str,
    run_time: dt.datetime | str | None = None,
    as_of: dt.datetime | str | None = None,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Bronze, silver and gold from an empty lake and empty ledger: one row per written table."""
    exports = load_exports(spark, source_dir, with_ledger=False)
    prefix = f"e2e_{uuid.uuid4().hex[:8]}_"
    return jobs.run_all(spark, exports, new_work_dir(spark, "e2e"), run_time, as_of, tz, db_prefix=prefix)


def publish_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Databases ``bronze``, ``silver`` and ``gold`` over the lake: ``layer, table_name, n_columns``.

    The lake that the catalog knows already is brought up to date, its ledger kept; otherwise a new one is built.
    """
    known = Lake.registered_in(spark)
    root = known.root if known else new_work_dir(spark, "publish")
    jobs.run_all(spark, load_exports(spark, source_dir, with_ledger=False), root)
    return Lake(spark, root).publish().registered()


def landing_midpoint(exports: Exports) -> DataFrame:
    """One row: the instant halfway through the landing period of all export rows."""
    landed = (
        exports.readings.select("landed_at")
        .unionByName(exports.runs.select("landed_at"))
        .unionByName(exports.stoppages.select("landed_at"))
    )
    span = landed.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi"))
    mid = F.timestamp_micros(
        (F.unix_micros("lo") + (F.unix_micros("hi") - F.unix_micros("lo")) / F.lit(2)).cast("long")
    )
    return span.select(mid.alias("t"))


def _cutoffs(exports: Exports, t1, t2) -> tuple:
    if t1 is None:
        micros = landing_midpoint(exports).select(F.unix_micros("t")).first()[0]
        t1 = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    return t1, t2


def _update_after(spark: SparkSession, exports: Exports, t1, t2, label: str, with_gold: bool, tz: str, as_of):
    lake = fresh_lake(spark, label)
    jobs.ingest_bronze(lake, exports, t1, refresh=True)
    jobs.refresh_silver(lake, as_of)
    if with_gold:
        jobs.refresh_gold(lake, tz)
    late = exports.landed_by(t2).landed_between(t1, t2 if t2 is not None else dt.datetime(9999, 1, 1))
    jobs.ingest_bronze(lake, exports, t2, refresh=True, only_files=late.files())
    series = late_rows.touched_series(lake, late)
    before = late_rows.chunk_marks(lake, series, tz) if with_gold else None
    late_rows.update_silver(lake, series, as_of)
    if with_gold:
        late_rows.update_gold(lake, series, before, tz)
    return lake


def late_rows_silver_update(
    spark: SparkSession,
    source_dir: str,
    t1: dt.datetime | str | None = None,
    t2: dt.datetime | str | None = None,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Silver built from rows landed by ``t1``, then updated for rows landed in ``(t1, t2]``.

    Only series touched by late readings or changed runs are recomputed. ``t1`` defaults to the middle of the
    landing period and ``t2`` to after the last landing.
    """
    exports = load_exports(spark, source_dir, with_ledger=False)
    t1, t2 = _cutoffs(exports, t1, t2)
    lake = _update_after(spark, exports, t1, t2, "late", False, DEFAULT_TZ, as_of)
    return jobs.read_lecturas(lake)


def incremental_daily_chunks(
    spark: SparkSession,
    source_dir: str,
    t1: dt.datetime | str | None = None,
    t2: dt.datetime | str | None = None,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Chunks built at ``t1``, then updated for late rows: coverage first, then the chunks whose lines changed."""
    exports = load_exports(spark, source_dir, with_ledger=False)
    t1, t2 = _cutoffs(exports, t1, t2)
    lake = _update_after(spark, exports, t1, t2, "chunks", True, tz, None)
    return jobs.read_chunks(lake)


def ledger_replay(spark: SparkSession, source_dir: str, tz: str = "America/Mexico_City", hour: int = 6) -> DataFrame:
    """When each file is first taken in by a daily bronze run at ``hour`` local time, and with how many rows.

    A run publishes every file present and not yet in the ledger, so a file is
    taken in by the first scheduled run at or after its first landing, with
    the rows landed by then; files of the starting ledger never are. That is
    computed directly per file instead of replaying each day: one aggregate
    and one join, whatever the number of days.
    """
    exports = load_exports(spark, source_dir)
    files = exports.files().join(exports.ledger.select("file_name"), "file_name", "left_anti")
    scheduled = files.select("file_name", next_daily_run(F.col("first_landed_at"), tz, hour).alias("run_time"))
    # Rows per file and landing instant first (combined map-side), so even a file
    # holding a large share of all rows reaches the join as a handful of counts.
    versions = (
        exports.readings.select("source_file", "landed_at")
        .unionByName(exports.runs.select("source_file", "landed_at"))
        .unionByName(exports.stoppages.select("source_file", "landed_at"))
        .groupBy("source_file", "landed_at")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = versions.join(scheduled, versions["source_file"] == scheduled["file_name"], "inner")
    return (
        joined.where(F.col("landed_at") <= F.col("run_time"))
        .groupBy("file_name", "run_time")
        .agg(F.sum("_n").cast("long").alias("rows_ingested"))
    )
