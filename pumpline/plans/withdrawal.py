"""Take export files back out of the lake, as if they had never arrived."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import BRONZE_READINGS, BRONZE_RUNS, DEFAULT_TZ, LEDGER
from pumpline.plans import jobs, late_rows
from pumpline.plans.refresh import fresh_lake
from pumpline.session import stored
from pumpline.sources.exports import load_exports
from pumpline.sources.tables import TABLES, Lake, with_keys


def withdraw(
    lake: Lake, file_names: Sequence[str], as_of: dt.datetime | str | None = None, tz: str = DEFAULT_TZ
) -> None:
    """Remove the named exports from bronze and the ledger, then bring silver and gold up to date.

    Names match exactly, whatever the kind of export; unknown ones change nothing. Only the
    series of the files' wells are resampled. The ledger entries go last: if the job stops
    before, the files still count as taken in, and withdrawing them again finishes the work.
    """
    names = lake.spark.createDataFrame([(n,) for n in file_names], "source_file string")
    written = [lake.read("bronze", t).select("pozo", "source_file") for t in (BRONZE_READINGS, BRONZE_RUNS)]
    wells = written[0].union(written[1]).join(names, "source_file", "left_semi").select("pozo").distinct()
    series = stored(with_keys(jobs.read_lecturas(lake).select(*late_rows.SERIES).distinct(), wells), "withdrawn-series")
    before = late_rows.chunk_marks(lake, series, tz)
    for table in jobs.BRONZE_TABLES:
        lake.replace_partitions("bronze", table, lake.read("bronze", table).limit(0), names)
    late_rows.update_silver(lake, series, as_of)
    late_rows.update_gold(lake, series, before, tz)
    kept = lake.read("bronze", LEDGER).join(names, F.col("file_name") == F.col("source_file"), "left_anti")
    lake.replace_table("bronze", LEDGER, kept)
    lake.register("bronze", LEDGER)


def row_counts(lake: Lake) -> DataFrame:
    """``layer, table_name, row_count`` of the tables that users query, as they are now."""
    parts = [jobs.table_counts(lake, layer, tables).select(F.lit(layer).alias("layer"), "*") for layer, tables in TABLES.items()]
    return stored(parts[0].unionByName(parts[1]).unionByName(parts[2]), "row-counts")


def withdraw_exports(
    spark: SparkSession,
    source_dir: str,
    file_names: Sequence[str] | None = None,
    as_of: dt.datetime | str | None = None,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Rows of every table before and after exports are withdrawn from a full lake.

    By default the readings export with most rows goes, of equal ones the first by name.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    exports = load_exports(spark, source_dir, with_ledger=False)
    if file_names is None:
        largest = exports.readings.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()
        file_names = [largest["source_file"]] if largest else []
    lake = fresh_lake(spark, "withdraw")
    jobs.ingest_bronze(lake, exports)
    jobs.refresh_silver(lake, as_of)
    jobs.refresh_gold(lake, tz)
    before = row_counts(lake).withColumnRenamed("row_count", "rows_before")
    withdraw(lake, file_names, as_of, tz)
    return before.join(row_counts(lake).withColumnRenamed("row_count", "rows_after"), ["layer", "table_name"])
