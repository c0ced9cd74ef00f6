"""The raw export tables: one row per CSV data row of each per-well export.

Each row carries ``source_file`` (the export file name) and ``landed_at`` (when
the file version first holding the row landed). A snapshot of the landing
folder at some instant is therefore the rows with ``landed_at`` at or before
it: a file with no such rows does not exist yet, and a file grows in place as
new versions land.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import (
    BRONZE_READINGS,
    BRONZE_RUNS,
    BRONZE_STOPPAGES,
    EXPORT_LEDGER,
    EXPORT_READINGS,
    EXPORT_RUNS,
    EXPORT_STOPPAGES,
)
from pumpline.functions.timeparse import parse_reading_time, parse_run_date

#: Columns of each export table that hold dates as text, and how such text is parsed.
DATE_TEXTS = {
    EXPORT_READINGS: (("timestamp",), parse_reading_time),
    EXPORT_RUNS: (("fecha_entrada_operacion", "fecha_salida_operacion"), parse_run_date),
    EXPORT_STOPPAGES: (("fecha_paro", "fecha_reinicio"), parse_run_date),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def as_instant(value: dt.datetime | str | None) -> Column | None:
    """A literal instant; naive datetimes and text are read as UTC."""
    if value is None:
        return None
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value.replace("Z", "+00:00")))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


@dataclass(frozen=True)
class Exports:
    """The three export tables and the ledger, optionally cut at a landing instant."""

    readings: DataFrame
    runs: DataFrame
    stoppages: DataFrame
    ledger: DataFrame | None

    def landed_by(self, run_time: dt.datetime | str | None) -> "Exports":
        """Rows landed at or before ``run_time``; everything when it is None."""
        cut = as_instant(run_time)
        if cut is None:
            return self
        keep = F.col("landed_at") <= cut
        return Exports(
            self.readings.where(keep), self.runs.where(keep), self.stoppages.where(keep), self.ledger
        )

    def landed_between(self, after: dt.datetime | str, upto: dt.datetime | str) -> "Exports":
        """Rows landed in ``(after, upto]``."""
        keep = (F.col("landed_at") > as_instant(after)) & (F.col("landed_at") <= as_instant(upto))
        return Exports(
            self.readings.where(keep), self.runs.where(keep), self.stoppages.where(keep), self.ledger
        )

    def files(self) -> DataFrame:
        """One row per export file: ``file_name, table_name, first_landed_at, rows, dates``.

        ``dates`` counts the texts in each date column, and those that don't parse.
        A query that doesn't use it neither reads nor parses them.
        """
        parts = []
        for df, table_name, export in (
            (self.readings, BRONZE_READINGS, EXPORT_READINGS),
            (self.runs, BRONZE_RUNS, EXPORT_RUNS),
            (self.stoppages, BRONZE_STOPPAGES, EXPORT_STOPPAGES),
        ):
            columns, parse = DATE_TEXTS[export]
            dates = [
                F.struct(
                    F.lit(export).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.count(c).alias("non_null"),
                    F.count_if(F.col(c).isNotNull() & parse(F.col(c)).isNull()).alias("failures"),
                )
                for c in columns
            ]
            parts.append(
                df.groupBy(F.col("source_file").alias("file_name"))
                .agg(F.min("landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("rows"), F.array(*dates).alias("dates"))
                .withColumn("table_name", F.lit(table_name))
            )
        out = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return out.select("file_name", "table_name", "first_landed_at", "rows", "dates")


def load_exports(spark: SparkSession, folder: str, with_ledger: bool = True) -> Exports:
    """Read the export tables (and the ingest ledger) from Parquet under ``folder``."""
    ledger = spark.read.parquet(table_path(folder, EXPORT_LEDGER)) if with_ledger else None
    return Exports(
        spark.read.parquet(table_path(folder, EXPORT_READINGS)),
        spark.read.parquet(table_path(folder, EXPORT_RUNS)),
        spark.read.parquet(table_path(folder, EXPORT_STOPPAGES)),
        ledger,
    )
