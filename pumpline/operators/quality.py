"""Data checks and reports: not-null and unique checks, primary keys, parse failures,
repeated reading times, per-file ingest reports and surrogate ids.

Every check is one aggregate per table (combined map-side), and only the
small check results travel further; no check collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpline.functions.sensors import named, sensor_columns
from pumpline.functions.timeparse import parse_reading_time, parse_run_date


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """One row per column: ``table_name, column_name, null_rows, passed``."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot([], columns, "column_name", "null_rows")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_rows").cast("long").alias("null_rows"),
        (F.col("null_rows") == 0).alias("passed"),
    )


def not_null_checks(checks: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Null counts for each ``(table_name, frame, required columns)``."""
    return _union_all([null_counts(df, name, cols) for name, df, cols in checks])


def repeated_values(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Non-null values of ``column`` occurring in more than one row, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def key_check(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """One row: rows, rows with a null key column, and rows whose full key repeats."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).withColumn("_null", any_null)
    totals = per_key.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_c"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_c") > 1), F.col("_c"))), F.lit(0)).alias(
            "duplicate_key_rows"
        ),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.col("rows").cast("long"),
        F.col("null_key_rows").cast("long"),
        F.col("duplicate_key_rows").cast("long"),
    )


def primary_key_checks(checks: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Key checks for each ``(table_name, frame, key columns)``."""
    return _union_all([key_check(df, name, keys) for name, df, keys in checks])


def with_surrogate_ids(df: DataFrame, id_col: str = "id_evento") -> DataFrame:
    """Prepend ids ``1..N``, each used once, without a global window.

    Rows are counted per Spark partition (a tiny table), partition offsets are
    a running sum over those counts, and each row's id is its partition offset
    plus its index in the partition. The input should be materialized (a
    written table or a checkpoint) so both passes see the same partitions.
    """
    indexed = df.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))

    offsets = counts.select(
        F.col("_pid").alias("_o_pid"),
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    joined = indexed.join(offsets, indexed["_pid"] == offsets["_o_pid"], "inner")
    return joined.select(
        (F.col("_offset") + F.col("_idx") + 1).cast("long").alias(id_col), *df.columns
    )


def parse_failures(
    readings: DataFrame, runs: DataFrame, stoppages: DataFrame,
    names: tuple[str, str, str] = ("well_readings", "pump_runs", "pump_stoppages"),
) -> DataFrame:
    """Per date column: non-null texts and those that do not parse (empty text included)."""

    def counts(df: DataFrame, table: str, cols: list[str], parse) -> DataFrame:
        wide = df.agg(
            *[F.count(F.col(c)).alias(f"{c}__n") for c in cols],
            *[F.count_if(F.col(c).isNotNull() & parse(F.col(c)).isNull()).alias(f"{c}__f") for c in cols],
        )
        parts = [
            wide.select(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").cast("long").alias("non_null"),
                F.col(f"{c}__f").cast("long").alias("failures"),
            )
            for c in cols
        ]
        return _union_all(parts)

    return _union_all(
        [
            counts(readings, names[0], ["timestamp"], parse_reading_time),
            counts(runs, names[1], ["fecha_entrada_operacion", "fecha_salida_operacion"], parse_run_date),
            counts(stoppages, names[2], ["fecha_paro", "fecha_reinicio"], parse_run_date),
        ]
    )


def run_date_cells(runs: DataFrame, stoppages: DataFrame,
                   names: tuple[str, str] = ("pump_runs", "pump_stoppages")) -> DataFrame:
    """One row per non-null date cell: ``table_name, column_name, text, parsed``."""

    def cells(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in cols])
        return df.select(F.lit(table).alias("table_name"), F.explode(pairs).alias("_c")).select(
            "table_name", "_c.column_name", "_c.text"
        )

    both = cells(runs, names[0], ["fecha_entrada_operacion", "fecha_salida_operacion"]).unionByName(
        cells(stoppages, names[1], ["fecha_paro", "fecha_reinicio"])
    )
    return both.where(F.col("text").isNotNull()).withColumn("parsed", parse_run_date(F.col("text")))


def duplicate_reading_times(bronze_readings: DataFrame) -> DataFrame:
    """Instants where a well has several reading rows, with the number of distinct value tuples.

    Grouping normalizes NaN, so NaN equals NaN and null equals null.
    """
    timed = bronze_readings.where(F.col("timestamp").isNotNull())
    sensors = [named(s) for s in sensor_columns(bronze_readings)]
    per_tuple = timed.groupBy("pozo", "timestamp", *sensors).agg(F.count(F.lit(1)).alias("_c"))
    per_time = per_tuple.groupBy("pozo", "timestamp").agg(
        F.sum("_c").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct")
    )
    return per_time.where(F.col("n_rows") > 1)


def file_report(rows: DataFrame, table_name: str, time_col: Column) -> DataFrame:
    """Per source file: rows, rows whose main time is null, least and greatest time."""
    return (
        rows.withColumn("_t", time_col)
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_t").isNull()).alias("null_times"),
            F.min("_t").alias("first_time"),
            F.max("_t").alias("last_time"),
        )
        .withColumn("table_name", F.lit(table_name))
    )
