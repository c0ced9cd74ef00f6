"""Hourly sensor summaries kept current while readings stream in.

Rows may land weeks late, and a reading may land again long after it first did, so
no watermark can bound what must be remembered. The readings seen so far therefore
lie in a table, not in the stream's state: each batch adds its own and recomputes
the hours that it touches, from the stored readings of those hours alone. Both
tables have one partition per batch and 30 days, which a repeated batch overwrites,
so stopping and resuming neither loses a reading nor counts it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pumpline.config import BRONZE_READINGS
from pumpline.functions.filenames import well_from_name
from pumpline.functions.sensors import named, sensor_columns
from pumpline.functions.timeparse import parse_reading_time
from pumpline.session import stored
from pumpline.sources.tables import Lake

PERIOD_HOURS = 30 * 24
SUMMARY = ("n_values", "min_value", "mean_value", "max_value")


def summarize(readings: DataFrame) -> DataFrame:
    """``pozo, hour, sensor`` with count, least, mean and greatest value; null and NaN are no values.

    Readings equal in well, time and all sensors count once.
    """
    sensors = sensor_columns(readings.drop("hour"))
    # Gathered by hour first, equal readings meet there, and the summaries need no shuffle of their own.
    hours = readings.select("pozo", "timestamp", "hour", *map(named, sensors)).repartition("pozo", "hour").distinct()

    def summary(sensor: str):
        value = F.nanvl(named(sensor), F.lit(None))
        figures = (F.count(value), F.min(value), F.avg(value), F.max(value))
        return F.struct(F.lit(sensor).alias("sensor"), *[f.alias(n) for f, n in zip(figures, SUMMARY, strict=True)])

    by_hour = hours.groupBy("pozo", "hour").agg(F.array(*map(summary, sensors)).alias("summaries"))
    return by_hour.select("pozo", "hour", F.inline("summaries")).where("n_values > 0")


def with_hours(exports: DataFrame) -> DataFrame:
    """Readings of an export with their well, time and clock hour; those without a time are left out."""
    timed = exports.select(
        well_from_name(F.col("source_file"), BRONZE_READINGS).alias("pozo"),
        parse_reading_time(F.col("timestamp")).alias("timestamp"),
        *map(named, sensor_columns(exports)),
    )
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return timed.where("timestamp IS NOT NULL").withColumn("hour", hour)


def add_batch(lake: Lake, exports: DataFrame, batch: int) -> None:
    """Store one batch of export rows and write the hours that it touches anew."""
    period = F.floor(F.unix_seconds("hour") / (3600 * PERIOD_HOURS)).alias("period")
    number = F.lit(batch).cast("long").alias("batch")
    lake.replace_present("silver", "live_readings", with_hours(exports).select("*", period, number))
    # Rows of later batches can only be there if this one is done, so a repeated batch sees what it saw before.
    seen = lake.read("silver", "live_readings")
    touched = stored(seen.where(F.col("batch") == batch).select("period", "pozo", "hour").distinct(), "touched-hours")
    periods = [row.period for row in touched.select("period").distinct().collect()]
    readings = seen.where(F.col("period").isin(periods)).join(touched, ["period", "pozo", "hour"], "left_semi")
    lake.replace_present("gold", "live_sensor_hours", summarize(readings.drop("period", "batch")).select("*", period, number))


def current_hours(lake: Lake) -> DataFrame:
    """The latest summary of each well, hour and sensor. Readings are only ever added, so none disappears."""
    latest = F.max_by(F.struct(*SUMMARY), "batch").alias("latest")
    hours = lake.read("gold", "live_sensor_hours").groupBy("pozo", "hour", "sensor").agg(latest)
    return hours.select("pozo", "hour", "sensor", "latest.*")


def stream_hours(exports: DataFrame, lake: Lake, checkpoint: str) -> StreamingQuery:
    """Take every export row that arrived since the last run into the hourly summaries, then stop.

    ``exports`` is a streaming DataFrame of readings exports.
    """
    return (
        exports.writeStream.foreachBatch(lambda rows, batch: add_batch(lake, rows, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
