"""Which sensors leave their normal level before unscheduled stoppages, and how early."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpline.functions.sensors import named, sensor_columns

HOUR_MICROS = 3_600_000_000
DAY_SECONDS = 86_400


def warning_signs(readings: DataFrame, stoppages: DataFrame, hours_ahead: int = 72, days_before: int = 10) -> DataFrame:
    """Mean departure of every sensor from its normal level, by cause and hours before the stop.

    A stop's normal level is the mean of a sensor from ``days_before`` days to ``hours_ahead``
    hours before it, and departures are counted in standard deviations of that time. A sensor
    that never changed there has no normal level. Repeated readings and stops count once;
    readings of a stopped pump (no motor current) don't count.
    """
    stop = ["pozo", "fecha_inicio", "descripcion"]
    sensors = sensor_columns(readings)
    last_day = F.floor(F.unix_seconds("fecha_inicio") / DAY_SECONDS)
    stops = stoppages.where(F.lower(F.trim("tipo_evento")) == "no programado").select(*stop).distinct()
    stops = stops.withColumn("day", F.explode(F.sequence(last_day - days_before, last_day)))
    running = readings.select("pozo", "timestamp", *map(named, sensors)).distinct().where("NOT corriente_motor <=> 0D")
    before = running.withColumn("day", F.floor(F.unix_seconds("timestamp") / DAY_SECONDS)).join(stops, ["pozo", "day"])

    hours = F.ceil((F.unix_micros("fecha_inicio") - F.unix_micros("timestamp")) / HOUR_MICROS).cast("int")
    before = before.withColumn("hours", hours).where(F.col("hours").between(1, 24 * days_before))

    def level(sensor: str):
        value = F.nanvl(named(sensor), F.lit(None))
        return F.struct(
            F.lit(sensor).alias("sensor"),
            F.avg(value).alias("mean"),
            F.when(F.min(value) < F.max(value), F.stddev_samp(value)).alias("deviation"),
        )

    # The whole normal time is hour 0 of its stop.
    levels = before.groupBy(*stop, F.when(F.col("hours") <= hours_ahead, F.col("hours")).otherwise(0).alias("hours_before")).agg(
        F.array(*map(level, sensors)).alias("levels")
    )
    of_stop = Window.partitionBy(*stop, "sensor")
    normal = {c: F.max(F.when(F.col("hours_before") == 0, F.col(c))).over(of_stop) for c in ("mean", "deviation")}
    departures = levels.select(*stop, "hours_before", F.inline("levels")).select(
        "descripcion", "sensor", "hours_before", F.try_divide(F.col("mean") - normal["mean"], normal["deviation"]).alias("departure")
    )
    return (
        departures.where("hours_before > 0 AND departure IS NOT NULL")
        .groupBy("descripcion", "sensor", "hours_before")
        .agg(F.count("departure").alias("stops"), F.avg("departure").alias("mean_departure"))
    )
