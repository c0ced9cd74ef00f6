"""How long pumps last, and how each well ran month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpline.functions.localtime import local_day
from pumpline.sources.exports import as_instant


def pump_run_life(status: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Survival of pumps by model: the share still running after each life at which one ended.

    ``status`` is the equipment status at ``as_of``; identical rows count once. A pump still
    running counts as at risk up to its present age and never as ended. Runs are first counted
    per model and life, so the ordered part handles distinct lives, not runs.
    """
    ended = F.col("estado_equipo") == "inactivo"
    end = F.when(ended, F.col("fecha_salida_operacion")).otherwise(as_instant(as_of))
    life = F.unix_micros(end) - F.unix_micros("fecha_entrada_operacion")
    counts = (
        status.distinct()
        .select("modelo_bomba", life.alias("life"), ended.alias("ended"))
        .where("life > 0")
        .groupBy("modelo_bomba", F.floor(F.col("life") / 1_000_000).alias("life_seconds"))
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if("ended").alias("ended"))
    )
    longest_first = Window.partitionBy("modelo_bomba").orderBy(F.desc("life_seconds"))
    shortest_first = Window.partitionBy("modelo_bomba").orderBy("life_seconds")
    at_risk = counts.withColumn("at_risk", F.sum("runs").over(longest_first)).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first)
    return at_risk.select("modelo_bomba", "life_seconds", "at_risk", "ended", survival.alias("survival"))


def _month_start(month: Column, tz: str) -> Column:
    """The instant at which a month, given by its first day, starts in ``tz``."""
    return F.to_utc_timestamp(F.timestamp_micros(F.unix_date(month).cast("long") * 86_400_000_000), tz)


def _month_edges(periods: DataFrame, start: str, end: str, kind: str, as_of: Column, tz: str) -> DataFrame:
    """Where each period opens (+1) and closes (-1) in every month it touches: ``pozo, month, at, runs, stops``."""
    stop = F.least(F.coalesce(F.col(end), as_of), as_of)
    spans = periods.select("pozo", F.col(start).alias("start"), stop.alias("stop")).where("start < stop")
    first, last = (F.trunc(local_day(F.col(c), tz), "month") for c in ("start", "stop"))
    months = spans.withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    opens = F.greatest("start", _month_start(F.col("month"), tz))
    closes = F.least("stop", _month_start(F.add_months("month", 1), tz))
    edges = F.array(F.struct(opens.alias("at"), F.lit(1).alias("step")), F.struct(closes.alias("at"), F.lit(-1).alias("step")))
    steps = [(F.col("edge.step") if kind == k else F.lit(0)).alias(k) for k in ("runs", "stops")]
    return months.select("pozo", "month", F.explode(edges).alias("edge")).select("pozo", "month", "edge.at", *steps)


def well_monthly_kpis(status: DataFrame, stoppages: DataFrame, as_of: dt.datetime | str, tz: str) -> DataFrame:
    """Operating and stopped hours, availability and unscheduled stops per well and month in ``tz``.

    Sweeps the edges of runs and stoppages in time order, one well and month at a time: between
    two edges the well operates if any run is open, and is stopped if a stoppage is open too, so
    overlaps and repeated rows count once.
    """
    now = as_instant(as_of)
    edges = _month_edges(status, "fecha_entrada_operacion", "fecha_salida_operacion", "runs", now, tz).unionByName(
        _month_edges(stoppages, "fecha_inicio", "fecha_fin", "stops", now, tz)
    )
    in_month = Window.partitionBy("pozo", "month").orderBy("at")
    swept = edges.groupBy("pozo", "month", "at").agg(F.sum("runs").alias("runs"), F.sum("stops").alias("stops")).select(
        "pozo",
        "month",
        (F.sum("runs").over(in_month) > 0).alias("running"),
        (F.sum("stops").over(in_month) > 0).alias("stopped"),
        (F.unix_micros(F.lead("at").over(in_month)) - F.unix_micros("at")).alias("micros"),
    )
    hours = (
        swept.where("running")
        .groupBy("pozo", "month")
        .agg(
            (F.sum("micros") / 3_600_000_000).alias("run_hours"),
            (F.coalesce(F.sum(F.when(F.col("stopped"), F.col("micros"))), F.lit(0)) / 3_600_000_000).alias("stopped_hours"),
        )
        .where("run_hours > 0")
    )
    unscheduled = (
        stoppages.where((F.lower(F.trim("tipo_evento")) == "no programado") & (F.col("fecha_inicio") < now))
        .groupBy("pozo", F.trunc(local_day(F.col("fecha_inicio"), tz), "month").alias("month"))
        .agg(F.count_distinct("fecha_inicio").alias("unscheduled_stops"))
    )
    return hours.join(unscheduled, ["pozo", "month"], "left").select(
        "pozo",
        "month",
        "run_hours",
        "stopped_hours",
        (1 - F.col("stopped_hours") / F.col("run_hours")).alias("availability"),
        F.coalesce("unscheduled_stops", F.lit(0)).alias("unscheduled_stops"),
    )
