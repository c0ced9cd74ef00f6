"""The stoppage log held against the readings.

A pump without current and frequency stands still. Stretches of such readings are
the stops that the log should name, and a logged stop should lie in one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpline.functions.sensors import named
from pumpline.session import stored

#: Sensors that are zero while a pump stands still.
POWER = ("corriente_entrada", "corriente_motor", "frecuencia")
BLOCK_SECONDS = 30 * 86_400


def _stretches(rows: DataFrame, *within: str) -> DataFrame:
    """Join neighbouring rows of one state, ``idle`` or not, into ``first`` to ``last``."""
    in_order = Window.partitionBy(*within).orderBy("first")
    turns = F.when(F.lag("idle").over(in_order) == F.col("idle"), 0).otherwise(1)
    numbered = rows.withColumn("turn", turns).withColumn("stretch", F.sum("turn").over(in_order))
    joined = numbered.groupBy(*within, "stretch").agg(
        F.first("idle").alias("idle"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return joined.drop("stretch")


def power_stretches(readings: DataFrame) -> DataFrame:
    """``pozo, idle, first, last``: each well's time in turns of running and standing still.

    A reading counts if it has a time and a value of a power sensor, and is idle if those it
    has are all 0. An instant with an idle reading is idle. Stretches are joined within 30 days
    first, so that a well with very many readings is spread over many tasks.
    """
    power = F.greatest(*[F.abs(F.nanvl(named(s), F.lit(None))) for s in POWER])
    counting = readings.select("pozo", "timestamp", (power == 0).alias("idle")).where("timestamp IS NOT NULL AND idle IS NOT NULL")
    instants = counting.groupBy("pozo", "timestamp").agg(F.max("idle").alias("idle"))
    blocks = instants.select(
        "pozo",
        F.floor(F.unix_seconds("timestamp") / BLOCK_SECONDS).alias("block"),
        "idle",
        F.col("timestamp").alias("first"),
        F.col("timestamp").alias("last"),
    )
    return _stretches(_stretches(blocks, "pozo", "block").drop("block"), "pozo")


def stoppage_log_audit(readings: DataFrame, stoppages: DataFrame) -> DataFrame:
    """Stops seen in the readings against stops in the log, by well and start.

    ``finding`` is ``confirmed`` for a logged stop that starts between the running instants
    around a seen one, ``not logged`` for a seen stop without an entry, ``not seen`` for an
    entry while the pump ran, and ``no readings`` for one outside the time with readings.
    Repeated entries count once; those without a start are left out.
    """
    stretches = stored(power_stretches(readings), "power-stretches")
    in_order = Window.partitionBy("pozo").orderBy("first")
    stops = stretches.select(
        "pozo",
        "idle",
        F.lag("last").over(in_order).alias("ran_until"),
        F.struct(
            F.col("first").alias("idle_from"), F.col("last").alias("idle_to"), F.lead("first").over(in_order).alias("running_again")
        ).alias("stop"),
    ).where("idle")
    entries = stoppages.where("fecha_inicio IS NOT NULL").select("pozo", "fecha_inicio").distinct()

    # Seen stops are apart, so an entry can only belong to the last one before it. A stop without a running
    # instant before it comes first (null), and an entry at that very instant comes before the stop.
    marks = entries.select("pozo", F.col("fecha_inicio").alias("at"), F.lit(0).alias("kind")).unionByName(
        stops.select("pozo", F.col("ran_until").alias("at"), F.lit(1).alias("kind"), "stop"), allowMissingColumns=True
    )
    latest = F.last("stop", ignorenulls=True).over(Window.partitionBy("pozo").orderBy("at", "kind"))
    inside = F.col("stop.running_again").isNull() | (F.col("at") < F.col("stop.running_again"))
    placed = stored(
        marks.withColumn("stop", latest).where("kind = 0").select("pozo", F.col("at").alias("fecha_inicio"), F.when(inside, F.col("stop")).alias("stop")),
        "log-entries",
    )
    confirmed = placed.where("stop IS NOT NULL").select("pozo", "fecha_inicio", "stop.*", F.lit("confirmed").alias("finding"))
    unlogged = stops.select("pozo", F.lit(None).cast("timestamp").alias("fecha_inicio"), "stop.*", F.lit("not logged").alias("finding"))
    unlogged = unlogged.join(confirmed.select("pozo", "idle_from"), ["pozo", "idle_from"], "left_anti")
    spans = stretches.groupBy("pozo").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    covered = F.col("fecha_inicio").between(F.col("first"), F.col("last"))
    unseen = placed.where("stop IS NULL").drop("stop").join(spans, "pozo", "left")
    unseen = unseen.select("pozo", "fecha_inicio", F.when(covered, "not seen").otherwise("no readings").alias("finding"))
    found = confirmed.unionByName(unlogged).unionByName(unseen, allowMissingColumns=True)
    return found.select("pozo", "fecha_inicio", "idle_from", "idle_to", "running_again", "finding")
