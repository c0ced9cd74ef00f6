"""Risk of an unscheduled pump stoppage, learned from past stoppages.

Every 12 hours each well gets one prediction. Its features compare the last 12
hours of every sensor with the week before, so wells at different levels share
one model; nothing read at or after the prediction time enters them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpline.functions.sensors import named, sensor_columns

STEP_SECONDS = 12 * 3600
STEPS_BEFORE = 14
STEPS_AHEAD = 2


def drift_features(readings: DataFrame) -> DataFrame:
    """``pozo, at, features``: per sensor, how far the 12 hours before ``at`` lie from the week before them.

    The distance is in standard deviations of the week's 12-hour means, held to 10; without
    readings on either side it is 0. Readings of a stopped pump (no motor current) don't count.
    """
    sensors = sensor_columns(readings)
    running = readings.where("corriente_motor > 0")
    step = F.floor(F.unix_seconds("timestamp") / STEP_SECONDS) + 1
    means = running.groupBy("pozo", step.alias("step")).agg(*[F.avg(F.nanvl(named(s), F.lit(None))).alias(f"m{i}") for i, s in enumerate(sensors)])
    week = Window.partitionBy("pozo").orderBy("step").rangeBetween(-STEPS_BEFORE, -1)

    def drift(mean: str):
        spread = F.greatest(F.stddev(mean).over(week), F.abs(F.avg(mean).over(week)) * 0.001)
        away = F.try_divide(F.col(mean) - F.avg(mean).over(week), spread)
        return F.coalesce(F.greatest(F.least(away, F.lit(10.0)), F.lit(-10.0)), F.lit(0.0))

    drifts = means.select("pozo", "step", *[drift(f"m{i}").alias(f"d{i}") for i in range(len(sensors))])
    both = [f"d{i}" for i in range(len(sensors))] + [f"a{i}" for i in range(len(sensors))]
    sized = drifts.withColumns({f"a{i}": F.abs(f"d{i}") for i in range(len(sensors))})
    at = F.timestamp_seconds(F.col("step") * STEP_SECONDS)
    return VectorAssembler(inputCols=both, outputCol="features").transform(sized).select("pozo", at.alias("at"), "features")


def stoppage_risk(readings: DataFrame, stoppages: DataFrame, train_share: float = 0.7) -> DataFrame:
    """``pozo, at, risk, stopped, held_out`` for every 12 hours with readings.

    ``stopped`` tells whether an unscheduled stoppage began within a day from ``at``. The
    model learns from the first ``train_share`` of the time covered, less the last day of it,
    whose outcome lies beyond; later rows are ``held_out``.
    """
    unscheduled = stoppages.where(F.lower(F.trim("tipo_evento")) == "no programado")
    step = F.floor(F.unix_seconds("fecha_inicio") / STEP_SECONDS)
    warned = F.explode(F.sequence(step - STEPS_AHEAD + 1, step))
    labels = unscheduled.select("pozo", warned.alias("step")).distinct().select(
        "pozo", F.timestamp_seconds(F.col("step") * STEP_SECONDS).alias("at"), F.lit(1.0).alias("label")
    )
    rows = drift_features(readings).join(labels, ["pozo", "at"], "left").fillna(0.0, ["label"])
    span = readings.agg(F.min(F.unix_seconds("timestamp")).alias("lo"), F.max(F.unix_seconds("timestamp")).alias("hi")).first()
    if span.lo is None:
        raise ValueError("no readings to learn from")
    split = int(span.lo + train_share * (span.hi - span.lo))
    known = F.unix_seconds("at") + STEPS_AHEAD * STEP_SECONDS <= split
    model = Pipeline(stages=[LogisticRegression(regParam=0.001)]).fit(rows.where(known))
    return model.transform(rows).select(
        "pozo",
        "at",
        vector_to_array("probability")[1].alias("risk"),
        (F.col("label") == 1).alias("stopped"),
        (F.unix_seconds("at") >= split).alias("held_out"),
    )
