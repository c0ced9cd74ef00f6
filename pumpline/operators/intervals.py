"""Interval joins between readings or stoppages and the pump runs of their well.

A run's operating period is ``[start, end]``, both bounds inclusive, and a null
end means the run is still open. Both joins are equi-joins on the well plus a
range condition, so Spark evaluates the range only among runs of the same
well (a handful), never across wells. Readings also join on the week they fall
into: weeks are counted in a cycle of 64, and a run has one row for each of them
that it covers. However many readings one well has, they spread over 64 keys.
The runs side stays small (it grows with the number of wells, not readings), so
adaptive execution broadcasts it after measuring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpline.functions.sensors import named, sensor_columns


#: Weeks after which the time buckets of the readings joins start again, so that an open run needs no last one.
WEEKS = 64


def _week(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(7 * 86400))


def _runs_by_week(runs: DataFrame) -> DataFrame:
    """The runs side with one row for each week of the cycle, ``_r_week``, that the run covers."""
    side = _runs_side(runs)
    first, last = _week(F.col("_r_start")), _week(F.col("_r_end"))
    whole_cycle = first + F.lit(WEEKS - 1)
    weeks = F.sequence(first, F.greatest(first, F.least(F.coalesce(last, whole_cycle), whole_cycle)))
    return side.withColumn("_r_week", F.explode(weeks)).withColumn("_r_week", F.pmod("_r_week", F.lit(WEEKS)))


def _in_run(ts: Column) -> Column:
    """Join condition of a reading at ``ts`` with the runs of its well by week."""
    return (F.col("pozo") == F.col("_r_pozo")) & (F.pmod(_week(ts), F.lit(WEEKS)) == F.col("_r_week")) & _covers(ts)


def _runs_side(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("fecha_entrada_operacion").isNotNull()).select(
        F.col("pozo").alias("_r_pozo"),
        F.col("numero_equipo").alias("_r_run"),
        F.col("fecha_entrada_operacion").alias("_r_start"),
        F.col("fecha_salida_operacion").alias("_r_end"),
    )


def _covers(ts: Column) -> Column:
    return (ts >= F.col("_r_start")) & (F.col("_r_end").isNull() | (ts <= F.col("_r_end")))


def _contains(start: Column, end: Column) -> Column:
    return (start >= F.col("_r_start")) & (
        F.col("_r_end").isNull() | (end.isNotNull() & (end <= F.col("_r_end")))
    )


def readings_in_runs(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Each reading paired with every run of its well whose period covers its time.

    A reading on a shared boundary or inside overlapping runs appears once per
    run; readings with a null time, of wells without runs, or outside every run
    are dropped. Equipment columns are not carried.
    """
    sensors = [named(s) for s in sensor_columns(readings)]
    r = readings.where(F.col("timestamp").isNotNull()).select("timestamp", *sensors, "pozo")
    joined = r.join(_runs_by_week(runs), _in_run(F.col("timestamp")), "inner")
    return joined.select("timestamp", *sensors, "pozo", F.col("_r_run").alias("numero_equipo"))


def readings_outside_runs(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per well of the readings: timed readings, those no run covers, null times, and whether it has runs."""
    per_well = readings.groupBy("pozo").agg(
        F.count("timestamp").alias("readings"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("null_time"),
    )
    timed = readings.where(F.col("timestamp").isNotNull()).select("pozo", "timestamp")
    lost = (
        timed.join(_runs_by_week(runs), _in_run(F.col("timestamp")), "left_anti")
        .groupBy("pozo")
        .agg(F.count(F.lit(1)).alias("outside"))
    )
    wells_with_runs = runs.select(F.col("pozo").alias("_w_pozo")).distinct()
    out = per_well.join(lost, "pozo", "left").join(
        wells_with_runs, per_well["pozo"] == wells_with_runs["_w_pozo"], "left"
    )
    return out.select(
        "pozo",
        "readings",
        F.coalesce(F.col("outside"), F.lit(0)).alias("outside"),
        "null_time",
        F.col("_w_pozo").isNotNull().alias("has_runs"),
    )


def standardize_stoppages(stoppages: DataFrame) -> DataFrame:
    """Categories renamed to ``tipo_evento``/``descripcion``; missing event columns become nulls.

    Values are kept exactly as exported: no trimming or case folding.
    """

    def pick(name: str, dtype: str) -> Column:
        return F.col(name) if name in stoppages.columns else F.lit(None).cast(dtype)

    return stoppages.select(
        pick("pozo", "string").alias("pozo"),
        pick("categoria_principal", "string").alias("tipo_evento"),
        pick("categoria_secundaria", "string").alias("descripcion"),
        pick("fecha_inicio", "timestamp").alias("fecha_inicio"),
        pick("fecha_fin", "timestamp").alias("fecha_fin"),
        pick("comentario", "string").alias("comentario"),
    )


def stoppages_in_runs(standardized: DataFrame, runs: DataFrame) -> DataFrame:
    """Each stoppage paired with every run of its well that wholly contains it.

    An open stoppage matches only open runs; one outlasting its run is dropped;
    its start is never compared with the run end.
    """
    s = standardized.where(F.col("fecha_inicio").isNotNull())
    joined = s.join(
        _runs_side(runs),
        (F.col("pozo") == F.col("_r_pozo")) & _contains(F.col("fecha_inicio"), F.col("fecha_fin")),
        "inner",
    )
    return joined.select(
        "pozo",
        F.col("_r_run").alias("numero_equipo"),
        "tipo_evento",
        "descripcion",
        "fecha_inicio",
        "fecha_fin",
        "comentario",
    )


def stoppages_outside_runs(standardized: DataFrame, runs: DataFrame) -> DataFrame:
    """Stoppages no run contains, with the first reason that applies.

    Reasons in order: ``null_start``, ``no_runs`` (the well has no run row),
    ``open_stop``, ``not_contained``.
    """
    lost = standardized.join(
        _runs_side(runs),
        (F.col("pozo") == F.col("_r_pozo")) & _contains(F.col("fecha_inicio"), F.col("fecha_fin")),
        "left_anti",
    )
    wells_with_runs = runs.select(F.col("pozo").alias("_w_pozo")).distinct()
    flagged = lost.join(wells_with_runs, lost["pozo"] == wells_with_runs["_w_pozo"], "left")
    reason = (
        F.when(F.col("fecha_inicio").isNull(), "null_start")
        .when(F.col("_w_pozo").isNull(), "no_runs")
        .when(F.col("fecha_fin").isNull(), "open_stop")
        .otherwise("not_contained")
    )
    return flagged.select("pozo", "tipo_evento", "fecha_inicio", "fecha_fin", reason.alias("reason"))


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Pairs of distinct runs of one well whose closed periods intersect (a shared instant counts).

    Runs with a null start or number are ignored. ``overlap_end`` is the
    earlier end, null when both are open. The self-join is on the well, whose
    run list is short (one pump is installed at a time).
    """
    base = (
        runs.where(F.col("fecha_entrada_operacion").isNotNull() & F.col("numero_equipo").isNotNull())
        .select(
            "pozo",
            "numero_equipo",
            F.col("fecha_entrada_operacion").alias("start"),
            F.col("fecha_salida_operacion").alias("end"),
        )
        .distinct()
    )
    a = base.select(*[F.col(c).alias(f"a_{c}") for c in base.columns])
    b = base.select(*[F.col(c).alias(f"b_{c}") for c in base.columns])
    cond = (
        (F.col("a_pozo") == F.col("b_pozo"))
        & (F.col("a_numero_equipo") < F.col("b_numero_equipo"))
        & (F.col("a_end").isNull() | (F.col("b_start") <= F.col("a_end")))
        & (F.col("b_end").isNull() | (F.col("a_start") <= F.col("b_end")))
    )
    pairs = a.join(b, cond, "inner")
    return pairs.select(
        F.col("a_pozo").alias("pozo"),
        F.col("a_numero_equipo").alias("run_a"),
        F.col("b_numero_equipo").alias("run_b"),
        F.greatest("a_start", "b_start").alias("overlap_start"),
        F.least("a_end", "b_end").alias("overlap_end"),
    )
