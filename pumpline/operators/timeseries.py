"""Resampling each well-run series onto a 10-minute grid, and linear interpolation.

A series is one ``(pozo, numero_equipo)``; a null run number is one series.
Its grid starts at its first reading and steps 10 minutes of elapsed time up to
its last reading. Readings exactly on a grid time are kept (n readings at one
time give n rows), every other grid time gets one all-null row, and readings
off the grid are discarded. Interior nulls are then filled linearly by row
position, each sensor on its own.

Scale design. A series can be arbitrarily long (one far-future reading in an
open run stretches its grid) and one well may hold a large share of all rows,
so no step keeps more than a block of a series, ``block_slots`` grid slots, in one task.
Nearly all series fit into one block. They are filled reading by reading, and their
empty slots become rows in the last step. For longer ones:

* grid slots are generated in two levels, blocks first, spread by a
  repartition, then slots inside each block;
* slots and on-grid readings meet in one shuffle keyed by
  ``(pozo, run, block)``; every later window and aggregate reuses that
  partitioning;
* interpolation runs per block, and a small per-block summary (row counts,
  first and last non-null value of each sensor) carries neighbours and row
  offsets across block edges.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pumpline.config import GRID_STEP_MICROS
from pumpline.functions.sensors import named, sensor_columns
from pumpline.session import shared_dir

# Sentinel for a null run number inside join and partition keys. Run numbers are
# 32-bit, so a value outside that range never collides with a real one.
_NULL_RUN = -(2**40)

# Grid slots per block: 2**20 ten-minute slots, about 20 years. A block is the
# most one task ever holds of a series; longer series are split across tasks.
DEFAULT_BLOCK_SLOTS = 1 << 20


def run_key(col: Column) -> Column:
    """Non-null stand-in for ``numero_equipo`` so a null run groups and joins as one value."""
    return F.coalesce(col.cast("long"), F.lit(_NULL_RUN))


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def series_bounds(in_runs: DataFrame, step_micros: int = GRID_STEP_MICROS) -> DataFrame:
    """Per series: readings count, first and last time, grid slot count and whether it is kept.

    A series needs at least two readings (counted before gridding) to be kept.
    This is a plain aggregate, combined map-side, so a hot well costs nothing
    extra.
    """
    agg = in_runs.groupBy("pozo", "numero_equipo").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    span = F.unix_micros("last_time") - F.unix_micros("first_time")
    return agg.select(
        "pozo",
        "numero_equipo",
        "n_readings",
        "first_time",
        "last_time",
        (F.floor(span / F.lit(step_micros)) + 1).cast("long").alias("grid_slots"),
        (F.col("n_readings") >= 2).alias("kept"),
    )


# Largest number of series whose bounds are broadcast to every task (about 60
# bytes each); beyond it the readings meet their bounds in a shuffle join.
BROADCAST_SERIES_MAX = 1_000_000


@dataclass(frozen=True)
class GridBounds:
    """Materialized bounds of every series, with what the plan needs to know about them."""

    table: DataFrame  # series_bounds columns plus _nblk
    n_series: int
    multi_block: bool

    def only(self, condition: str) -> GridBounds:
        """The bounds of the series that meet ``condition``."""
        return replace(self, table=self.table.where(condition))

    def side(self) -> DataFrame:
        """The bounds as a join side: broadcast when their checked row count allows it."""
        return F.broadcast(self.table) if self.n_series <= BROADCAST_SERIES_MAX else self.table


def grid_bounds(in_runs: DataFrame, step_micros: int, block_slots: int) -> GridBounds:
    """Compute the series bounds once and checkpoint them in the shared folder.

    The bounds are one row per series, small next to the readings; holding
    them as a checkpoint lets every later step read them instead of
    re-aggregating the readings, and gives an exact size for the broadcast
    decision.
    """
    spark = in_runs.sparkSession
    shared_dir(spark)
    table = (
        series_bounds(in_runs, step_micros)
        .withColumn("_nblk", F.floor((F.col("grid_slots") - 1) / F.lit(block_slots)) + 1)
        .checkpoint(eager=True)
    )
    facts = table.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("kept") & (F.col("_nblk") > 1)).alias("multi")
    ).first()
    return GridBounds(table, facts["n"], facts["multi"] > 0)


def _on_grid_readings(
    in_runs: DataFrame, bounds: GridBounds, step_micros: int, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Readings of kept series with their slot index and whether they sit on the grid."""
    kept = bounds.side().where("kept").select(
        F.col("pozo").alias("_b_pozo"),
        run_key(F.col("numero_equipo")).alias("_b_run"),
        F.unix_micros("first_time").alias("_first_us"),
        *carry,
    )
    r = in_runs.withColumn("_run", run_key(F.col("numero_equipo")))
    joined = r.join(kept, (r["pozo"] == kept["_b_pozo"]) & (r["_run"] == kept["_b_run"]), "inner")
    delta = F.unix_micros("timestamp") - F.col("_first_us")
    return joined.withColumns(
        {
            "_on_grid": F.pmod(delta, F.lit(step_micros)) == 0,
            "_slot": F.floor(delta / F.lit(step_micros)).cast("long"),
        }
    )


def off_grid_counts(in_runs: DataFrame, step_micros: int = GRID_STEP_MICROS) -> DataFrame:
    """Per kept series: readings, those on a grid time, and those the grid discards."""
    bounds = grid_bounds(in_runs, step_micros, DEFAULT_BLOCK_SLOTS)
    tagged = _on_grid_readings(in_runs, bounds, step_micros)
    agg = tagged.groupBy("pozo", "numero_equipo").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(F.col("_on_grid"), 1)).alias("on_grid"),
    )
    return agg.select(
        "pozo",
        "numero_equipo",
        "n_readings",
        "on_grid",
        (F.col("n_readings") - F.col("on_grid")).alias("off_grid"),
    )


def _grid_rows(
    in_runs: DataFrame,
    bounds: GridBounds,
    sensors: tuple[str, ...],
    step_micros: int,
    block_slots: int,
) -> DataFrame:
    """Slots and on-grid readings of kept series, one shuffle keyed by (pozo, run, block).

    Columns: ``pozo, numero_equipo, _run, _blk, _nblk, _slot, _is_reading,
    timestamp, <sensors>``, sorted within each partition by ``_row_order``.
    A slot holding readings keeps exactly those readings; an empty slot is one
    all-null row. ``_nblk`` (blocks in the series) is constant per series and
    rides along as a partition key, so a filter on it reaches the sources.
    """
    n = _partitions(in_runs)
    tagged = _on_grid_readings(in_runs, bounds, step_micros, carry=("_nblk",))
    readings = tagged.where("_on_grid").select(
        "pozo",
        "numero_equipo",
        "_run",
        F.floor(F.col("_slot") / F.lit(block_slots)).alias("_blk"),
        "_nblk",
        "_slot",
        F.lit(True).alias("_is_reading"),
        "timestamp",
        *sensors,
    )

    kept = bounds.table.where("kept").select(
        "pozo",
        "numero_equipo",
        run_key(F.col("numero_equipo")).alias("_run"),
        F.unix_micros("first_time").alias("_first_us"),
        "grid_slots",
        "_nblk",
    )
    # Two-level generation: one row per block, spread over the cluster, then its slots.
    blocks = kept.withColumn(
        "_blk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_nblk") - 1))
    ).repartition(n, "pozo", "_run", "_blk")
    block_start = F.col("_blk") * F.lit(block_slots)
    block_end = F.least(block_start + F.lit(block_slots - 1), F.col("grid_slots") - 1)
    slots = blocks.withColumn("_slot", F.explode(F.sequence(block_start, block_end))).select(
        "pozo",
        "numero_equipo",
        "_run",
        "_blk",
        "_nblk",
        "_slot",
        F.lit(False).alias("_is_reading"),
        F.timestamp_micros(F.col("_first_us") + F.col("_slot") * F.lit(step_micros)).alias("timestamp"),
        *[F.lit(None).cast("double").alias(s) for s in sensors],
    )

    both = readings.unionByName(slots).repartition(n, "pozo", "_run", "_blk")
    # Readings sort before the generated row of their slot, so that row is dropped
    # exactly when the row before it holds the same slot.
    in_block = Window.partitionBy("pozo", "_run", "_blk", "_nblk").orderBy(*_row_order(sensors))
    flagged = both.withColumn("_prev_slot", F.lag("_slot").over(in_block))
    keep = F.col("_is_reading") | F.col("_prev_slot").isNull() | (F.col("_prev_slot") != F.col("_slot"))
    return flagged.where(keep).drop("_prev_slot")


def _plain_names(in_runs: DataFrame) -> tuple[DataFrame, tuple[str, ...], tuple[str, ...]]:
    """The readings with sensors renamed ``v0, v1, ...``, these names, and the result's column names.

    A sensor's own name may hold any character, which column expressions would have to quote.
    """
    sensors = sensor_columns(in_runs)
    plain = tuple(f"v{i}" for i in range(len(sensors)))
    renamed = in_runs.select("timestamp", *[named(s).alias(p) for s, p in zip(sensors, plain)], "pozo", "numero_equipo")
    return renamed, plain, ("timestamp", *sensors, "pozo", "numero_equipo")


def readings_grid(
    in_runs: DataFrame,
    step_micros: int = GRID_STEP_MICROS,
    block_slots: int = DEFAULT_BLOCK_SLOTS,
) -> DataFrame:
    """Each kept series on its grid, sensors as read (no filling)."""
    in_runs, sensors, names = _plain_names(in_runs)
    bounds = grid_bounds(in_runs, step_micros, block_slots)
    grid = _grid_rows(in_runs, bounds, sensors, step_micros, block_slots)
    return grid.select("timestamp", *sensors, "pozo", "numero_equipo").toDF(*names)


def _row_order(sensors: tuple[str, ...]) -> list[Column]:
    # Time, then readings before a generated empty slot, then sensor values in
    # column order: NaN above numbers, nulls last.
    return [F.col("_slot").asc(), F.col("_is_reading").desc()] + [F.col(s).asc_nulls_last() for s in sensors]


def _present(s: str) -> Column:
    return F.when(F.col(s).isNotNull(), F.struct(F.col("_rn").alias("pos"), F.col(s).alias("v")))


def interpolate(
    in_runs: DataFrame,
    step_micros: int = GRID_STEP_MICROS,
    block_slots: int = DEFAULT_BLOCK_SLOTS,
) -> DataFrame:
    """Grid each series and fill interior nulls linearly by row position.

    Within a series rows are ordered by time, then by the sensor values; a null
    at position ``i`` between the nearest non-null ``lo`` (at ``i_lo``) and
    ``hi`` (at ``i_hi``) becomes ``lo + (i - i_lo) * ((hi - lo) / (i_hi - i_lo))``.
    Leading and trailing nulls stay null; NaN is a value.

    Series of one block, nearly all, are filled reading by reading. Longer ones go
    through every slot, with a per-block summary that carries neighbours and row
    offsets across block edges.
    """
    in_runs, sensors, names = _plain_names(in_runs)
    bounds = grid_bounds(in_runs, step_micros, block_slots)
    filled = _fill_short_series(in_runs, bounds.only("_nblk = 1"), sensors, step_micros)
    if bounds.multi_block:
        filled = filled.unionByName(_fill_long_series(in_runs, bounds.only("_nblk > 1"), sensors, step_micros, block_slots))
    return filled.toDF(*names)


def _fill_short_series(in_runs: DataFrame, bounds: GridBounds, sensors: tuple[str, ...], step_micros: int) -> DataFrame:
    """Grid and fill series of one block each.

    Only readings are sorted. Each knows its row position, its nearest values and
    the number of empty slots that follow it; these become rows in the last step.
    """
    tagged = _on_grid_readings(in_runs, bounds, step_micros, carry=("grid_slots",))
    readings = tagged.where("_on_grid").select("pozo", "numero_equipo", "_slot", "grid_slots", "timestamp", *sensors)
    series = Window.partitionBy("pozo", "numero_equipo")
    by_value = [F.col(s).asc_nulls_last() for s in sensors]
    row = F.row_number().over(series.orderBy("_slot", *by_value))
    ranked = readings.repartition(_partitions(in_runs), "pozo", "numero_equipo").withColumn("_row", row)
    # Rows so far: the readings, and one for each slot without any.
    place = F.col("_row") + F.col("_slot") - F.dense_rank().over(series.orderBy("_slot"))
    placed = ranked.withColumn("_rn", (place + 1).cast("long")).drop("_row")

    def nearest(side: str, window: WindowSpec) -> dict[str, Column]:
        values = {f"{side}_{s}": F.last(s, ignorenulls=True).over(window) for s in sensors}
        places = {s: F.last(F.when(F.col(s).isNotNull(), F.col("_rn")), ignorenulls=True) for s in sensors}
        return values | {f"{side}_pos_{s}": p.over(window) for s, p in places.items()}

    forwards, backwards = series.orderBy("_slot", *by_value), series.orderBy(F.desc("_rn"))
    near = placed.withColumns(nearest("_prev", forwards.rowsBetween(Window.unboundedPreceding, 0)))
    following = F.coalesce(F.lag("_slot").over(backwards), F.col("grid_slots"))
    near = near.withColumns(
        nearest("_next", backwards.rowsBetween(Window.unboundedPreceding, -1))
        | {"_empty": F.greatest(following - F.col("_slot") - 1, F.lit(0))}
    )
    rows = near.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), "_empty")))

    def value(s: str) -> Column:
        measured = F.when(F.col("_k") == 0, F.col(s))
        return F.coalesce(measured, _line(s, F.col("_rn") + F.col("_k") - 1, F.lit(0), None, None)).alias(s)

    time = F.timestamp_micros(F.unix_micros("timestamp") + F.col("_k") * F.lit(step_micros))
    return rows.select(time.alias("timestamp"), *map(value, sensors), "pozo", "numero_equipo")


def _fill_long_series(
    in_runs: DataFrame, bounds: GridBounds, sensors: tuple[str, ...], step_micros: int, block_slots: int
) -> DataFrame:
    """Grid and fill series of several blocks each, block by block.

    Neighbours inside a block are the last values so far, going forwards and then
    backwards: one pass each for all sensors, where ``lag`` and ``lead`` that
    ignore nulls would take one pass for each sensor.
    """
    grid = _grid_rows(in_runs, bounds, sensors, step_micros, block_slots)
    in_block = Window.partitionBy("pozo", "_run", "_blk", "_nblk").orderBy(*_row_order(sensors))
    ranked = grid.withColumn("_rn", F.row_number().over(in_block).cast("long"))
    with_near = ranked
    for side, place in (("_prev", F.col("_rn")), ("_next", F.col("_rn").desc())):
        so_far = Window.partitionBy("pozo", "_run", "_blk", "_nblk").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
        near = {f"{side}_{s}": F.last(s, ignorenulls=True).over(so_far) for s in sensors}
        near |= {f"{side}_pos_{s}": F.last(F.when(F.col(s).isNotNull(), F.col("_rn")), ignorenulls=True).over(so_far) for s in sensors}
        with_near = with_near.withColumns(near)

    # Per-block summary: row count, first and last non-null per sensor.
    marked = ranked.withColumns({f"_p_{s}": _present(s) for s in sensors})
    summary = (
        marked
        .groupBy("pozo", "_run", "_blk", "_nblk")
        .agg(
            F.count(F.lit(1)).alias("_cnt"),
            *[F.min(f"_p_{s}").alias(f"_first_{s}") for s in sensors],
            *[F.max(f"_p_{s}").alias(f"_last_{s}") for s in sensors],
        )
    )
    across = Window.partitionBy("pozo", "_run").orderBy("_blk")
    summary = summary.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long"),
    )

    def globalize(c: str) -> Column:
        return F.when(
            F.col(c).isNotNull(),
            F.struct((F.col("_offset") + F.col(c)["pos"] - 1).alias("pos"), F.col(c)["v"].alias("v")),
        )

    carries = summary.select(
        F.col("pozo").alias("_c_pozo"),
        F.col("_run").alias("_c_run"),
        F.col("_blk").alias("_c_blk"),
        "_offset",
        *[globalize(f"_first_{s}").alias(f"_gfirst_{s}") for s in sensors],
        *[globalize(f"_last_{s}").alias(f"_glast_{s}") for s in sensors],
    )
    carry_order = Window.partitionBy("_c_pozo", "_c_run").orderBy("_c_blk")
    carries = carries.select(
        "_c_pozo",
        "_c_run",
        "_c_blk",
        "_offset",
        *[F.expr(f"lag(_glast_{s}, 1) ignore nulls").over(carry_order).alias(f"_cprev_{s}") for s in sensors],
        *[F.expr(f"lead(_gfirst_{s}, 1) ignore nulls").over(carry_order).alias(f"_cnext_{s}") for s in sensors],
    )

    joined = with_near.join(
        carries,
        (with_near["pozo"] == carries["_c_pozo"])
        & (with_near["_run"] == carries["_c_run"])
        & (with_near["_blk"] == carries["_c_blk"]),
        "left",
    )

    offset = F.coalesce(F.col("_offset"), F.lit(0))
    i = offset + F.col("_rn") - 1
    return joined.select(
        "timestamp",
        *[_filled(s, i, offset, F.col(f"_cprev_{s}"), F.col(f"_cnext_{s}")) for s in sensors],
        "pozo",
        "numero_equipo",
    )


def _filled(s: str, i: Column, offset: Column, cprev: Column, cnext: Column) -> Column:
    """Sensor ``s`` with a null filled from its nearest non-null neighbours (global positions)."""
    return F.coalesce(F.col(s), _line(s, i, offset, cprev, cnext)).alias(s)


def _line(s: str, i: Column, offset: Column, cprev: Column | None, cnext: Column | None) -> Column:
    """The value at position ``i`` on the line between the nearest non-null neighbours of sensor ``s``."""
    i_lo, lo = offset + F.col(f"_prev_pos_{s}") - 1, F.col(f"_prev_{s}")
    i_hi, hi = offset + F.col(f"_next_pos_{s}") - 1, F.col(f"_next_{s}")
    if cprev is not None:
        i_lo, lo = F.coalesce(i_lo, cprev["pos"]), F.coalesce(lo, cprev["v"])
        i_hi, hi = F.coalesce(i_hi, cnext["pos"]), F.coalesce(hi, cnext["v"])
    return lo + (i - i_lo) * ((hi - lo) / (i_hi - i_lo))
