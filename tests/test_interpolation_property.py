"""Resampling and interpolation against a direct Python restatement, on generated series."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pumpline.operators import timeseries

STEP = 600_000_000
T0 = dt.datetime(2023, 1, 1)

value = st.one_of(st.none(), st.just(float("nan")), st.floats(-100, 100, allow_nan=False).map(lambda x: round(x, 3)))
reading = st.tuples(
    st.sampled_from(["01", "02"]),
    st.sampled_from([1, 2, None]),
    st.integers(0, 40),  # minutes * 10 / 3: mixes grid and off-grid times
    value,
    value,
)


def expected_rows(rows):
    series = {}
    for pozo, run, third_minutes, a, b in rows:
        series.setdefault((pozo, run), []).append((third_minutes * 200_000_000, a, b))
    out = []
    for (pozo, run), rs in series.items():
        if len(rs) < 2:
            continue
        first = min(r[0] for r in rs)
        last = max(r[0] for r in rs)
        grid = []
        for k in range((last - first) // STEP + 1):
            at = [r for r in rs if r[0] == first + k * STEP]
            if at:
                grid.extend((k, r[1], r[2]) for r in at)
            else:
                grid.append((k, None, None))

        def key(row):
            return (row[0],) + tuple((v is None, 1 if v is not None and math.isnan(v) else 0, v or 0) for v in row[1:])

        grid.sort(key=key)
        filled = [list(g) for g in grid]
        for col in (1, 2):
            known = [i for i, g in enumerate(grid) if g[col] is not None]
            for i, g in enumerate(grid):
                if g[col] is not None:
                    continue
                lo = [j for j in known if j < i]
                hi = [j for j in known if j > i]
                if lo and hi:
                    i_lo, i_hi = lo[-1], hi[0]
                    vlo, vhi = grid[i_lo][col], grid[i_hi][col]
                    filled[i][col] = vlo + (i - i_lo) * ((vhi - vlo) / (i_hi - i_lo))
        for k, a, b in filled:
            out.append((T0 + dt.timedelta(microseconds=first + k * STEP), a, b, pozo, run))
    return out


def norm(rows):
    def n(v):
        if isinstance(v, float) and math.isnan(v):
            return "nan"
        return v

    return sorted((tuple(n(v) for v in r) for r in rows), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=0, max_size=25), block=st.sampled_from([2, 3, 1 << 20]))
def test_interpolation_matches_direct_restatement(spark, rows, block):
    data = [
        (T0 + dt.timedelta(microseconds=t * 200_000_000), a, b, pozo, run) for pozo, run, t, a, b in rows
    ]
    df = spark.createDataFrame(data, "timestamp timestamp, a double, b double, pozo string, numero_equipo int")
    got = timeseries.interpolate(df, block_slots=block).collect()
    assert norm(tuple(r) for r in got) == norm(expected_rows(rows))


def test_partitioning_changes_nothing(spark, data_root):
    import os

    from pumpline.plans.frames import LakeFrames

    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = LakeFrames.from_folder(spark, folder).lecturas.collect()
            results.append(norm(tuple(r) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_all_sensors_find_their_neighbours_in_two_passes(spark):
    """Looking for neighbours sensor by sensor would read each series twice for every sensor."""
    rows = [("01", 1, T0, 1.0, None), ("01", 1, T0 + dt.timedelta(minutes=20), 3.0, 2.0)]
    readings = spark.createDataFrame(rows, "pozo string, numero_equipo int, timestamp timestamp, a double, b double")
    filled = timeseries.interpolate(readings.select("timestamp", "a", "b", "pozo", "numero_equipo"))
    assert sorted((r.a, r.b) for r in filled.collect()) == [(1.0, None), (2.0, None), (3.0, 2.0)]
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert "lead(" not in plan


def test_empty_slots_become_rows_after_the_windows(spark):
    """Made before them, they would be shuffled and sorted along with the readings."""
    rows = [("01", 1, T0, 1.0), ("01", 1, T0 + dt.timedelta(days=1), 145.0)]
    readings = spark.createDataFrame(rows, "pozo string, numero_equipo int, timestamp timestamp, a double")
    filled = timeseries.interpolate(readings.select("timestamp", "a", "pozo", "numero_equipo"))
    assert sorted(r.a for r in filled.collect()) == [float(i) for i in range(1, 146)]
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and plan.index("Generate explode") < plan.index("Window")
