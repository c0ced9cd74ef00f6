"""Edge cases of status, latest run, rounding, line order and empty input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import fixtures
from pumpline.config import SENSORS
from pumpline.operators import documents, profile
from pumpline.plans.frames import LakeFrames

RUN_SCHEMA = (
    "pozo string, numero_equipo int, modelo_bomba string, marca_bomba string, modelo_motor string, "
    "fecha_entrada_operacion timestamp, fecha_salida_operacion timestamp"
)


def runs(spark, rows):
    return spark.createDataFrame(rows, RUN_SCHEMA)


def test_end_equal_to_as_of_is_inactive_and_future_start_is_active(spark):
    as_of = dt.datetime(2024, 1, 1)
    df = runs(
        spark,
        [
            ("1", 1, "m", "b", "4500", dt.datetime(2023, 1, 1), as_of),
            ("1", 2, "m", "b", "4500", dt.datetime(2025, 1, 1), None),
            ("1", 3, "m", "b", "4500", dt.datetime(2023, 1, 1), as_of + dt.timedelta(microseconds=1)),
        ],
    )
    status = {r.numero_equipo: r.estado_equipo for r in profile.equipment_status(df, as_of).collect()}
    assert status == {1: "inactivo", 2: "activo", 3: "activo"}


def test_null_start_is_latest_and_null_run_counts_once(spark):
    df = runs(
        spark,
        [
            ("1", 4, "m", "b", "x", dt.datetime(2023, 5, 1), None),
            ("1", None, "m", "b", "x", None, dt.datetime(2023, 6, 1)),
            ("1", None, "m", "b", "x", dt.datetime(2023, 1, 1), None),
            ("1", 4, "m", "b", "x", dt.datetime(2023, 5, 1), None),
            ("2", 7, "m", "b", "x", dt.datetime(2023, 5, 1), None),
            ("2", 8, "m", "b", "x", dt.datetime(2023, 5, 1), None),
        ],
    )
    latest = {r.pozo: r for r in profile.latest_run_per_well(profile.equipment_status(df, "2024-01-01")).collect()}
    assert latest["1"].numero_equipo is None and latest["1"].fecha_entrada is None
    assert latest["2"].numero_equipo == 8  # tie on start goes to the highest run number
    counts = {r.pozo: r.cantidad_equipos for r in profile.run_count_per_well(df).collect()}
    assert counts == {"1": 2, "2": 2}


def test_rounding_before_the_threshold(spark):
    ratios = spark.createDataFrame([(1799, 2000), (201, 400), (65242, 65311)], "v long, t long")
    got = [r.p for r in ratios.select(profile.round3(F.col("v") / F.col("t")).alias("p")).collect()]
    assert got == [0.9, 0.502, 0.999]


def test_lines_of_one_instant_follow_sensor_name_order(spark):
    ts = dt.datetime(2023, 1, 1, 6, 0)
    long = spark.createDataFrame(
        [("1", 1, ts, "temp_motor", 2.0), ("1", 1, ts, "frecuencia", None), ("1", 1, ts, "corriente_entrada", 1.0)],
        "pozo string, numero_equipo int, timestamp timestamp, sensor string, valor double",
    )
    (chunk,) = documents.daily_chunks(long, "UTC").collect()
    assert chunk.content.split("\n") == [
        "2023-01-01 06:00 | corriente_entrada: 1.0",
        "2023-01-01 06:00 | frecuencia: null",
        "2023-01-01 06:00 | temp_motor: 2.0",
    ]
    assert chunk.id == "1-1-20230101"


def test_documents_gather_readings_as_numbers_in_line_order(spark):
    ts = [dt.datetime(2023, 1, 1, 6, m) for m in (10, 0, 0, 0)]
    values = [(1e-05, None), (None, 2.0), (float("nan"), 0.0), (3.5, -0.0)]
    rows = [(t, b, a, 9.0, "1", 1) for t, (a, b) in zip(ts, values)]
    lecturas = spark.createDataFrame(rows, "timestamp timestamp, b double, `a.1` double, c double, pozo string, numero_equipo int")
    valid = spark.createDataFrame([("1", 1, "a.1"), ("1", 1, "b"), ("2", 1, "c")], "pozo string, numero_equipo int, sensor string")
    chunks = documents.chunks_of_readings(lecturas, valid, "UTC")
    (chunk,) = chunks.collect()
    expected = ["00 | a.1: 3.5", "00 | a.1: nan", "00 | a.1: null", "00 | b: -0.0", "00 | b: 0.0", "00 | b: 2.0", "10 | a.1: 1e-05", "10 | b: null"]
    assert chunk.content.split("\n") == [f"2023-01-01 06:{line}" for line in expected]
    assert documents.daily_chunks(documents.valid_sensor_readings(lecturas.withColumnRenamed("a.1", "a"), valid.replace("a.1", "a")), "UTC").first().content == chunk.content.replace("a.1", "a")


def test_days_of_a_series_are_gathered_once_and_split_by_local_day(spark):
    ts = [dt.datetime(2022, 12, 31, 5), dt.datetime(2022, 12, 31, 7), dt.datetime(2023, 1, 1, 5, 50), dt.datetime(2023, 1, 1, 6)]
    lecturas = spark.createDataFrame([(t, 1.0, "1", 1) for t in ts], "timestamp timestamp, a double, pozo string, numero_equipo int")
    valid = spark.createDataFrame([("1", 1, "a")], "pozo string, numero_equipo int, sensor string")
    chunks = documents.chunks_of_readings(lecturas, valid, "America/Mexico_City")
    exchanges = [line for line in chunks._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    lines = {r.id: r.content.split("\n") for r in chunks.collect()}
    assert lines == {
        "1-1-20221230": ["2022-12-30 23:00 | a: 1.0"],
        "1-1-20221231": ["2022-12-31 01:00 | a: 1.0", "2022-12-31 23:50 | a: 1.0"],
        "1-1-20230101": ["2023-01-01 00:00 | a: 1.0"],
    }
    assert sum("_year" in line for line in exchanges) == 1 and not any("_month" in line for line in exchanges)


def test_marks_tell_zeros_nulls_and_values_apart(spark):
    ts = dt.datetime(2023, 1, 1, 6)
    rows = [(str(i), 1, ts, "a", v) for i, v in enumerate((0.0, -0.0, None, float("nan"), 1.0))]
    long = spark.createDataFrame(rows, "pozo string, numero_equipo int, timestamp timestamp, sensor string, valor double")
    assert len({r.hashes for r in documents.chunk_marks(long, "UTC").collect()}) == 5


def test_empty_input_gives_empty_tables_with_full_schema(spark):
    e = fixtures.exports(spark, [], [], [])
    f = LakeFrames(e, as_of="2024-01-01")
    assert f.lecturas.count() == 0
    assert f.lecturas.columns == ["timestamp", *SENSORS, "pozo", "numero_equipo"]
    assert f.coverage.count() == 0
    assert f.daily_chunks.count() == 0
    assert f.daily_chunks.columns == ["id", "content", "pozo", "numero_equipo", "fecha"]
    assert f.well_summary.count() == 0


def test_two_readings_at_one_grid_time_are_both_kept_in_value_order(spark):
    r = "KAAN-1_all.csv"
    e = fixtures.exports(
        spark,
        [
            fixtures.reading_row(r, "2023-01-01 00:00:00-06:00", frecuencia=1.0),
            fixtures.reading_row(r, "2023-01-01 00:10:00-06:00", frecuencia=5.0),
            fixtures.reading_row(r, "2023-01-01 00:10:00-06:00", frecuencia=3.0),
            fixtures.reading_row(r, "2023-01-01 00:20:00-06:00"),
            fixtures.reading_row(r, "2023-01-01 00:30:00-06:00", frecuencia=9.0),
        ],
        [("BEC_KAAN-1_all.csv", fixtures.LANDED, 1, "m", "b", "x", "2022-12-31 00:00:00-06:00", None)],
        [],
    )
    rows = LakeFrames(e).lecturas.select("timestamp", "frecuencia").collect()
    values = sorted((r.timestamp, r.frecuencia) for r in rows)
    t = dt.datetime(2023, 1, 1, 6, 0)
    # Positions: 00:00 1.0, 00:10 3.0, 00:10 5.0, 00:20 (null), 00:30 9.0 -> fill 5 + 1 * (9 - 5) / 2
    assert values == [
        (t, 1.0),
        (t + dt.timedelta(minutes=10), 3.0),
        (t + dt.timedelta(minutes=10), 5.0),
        (t + dt.timedelta(minutes=20), 7.0),
        (t + dt.timedelta(minutes=30), 9.0),
    ]


def test_off_grid_readings_are_discarded(spark):
    r = "KAAN-1_all.csv"
    e = fixtures.exports(
        spark,
        [
            fixtures.reading_row(r, "2023-01-01 00:03:00-06:00", frecuencia=1.0),
            fixtures.reading_row(r, "2023-01-01 00:13:00-06:00", frecuencia=2.0),
            fixtures.reading_row(r, "2023-01-01 00:35:00-06:00", frecuencia=3.0),
        ],
        [("BEC_KAAN-1_all.csv", fixtures.LANDED, 1, "m", "b", "x", "2022-12-31 00:00:00-06:00", None)],
        [],
    )
    rows = sorted((r.timestamp.minute, r.frecuencia) for r in LakeFrames(e).lecturas.collect())
    assert rows == [(3, 1.0), (13, 2.0), (23, None), (33, None)]
