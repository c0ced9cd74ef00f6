"""A hand-worked example through bronze, silver and gold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import fixtures
from pumpline.operators import intervals, profile
from pumpline.plans.frames import LakeFrames

AS_OF = "2024-01-01T00:00:00+00:00"
UTC = dt.timezone.utc


def utc(y, mo, d, h, mi):
    return dt.datetime(y, mo, d, h, mi)


def frames(spark):
    return LakeFrames(fixtures.golden(spark), as_of=AS_OF)


def test_bronze_keeps_every_row_and_the_well_id(spark):
    f = frames(spark)
    rows = f.bronze_readings.collect()
    assert len(rows) == 7
    assert sum(r.timestamp is None for r in rows) == 1  # the T separator is not a reading time
    well7 = [r for r in rows if r.pozo == "007"]
    assert len(well7) == 1 and well7[0].corriente_entrada == 3.5 and well7[0].presion_entrada == 120.0


def test_readings_in_runs(spark):
    rows = frames(spark).readings_in_runs.select("timestamp", "numero_equipo").collect()
    assert len(rows) == 5  # 23:30 precedes every run; well 007 has no run; 00:30 is in both runs
    assert sorted(r.numero_equipo for r in rows if r.timestamp == utc(2023, 8, 24, 6, 30)) == [5, 6]


def test_interpolated_series(spark):
    rows = frames(spark).lecturas.orderBy("timestamp").collect()
    assert [r.numero_equipo for r in rows] == [5] * 5  # run 6 has a single reading
    assert [r.timestamp for r in rows] == [
        utc(2023, 8, 24, 5, 50),
        utc(2023, 8, 24, 6, 0),
        utc(2023, 8, 24, 6, 10),
        utc(2023, 8, 24, 6, 20),
        utc(2023, 8, 24, 6, 30),
    ]
    assert [r.corriente_entrada for r in rows] == [8.0, 8.5, 9.0, 9.5, 10.0]
    assert [r.temp_motor for r in rows] == [None, None, 90.0, 92.0, 94.0]
    assert all(r.presion_entrada is None for r in rows)


def test_coverage_and_chunks(spark):
    f = frames(spark)
    cov = {r.sensor: r for r in f.coverage.collect()}
    assert (cov["corriente_entrada"].registros_validos, cov["corriente_entrada"].porcentaje_valido) == (5, 1.0)
    assert cov["temp_motor"].porcentaje_valido == 0.6
    assert cov["presion_entrada"].porcentaje_valido == 0.0
    chunks = {r.id: r for r in f.daily_chunks.collect()}
    assert sorted(chunks) == ["139-5-20230823", "139-5-20230824"]
    assert chunks["139-5-20230823"].content == "2023-08-23 23:50 | corriente_entrada: 8.0"
    assert chunks["139-5-20230824"].content == "\n".join(
        [
            "2023-08-24 00:00 | corriente_entrada: 8.5",
            "2023-08-24 00:10 | corriente_entrada: 9.0",
            "2023-08-24 00:20 | corriente_entrada: 9.5",
            "2023-08-24 00:30 | corriente_entrada: 10.0",
        ]
    )
    assert chunks["139-5-20230824"].fecha == dt.date(2023, 8, 24)


def test_utc_days_give_one_chunk(spark):
    f = LakeFrames(fixtures.golden(spark), as_of=AS_OF, tz="UTC")
    assert [r.id for r in f.daily_chunks.collect()] == ["139-5-20230824"]


def test_runs_stoppages_and_wells(spark):
    f = frames(spark)
    status = {r.numero_equipo: r.estado_equipo for r in f.equipment_status.collect()}
    assert status == {5: "inactivo", 6: "activo"}
    events = {r.comentario: r.numero_equipo for r in f.stoppages_in_runs.collect()}
    assert events == {"inside": 5, "open in open run": 6}
    outside = {r.reason for r in intervals.stoppages_outside_runs(f.stoppages_standardized, f.bronze_runs).collect()}
    assert outside == {"not_contained", "open_stop"}
    (well,) = f.well_summary.collect()
    assert (well.pozo, well.fecha_entrada, well.ultima_salida, well.estado_actual, well.cantidad_equipos) == (
        "139",
        utc(2023, 8, 24, 6, 30),
        None,
        "activo",
        2,
    )


def test_catalog_lists_sensors_without_values(spark):
    f = frames(spark)
    catalog = f.sensor_catalog.collect()
    assert len(catalog) == 10
    empty = profile.catalog_without_data(f.coverage).select("sensor").collect()
    assert "presion_entrada" in {r.sensor for r in empty}
    assert f.coverage.where(F.col("sensor") == "timestamp").count() == 0
