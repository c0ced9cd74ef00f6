"""Small hand-written export tables for golden and edge-case tests.

All rows are made up for the tests: two wells, a few readings, two runs and
four stoppages, with the expected results worked out by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from pumpline.config import SENSORS
from pumpline.sources.exports import Exports

LANDED = dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc)


def reading_row(file: str, ts: str | None, **values) -> tuple:
    return (file, LANDED, ts, *[values.get(s) for s in SENSORS])


def exports(spark: SparkSession, readings: list[tuple], runs: list[tuple], stoppages: list[tuple]) -> Exports:
    reading_schema = "source_file string, landed_at timestamp, timestamp string, " + ", ".join(
        f"{s} double" for s in SENSORS
    )
    run_schema = (
        "source_file string, landed_at timestamp, numero_equipo int, modelo_bomba string, marca_bomba string, "
        "modelo_motor string, fecha_entrada_operacion string, fecha_salida_operacion string"
    )
    stop_schema = (
        "source_file string, landed_at timestamp, categoria_principal string, categoria_secundaria string, "
        "fecha_paro string, fecha_reinicio string, comentario string"
    )
    ledger = spark.createDataFrame([], "file_name string, ingestion_timestamp timestamp")
    return Exports(
        spark.createDataFrame(readings, reading_schema),
        spark.createDataFrame(runs, run_schema),
        spark.createDataFrame(stoppages, stop_schema),
        ledger,
    )


def golden(spark: SparkSession) -> Exports:
    r = "KAAN-139_all.csv"
    readings = [
        reading_row(r, "2023-08-23 23:30:00-06:00", corriente_entrada=1.0, temp_motor=80.0),
        reading_row(r, "2023-08-23 23:50:00-06:00", corriente_entrada=8.0),
        reading_row(r, "2023-08-24 00:05:00-06:00", corriente_entrada=99.0, temp_motor=99.0),
        reading_row(r, "2023-08-24 00:10:00-06:00", corriente_entrada=9.0, temp_motor=90.0),
        reading_row(r, "2023-08-24 00:30:00-06:00", corriente_entrada=10.0, temp_motor=94.0),
        reading_row(r, "2023-08-24T00:40:00-06:00", corriente_entrada=7.0, temp_motor=70.0),
        reading_row("KAAN-007_all.csv", "2023-08-24 00:00:00-06:00", presion_entrada=120.0, corriente_entrada=3.5),
    ]
    b = "BEC_KAAN-139_all.csv"
    runs = [
        (b, LANDED, 5, "P-1", "Acme", "M-1", "2023-08-23T23:40:00-06:00", "2023-08-24 00:30:00-06:00"),
        (b, LANDED, 6, "P-2", "Acme", "M-2", "2023-08-24 00:30:00-0600", None),
    ]
    e = "Eventos_KAAN-139_all.csv"
    stoppages = [
        (e, LANDED, "Programado", "Mantenimiento", "2023-08-23 23:45:00-06:00", "2023-08-24T00:15:00-06:00", "inside"),
        (e, LANDED, "No programado", "Falla", "2023-08-24 00:20:00-06:00", "2023-08-24 00:50:00-06:00", "straddles"),
        (e, LANDED, "No programado", "Falla", "2023-08-24 00:25:00-06:00", None, "open in closed run"),
        (e, LANDED, "No programado", "Falla", "2023-08-24 01:00:00-06:00", None, "open in open run"),
    ]
    return exports(spark, readings, runs, stoppages)
