"""Column functions: time text, local days and lines, value text, file names, load ids."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pumpline.functions.filenames import route, well_from_name
from pumpline.functions.ids import file_load_id
from pumpline.functions.localtime import compact_day, local_day, local_minute_text
from pumpline.functions.numtext import number_texts, value_text, value_text_py
from pumpline.functions.timeparse import parse_reading_time, parse_run_date


def one(spark, value, dtype, expr):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2022-11-01 00:10:00-06:00", dt.datetime(2022, 11, 1, 6, 10)),
        ("2022-07-01 00:00:00-0500", dt.datetime(2022, 7, 1, 5, 0)),
        ("2022-07-01T00:00:00-05:00", None),
        ("2022-07-01 00:00:00.000-05:00", None),
        ("2022-07-01 00:00:00", None),
        ("2022-07-01 00:00:00Z", None),
        ("2023-02-30 00:00:00-06:00", None),
        (" 2022-07-01 00:00:00-05:00", None),
        ("", None),
        (None, None),
    ],
)
def test_reading_time(spark, text, expected):
    assert one(spark, text, "string", parse_reading_time) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-08-23T23:40:00-06:00", dt.datetime(2023, 8, 24, 5, 40)),
        ("2023-08-24 00:30:00-0600", dt.datetime(2023, 8, 24, 6, 30)),
        ("n/a", None),
        ("24/08/2023 00:30", None),
        ("2023-08-24 00:30:00", None),
        ("", None),
    ],
)
def test_run_date(spark, text, expected):
    assert one(spark, text, "string", parse_run_date) == expected


def test_session_zone_does_not_change_parsing_or_local_text(spark):
    df = spark.createDataFrame([("2022-10-30 01:30:00-05:00",)], "t string").select(
        parse_reading_time(F.col("t")).alias("ts")
    )
    before = df.select(local_minute_text(F.col("ts"), "America/Mexico_City").alias("x"), "ts").first()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(local_minute_text(F.col("ts"), "America/Mexico_City").alias("x")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before.x == after.x == "2022-10-30 01:30"


def test_repeated_local_hour_gives_150_slots(spark):
    # 2022-10-30 in Mexico City repeats 01:00-02:00, so a 10-minute series has 150 slots that day.
    start = dt.datetime(2022, 10, 30, 5, 0)  # local midnight, UTC-5
    rows = [(start + dt.timedelta(minutes=10 * k),) for k in range(160)]
    df = spark.createDataFrame(rows, "ts timestamp")
    days = df.groupBy(local_day(F.col("ts"), "America/Mexico_City").alias("d")).count().collect()
    assert {r.d: r["count"] for r in days}[dt.date(2022, 10, 30)] == 150


def test_compact_day(spark):
    assert one(spark, dt.date(2022, 11, 1), "date", compact_day) == "20221101"


@pytest.mark.parametrize(
    "value,text",
    [
        (8.0, "8.0"),
        (0.0, "0.0"),
        (0.0005, "0.0005"),
        (0.00001, "1e-05"),
        (1.5e-07, "1.5e-07"),
        (12345678.9, "12345678.9"),
        (1e16, "1e+16"),
        (2e23, "2e+23"),
        (55.125, "55.125"),
        (float("nan"), "nan"),
        (None, "null"),
    ],
)
def test_value_text(spark, value, text):
    assert one(spark, value, "double", value_text) == text
    assert value_text_py(value) == text


def test_file_routing_and_well_ids(spark):
    names = [
        "KAAN-00417_all.csv",
        "BEC_KAAN-00417_all.csv",
        "Eventos_KAAN-417_all.csv",
        "kaan-1_all.csv",
        "notes.txt",
    ]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    routed = {r.f: r.t for r in df.select("f", route(F.col("f")).alias("t")).collect()}
    assert routed == {
        "KAAN-00417_all.csv": "sensor_data",
        "BEC_KAAN-00417_all.csv": "equipos",
        "Eventos_KAAN-417_all.csv": "eventos",
        "kaan-1_all.csv": None,
        "notes.txt": None,
    }
    assert one(spark, "KAAN-00417_all.csv", "string", lambda c: well_from_name(c, "sensor_data")) == "00417"


def test_bad_file_name_fails_naming_the_file(spark):
    df = spark.createDataFrame([("KAAN-x_all.csv",)], "f string")
    with pytest.raises(Exception, match="KAAN-x_all.csv"):
        df.select(well_from_name(F.col("f"), "sensor_data")).collect()


def test_load_ids_are_uuid4_per_file(spark):
    df = spark.createDataFrame([("a.csv",), ("a.csv",), ("b.csv",)], "f string")
    ids = [r.i for r in df.select(file_load_id("seed", F.col("f")).alias("i")).collect()]
    assert ids[0] == ids[1] != ids[2]
    for i in ids:
        assert len(i) == 36 and i == i.lower() and i[14] == "4" and i[19] in "89ab"
    other = df.select(file_load_id("other-seed", F.col("f")).alias("i")).first().i
    assert other != ids[0]


def test_number_texts_of_an_array_follow_the_rule():
    edges = [10.0**e * f for e in range(-7, 19) for f in (1, -1, 1.5, 0.1 + 0.2, 0.9999999999999999)]
    values = [None, float("nan"), float("inf"), -0.0, 0.0, 2e23, 5e-324, 123456789.125, *edges]
    assert number_texts(pa.array(values, pa.float64())).to_pylist() == list(map(value_text_py, values))
