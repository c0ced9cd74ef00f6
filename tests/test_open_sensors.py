"""Readings exports with sensors that no list names. All file texts are made up for the tests."""

from __future__ import annotations

import fixtures
import pytest

from pumpline.plans.open_sensors import refresh_from_files
from pumpline.plans.refresh import fresh_lake
from pumpline.sources.csv_files import csv_records, refused_files, sensor_names

RUN = ("BEC_KAAN-{}_all.csv", fixtures.LANDED, 1, "m", "b", "x", "2022-12-31 00:00:00-06:00", None)


def files(spark, texts: dict[str, str]):
    rows = [(f"KAAN-{well}_all.csv", fixtures.LANDED, text) for well, text in texts.items()]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, content string")


def test_a_new_sensor_reaches_the_chunks_and_a_bad_file_is_refused_alone(spark):
    texts = {
        "01": 'timestamp,"par ""B"", eje.1",`torque`\n'
        "2023-01-01 00:00:00-06:00,1.5,\n2023-01-01 00:10:00-06:00,,7\n2023-01-01 00:20:00-06:00,2.5,NaN\n",
        "02": "zeta,timestamp\n1,2023-01-01 00:00:00-06:00\n1e1,2023-01-01 00:10:00-06:00\n",
        "03": 'timestamp,ok,malo\n2023-01-01 00:00:00-06:00,1,"12,5"\n2023-01-01 00:10:00-06:00,2,3\n',
        "04": "timestamp,vacio\n",
    }
    runs = fixtures.exports(spark, [], [(RUN[0].format(w), *RUN[1:]) for w in texts], []).runs
    lake = fresh_lake(spark, "test")
    chunks = {r.id: r.content.split("\n") for r in refresh_from_files(lake, files(spark, texts), runs).collect()}
    assert chunks == {
        "01-1-20230101": [
            '2023-01-01 00:00 | par "B", eje.1: 1.5',
            '2023-01-01 00:10 | par "B", eje.1: 2.0',
            '2023-01-01 00:20 | par "B", eje.1: 2.5',
        ],
        "02-1-20230101": ["2023-01-01 00:00 | zeta: 1.0", "2023-01-01 00:10 | zeta: 10.0"],
    }
    assert [tuple(r) for r in lake.read("bronze", "refused_files").collect()] == [("KAAN-03_all.csv", ["malo"])]
    written = lake.spark.table(f"`{lake.database('silver')}`.lecturas_silver").columns
    assert written == ["timestamp", "`torque`", 'par "B", eje.1', "vacio", "zeta", "pozo", "numero_equipo"]
    assert lake.read("bronze", "sensor_data").where("source_file = 'KAAN-03_all.csv'").count() == 0


def test_files_need_no_stoppages_to_be_taken_in(spark):
    lake = fresh_lake(spark, "no_stoppages")
    runs = fixtures.exports(spark, [], [(RUN[0].format("01"), *RUN[1:])], []).runs
    refresh_from_files(lake, files(spark, {"01": "timestamp,flujo\n2023-01-01 00:00:00-06:00,1\nnever,2\n"}), runs)
    assert sorted(r.flujo for r in lake.read("bronze", "sensor_data").collect()) == [1.0, 2.0]


def test_names_that_differ_only_in_case_are_an_error(spark):
    records = csv_records(files(spark, {"1": "timestamp,Flujo\n", "2": "timestamp,flujo\n"}))
    assert refused_files(records).count() == 0
    with pytest.raises(ValueError, match="clash"):
        sensor_names(records)


def test_each_export_is_one_bronze_part(spark):
    """Sixteen scan tasks that each hold rows of every file still give one part per file."""
    from pumpline.plans import jobs

    rows = [
        fixtures.reading_row(f"KAAN-{w}_all.csv", f"2023-01-01 00:{m:02d}:00-06:00", frecuencia=1.0)
        for m in range(48)
        for w in range(3)
    ]
    exports = fixtures.exports(spark, rows, [], [])
    spread = type(exports)(exports.readings.repartition(16), exports.runs, exports.stoppages, exports.ledger)
    lake = fresh_lake(spark, "parts")
    jobs.ingest_bronze(lake, spread)
    assert len(lake.read("bronze", "sensor_data").inputFiles()) == 3
