"""Streaming ingest over a landing folder the test writes (all rows made up for the test)."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from pumpline.sources.tables import Lake
from pumpline.streaming.ingest import stream_files


def write(path, text):
    path.write_text(text, encoding="utf-8")


def bronze_rows(lake: Lake) -> dict[str, int]:
    df = lake.read("bronze", "sensor_data")
    return {r.source_file: r["count"] for r in df.groupBy("source_file").count().collect()}


def test_each_name_is_taken_once_across_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    lake = Lake(spark, str(tmp_path / "lake"), f"s{uuid.uuid4().hex[:8]}_").create()
    checkpoint = str(tmp_path / "checkpoint")

    write(landing / "KAAN-001_all.csv", "timestamp,frecuencia\n2023-01-01 00:00:00-06:00,1\n")
    stream_files(spark, str(landing), lake, checkpoint).awaitTermination()
    assert bronze_rows(lake) == {"KAAN-001_all.csv": 1}

    # The known file grows in place and a new file arrives; only the new one is taken.
    write(landing / "KAAN-001_all.csv", "timestamp,frecuencia\n2023-01-01 00:00:00-06:00,1\n2023-01-01 00:10:00-06:00,2\n")
    write(landing / "KAAN-002_all.csv", "timestamp,temp_motor,frecuencia\n2023-01-01 00:00:00-06:00,80,3\n")
    stream_files(spark, str(landing), lake, checkpoint).awaitTermination()
    assert bronze_rows(lake) == {"KAAN-001_all.csv": 1, "KAAN-002_all.csv": 1}

    # A restart with nothing new adds nothing.
    stream_files(spark, str(landing), lake, checkpoint).awaitTermination()
    assert bronze_rows(lake) == {"KAAN-001_all.csv": 1, "KAAN-002_all.csv": 1}
    ledger = lake.read("bronze", "ingested_files")
    assert sorted(r.file_name for r in ledger.collect()) == ["KAAN-001_all.csv", "KAAN-002_all.csv"]
    row = lake.read("bronze", "sensor_data").where(F.col("source_file") == "KAAN-002_all.csv").first()
    assert (row.pozo, row.temp_motor, row.frecuencia, row.corriente_entrada) == ("002", 80.0, 3.0, None)


def test_names_already_in_the_ledger_are_never_taken(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    lake = Lake(spark, str(tmp_path / "lake"), f"s{uuid.uuid4().hex[:8]}_").create()
    lake.seed_ledger(spark.createDataFrame([("KAAN-009_all.csv", None)], "file_name string, ingestion_timestamp timestamp"))
    write(landing / "KAAN-009_all.csv", "timestamp,frecuencia\n2023-01-01 00:00:00-06:00,1\n")
    stream_files(spark, str(landing), lake, str(tmp_path / "checkpoint")).awaitTermination()
    assert not lake.exists("bronze", "sensor_data") or bronze_rows(lake) == {}
