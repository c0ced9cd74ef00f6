"""What the lake keeps and replaces on storage."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from pumpline.config import LEDGER
from pumpline.functions.timeparse import parse_reading_time, parse_run_date
from pumpline.sources import landing
from pumpline.sources.tables import Lake


@pytest.fixture
def lake(spark, tmp_path, request):
    return Lake(spark, str(tmp_path / "lake"), f"t{abs(hash(request.node.name)) % 10**8}_").create()


def test_series_without_new_rows_are_emptied(spark, lake):
    schema = "id string, content string, fecha date, pozo string, numero_equipo int"
    series = [("007", 1), ("7", 1), ("7", 2), ("o'k", 1), ("7", None)]
    rows = [(f"{w}-{n}-{k}", "x", None, w, n) for w, n in series for k in range(3)]
    lake.replace_table("gold", "document_chunks", spark.createDataFrame(rows, schema))
    lake.register("gold", "document_chunks")
    untouched = glob.glob(f"{lake.path('gold', 'document_chunks')}/pozo=7/numero_equipo=2/*.parquet")
    fresh = spark.createDataFrame([("new", "y", None, "007", 1), ("none", "y", None, "7", None)], schema)
    keys = spark.createDataFrame([("007", 1), ("7", None), ("o'k", 1), ("7", 1), ("unknown", 1)], "pozo string, numero_equipo int")
    lake.replace_partitions("gold", "document_chunks", fresh, keys)
    left = {(r.pozo, r.numero_equipo, r.id) for r in lake.read("gold", "document_chunks").collect()}
    assert left == {("007", 1, "new"), ("7", None, "none"), ("7", 2, "7-2-0"), ("7", 2, "7-2-1"), ("7", 2, "7-2-2")}
    assert len(untouched) == 1 and os.path.exists(untouched[0])


def test_publishing_again_changes_nothing(spark, lake):
    lake.seed_ledger(spark.createDataFrame([("a.csv", None)], "file_name string, ingestion_timestamp timestamp"))
    lake.replace_table("gold", "sensor_cobertura_real", spark.createDataFrame([("1", 1)], "pozo string, numero_equipo int"))
    first = sorted(lake.publish().registered().collect())
    assert first == [("bronze", LEDGER, 2), ("gold", "sensor_cobertura_real", 2)]
    assert sorted(lake.publish().registered().collect()) == first
    assert lake.read("bronze", LEDGER).count() == 1


def test_unreadable_ledger_is_an_error_and_stays(spark, lake):
    folder = lake.path("bronze", LEDGER)
    lake.seed_ledger(spark.createDataFrame([("a.csv", None)], "file_name string, ingestion_timestamp timestamp"))
    for part in glob.glob(f"{folder}/*.parquet"):
        with open(part, "wb") as file:
            file.write(b"made up: not a Parquet file")
    before = sorted(os.listdir(folder))
    with pytest.raises(Exception):
        lake.create()
    assert sorted(os.listdir(folder)) == before


def test_creating_twice_keeps_the_ledger(spark, lake):
    lake.seed_ledger(spark.createDataFrame([("a.csv", None)], "file_name string, ingestion_timestamp timestamp"))
    assert lake.create().read("bronze", LEDGER).count() == 1


def test_registering_again_exposes_a_new_column(spark, lake):
    table = "parse_failure_log"
    lake.append("bronze", table, spark.range(3).select("id"))
    lake.append("bronze", table, spark.range(3).select("id", F.lit(1.5).alias("torque")))
    lake.register("bronze", table)
    assert "torque" in spark.table(f"`{lake.database('bronze')}`.`{table}`").columns


def test_times_with_a_line_break_do_not_parse(spark):
    text = spark.createDataFrame([("2022-07-01 00:00:00-05:00\n",), ("2022-07-01 00:00:00-05:00",)], "t string")
    rows = text.select(parse_reading_time(F.col("t")).isNull(), parse_run_date(F.col("t")).isNull()).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False)]


def test_stoppage_text_survives_csv(spark, tmp_path):
    path = tmp_path / "Eventos_KAAN-1_all.csv"
    path.write_text('categoria,comentario\n"",\n" a ","x, ""y""\nz "\n b ,""\n')
    files = spark.createDataFrame([(path.name, f"file://{path}", "eventos")], "file_name string, path string, table_name string")
    rows = landing.scan_text(spark, landing.with_headers(files), multiline=True).collect()
    assert [(r.categoria, r.comentario) for r in rows] == [("", None), (" a ", 'x, "y"\nz '), (" b ", "")]


def test_many_partitions_are_listed_by_few_tasks(spark, lake):
    rows = spark.range(300).selectExpr("'x' AS id", "string(id) AS pozo", "1 AS numero_equipo")
    lake.replace_table("gold", "document_chunks", rows)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        table = lake.read("gold", "document_chunks")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism < 300
    assert table.count() == 300


def test_gathered_rows_replace_partitions_from_where_they_are(spark, lake):
    schema = "id string, content string, fecha date, pozo string, numero_equipo int"
    rows = spark.createDataFrame([(str(i), "x", None, "7", 1) for i in range(8)], schema).repartition(2)
    lake.replace_table("gold", "document_chunks", rows)
    lake.register("gold", "document_chunks")
    lake.replace_partitions("gold", "document_chunks", rows, rows.select("pozo", "numero_equipo").distinct(), gathered=True)
    # Another shuffle would have brought them into one file.
    assert len(glob.glob(f"{lake.path('gold', 'document_chunks')}/pozo=7/numero_equipo=1/*.parquet")) == 2
    assert lake.read("gold", "document_chunks").count() == 8
