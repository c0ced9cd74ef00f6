"""Tables without rows, jobs stopped half-way, and refreshes of lakes to which little has arrived yet."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

import fixtures
from pumpline.config import LEDGER
from pumpline.plans import jobs, refresh
from pumpline.sources.tables import Lake

SERIES = "timestamp timestamp, temp double, pozo string, numero_equipo int"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), f"t{uuid.uuid4().hex[:8]}_").create()


def test_a_table_without_rows_keeps_its_columns(spark, lake):
    for _ in range(2):
        lake.replace_table("silver", "lecturas_silver", spark.createDataFrame([], SERIES))
        lake.register("silver", "lecturas_silver")
        read = lake.read("silver", "lecturas_silver")
        assert read.columns == ["timestamp", "temp", "pozo", "numero_equipo"] and read.count() == 0
        assert spark.table(f"`{lake.database('silver')}`.lecturas_silver").dtypes == read.dtypes


def test_a_job_stopped_half_way_leaves_the_old_table(spark, lake):
    rows = spark.createDataFrame([(None, 1.0, "007", 1), (None, 2.0, "7", None)], SERIES)
    lake.replace_table("silver", "lecturas_silver", rows)
    old = lake.path("silver", "lecturas_silver")
    broken = spark.range(0, 100, 1, 4).select(
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.when(F.col("id") > 90, F.raise_error(F.lit("made up for the test"))).otherwise(F.lit(1.0)).cast("double").alias("temp"),
        F.lit("8").alias("pozo"),
        F.lit(1).alias("numero_equipo"),
    )
    with pytest.raises(Exception, match="made up for the test"):
        lake.replace_table("silver", "lecturas_silver", broken)
    assert lake.path("silver", "lecturas_silver") == old
    assert sorted(r.pozo for r in lake.read("silver", "lecturas_silver").collect()) == ["007", "7"]
    # A table may be replaced by what is read from it.
    lake.replace_table("silver", "lecturas_silver", lake.read("silver", "lecturas_silver").where("temp > 1"))
    assert [r.pozo for r in lake.read("silver", "lecturas_silver").collect()] == ["7"]
    assert old in lake.outdated("silver", "lecturas_silver")


def test_of_two_jobs_that_replace_the_same_version_one_fails(spark, lake):
    lake.replace_table("silver", "pozos_silver", spark.range(1))
    before = lake.version("silver", "pozos_silver")
    lake.replace_table("silver", "pozos_silver", spark.range(2))
    with pytest.raises(RuntimeError, match="meanwhile"):
        lake._publish("silver", "pozos_silver", before, before.folder, before.schema)
    assert lake.read("silver", "pozos_silver").count() == 2


def test_tables_of_others_are_not_replaced(spark, lake, tmp_path):
    other = Lake(spark, str(tmp_path / "other"), lake.db_prefix)
    with pytest.raises(ValueError, match="outside the lake"):
        other.create()
    assert lake.create().exists("bronze", LEDGER)


@pytest.mark.parametrize("thin", ["no stoppages", "no reading in a run", "nothing"])
def test_refresh_of_a_lake_with_little_in_it(spark, tmp_path, thin):
    given = fixtures.golden(spark)
    rows = lambda df, keep=True: [tuple(r) for r in df.collect()] if keep else []
    runs = rows(given.runs, thin != "nothing")
    if thin == "no reading in a run":
        runs = [(*r[:6], "2031-01-01 00:00:00-06:00", None) for r in runs]
    exports = fixtures.exports(spark, rows(given.readings, thin != "nothing"), runs, rows(given.stoppages, thin == "no reading in a run"))
    report = jobs.run_all(spark, exports, str(tmp_path / "lake"), db_prefix=f"t{uuid.uuid4().hex[:8]}_")
    counts = {r.table_name: r.row_count for r in report.collect()}
    assert len(counts) == 11
    assert (counts["eventos"] == 0) == (thin != "no reading in a run")
    assert (counts["lecturas_silver"] > 0) == (counts["document_chunks"] > 0) == (thin == "no stoppages")


def test_publishing_tables_again_keeps_the_ledger(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    first = sorted(refresh.publish_tables(spark, small).collect())
    lake = Lake.registered_in(spark)
    ledger = sorted(lake.read("bronze", LEDGER).collect())
    assert sorted(refresh.publish_tables(spark, small).collect()) == first
    again = Lake.registered_in(spark)
    assert again.path("bronze", LEDGER) == lake.path("bronze", LEDGER)
    assert sorted(again.read("bronze", LEDGER).collect()) == ledger


def test_many_small_partitions_are_written_by_several_tasks(spark, lake):
    rows = spark.range(64).selectExpr("id AS value", "concat('file-', id) AS source_file")
    lake.replace_files("equipos", rows)
    parts = lake.read("bronze", "equipos").inputFiles()
    assert len(parts) == 64
    assert len({path.rsplit("/", 1)[1].split("-")[1] for path in parts}) > 1
