"""Shapes of the physical plans: no Python row UDFs or cartesian products, windows partitioned,
filters and column pruning reaching the scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pumpline.operators import intervals
from pumpline.plans import bronze, gold, silver
from pumpline.plans.frames import LakeFrames
from pumpline.sources import landing


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_interpolation_stays_on_the_jvm(spark, folder):
    plan = plan_text(silver.interpolated_readings(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_windows_are_partitioned(spark, folder):
    plan = silver.interpolated_readings(spark, folder)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "Window" in text
    assert "SinglePartition" not in text


def test_runs_join_is_an_equi_join_on_the_well(spark, folder):
    plan = plan_text(silver.readings_in_runs(spark, folder))
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    assert "NestedLoop" not in plan


def test_readings_of_one_well_spread_over_weeks(spark):
    # Made up for the test: one well with a reading a day, an open run, a short one and one that ends before it starts.
    at = lambda day: f"timestamp'2020-01-01 00:00:00' + make_dt_interval({day})"
    readings = spark.range(1500).selectExpr(f"{at('int(id)')} AS timestamp", "1.0D AS temp", "'7' AS pozo")
    periods = [(1, 100, None), (2, 90, 104), (3, 1400, 90), (4, -900, 3)]
    runs = spark.createDataFrame(periods, "numero_equipo int, a int, b int").selectExpr(
        "'7' AS pozo", "numero_equipo", f"{at('a')} AS fecha_entrada_operacion", f"{at('b')} AS fecha_salida_operacion"
    )
    joined = intervals.readings_in_runs(readings, runs)
    assert {r.numero_equipo: r["count"] for r in joined.groupBy("numero_equipo").count().collect()} == {1: 1400, 2: 15, 4: 4}
    lost = intervals.readings_outside_runs(readings, runs).first()
    assert (lost.readings, lost.outside) == (1500, 1500 - 4 - 1410)
    plan = plan_text(intervals.readings_in_runs(readings.hint("merge"), runs))
    keys = next(line for line in plan.splitlines() if "SortMergeJoin" in line)
    assert "_r_week" in keys.split("Inner")[0]


def test_scan_reads_only_needed_columns(spark, folder):
    df = LakeFrames.from_folder(spark, folder).exports.readings.select("source_file").where(
        F.col("source_file") == "KAAN-00417_all.csv"
    )
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,KAAN-00417_all.csv)]" in plan
    assert "ReadSchema: struct<source_file:string>" in plan


def test_only_the_document_lines_use_python(spark, folder):
    plan = plan_text(gold.daily_chunks(spark, folder))
    assert "BatchEvalPython" not in plan  # no row-at-a-time UDF
    assert plan.count("ArrowEvalPython") <= 1


def test_bronze_lineage_needs_no_join(spark, folder):
    plan = plan_text(bronze.bronze_readings(spark, folder))
    assert "Join" not in plan and "Exchange" not in plan


def test_non_numeric_sensor_text_fails_naming_file_and_column(spark):
    # Made-up CSV text for the test: one valid row and one junk cell.
    rows = spark.createDataFrame(
        [("KAAN-1_all.csv", "2023-01-01 00:00:00-06:00", "1.5"), ("KAAN-1_all.csv", "2023-01-01 00:10:00-06:00", "abc")],
        "source_file string, timestamp string, frecuencia string",
    )
    with pytest.raises(Exception, match="frecuencia of file KAAN-1_all.csv"):
        landing.readings_from_text(rows).collect()


def test_numeric_text_reads_back_exactly(spark):
    values = ["1.5", "-0.25", "1e-05", "1.0E-5", "NaN", "7", None, "12345678.9"]
    rows = spark.createDataFrame([("f", "t", v) for v in values], "source_file string, timestamp string, frecuencia string")
    got = [r.frecuencia for r in landing.readings_from_text(rows).collect()]
    expected = [float(v) if v is not None else None for v in values]
    assert [("nan" if g != g else g) for g in got if g is not None] == [
        ("nan" if e != e else e) for e in expected if e is not None
    ]
    assert got.count(None) == 1
