"""Hourly summaries of a stream equal those of all readings at once. All readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest

from fixtures import exports, reading_row
from pumpline.sources.tables import Lake
from pumpline.streaming import sensor_hours


def test_late_and_repeated_readings_correct_their_hours(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    rows = [
        reading_row(
            f"KAAN-{rng.choice(['007', '139'])}_all.csv",
            rng.choice([None, "bad", *[f"2023-0{month}-01 0{hour}:{minute}:00-06:00" for month in (1, 4) for hour in (1, 2) for minute in (10, 40)]]),
            temp_motor=rng.choice([None, float("nan"), 1.0, 2.5]),
            frecuencia=rng.choice([None, 50.0]),
        )
        for _ in range(90)
    ]
    lake = Lake(spark, str(tmp_path / "lake"), f"t{uuid.uuid4().hex[:8]}_").create()
    add_batch, stops = sensor_hours.add_batch, iter([False, True, False, False])

    def stopped_once(lake, batch_rows, batch):
        add_batch(lake, batch_rows, batch)
        if next(stops):
            raise RuntimeError("stopped after writing, before the stream recorded the batch")

    monkeypatch.setattr(sensor_hours, "add_batch", stopped_once)
    for start in (0, 30, 60):
        part = exports(spark, rows[start : start + 30], [], []).readings
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        arrivals = spark.readStream.schema(part.schema).parquet(str(tmp_path / "landing"))
        run = lambda: sensor_hours.stream_hours(arrivals, lake, str(tmp_path / "checkpoint")).awaitTermination()
        if start == 30:
            with pytest.raises(Exception, match="stopped after writing"):
                run()
        run()

    expected = {}
    distinct = {str((r[0], *r[2:])): r for r in rows if r[2] and r[2] != "bad"}.values()
    for sensor, column in (("frecuencia", 6), ("temp_motor", 7)):
        for row in distinct:
            if row[column] is not None and row[column] == row[column]:
                at = dt.datetime.fromisoformat(row[2]).replace(minute=0)
                expected.setdefault((row[0][5:8], at.timestamp(), sensor), []).append(row[column])
    expected = {k: (len(v), min(v), pytest.approx(sum(v) / len(v)), max(v)) for k, v in expected.items()}
    got = sensor_hours.current_hours(lake).selectExpr("pozo", "unix_seconds(hour) AS at", "sensor", "n_values", "min_value", "mean_value", "max_value")
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == expected


def test_summaries_take_one_shuffle(spark):
    readings = spark.createDataFrame([], "pozo string, timestamp timestamp, hour timestamp, frecuencia double, temp_motor double")
    plan = sensor_hours.summarize(readings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
