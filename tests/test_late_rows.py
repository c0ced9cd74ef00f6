"""Late rows change exactly the series and daily chunks that they touch. All readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest

from fixtures import LANDED, exports, reading_row
from pumpline.plans import jobs, late_rows
from pumpline.plans.frames import LakeFrames
from pumpline.sources.tables import Lake

LATE = LANDED + dt.timedelta(days=1)
FILE, OTHER = "KAAN-139_all.csv", "KAAN-007_all.csv"


def landed(row: tuple, at: dt.datetime) -> tuple:
    return (row[0], at, *row[2:])


# The motor temperature is there from the first reading, the frequency only from the second day.
EARLY = [
    reading_row(file, f"2023-01-0{day} 12:00:00-06:00", temp_motor=80.0 + day, frecuencia=None if day == 1 else 50.0)
    for file in (FILE, OTHER)
    for day in (1, 2, 3)
]


@pytest.mark.parametrize(
    "late,days",
    [
        # After the last reading: one more line on the last day.
        (reading_row(FILE, "2023-01-03 12:10:00-06:00", temp_motor=90.0), {3}),
        # An early frequency lifts its coverage over the threshold: every day gains lines.
        (reading_row(FILE, "2023-01-01 12:10:00-06:00", frecuencia=49.0, temp_motor=81.0), {1, 2, 3}),
        # A reading long before, without values: no sensor reaches the threshold any more.
        (reading_row(FILE, "2022-12-01 12:00:00-06:00"), {1, 2, 3}),
        # Outside every run.
        (reading_row(FILE, "2021-01-01 12:00:00-06:00", temp_motor=1.0), set()),
    ],
)
def test_only_changed_chunks_are_rebuilt(spark, tmp_path, late, days):
    runs = [
        (f"BEC_{file}", LANDED, 1, "P", "Acme", "M", "2022-01-01T00:00:00-06:00", None) for file in (FILE, OTHER)
    ]
    stops = [(f"Eventos_{FILE}", LANDED, "Programado", None, "2023-01-02T00:00:00-06:00", None, None)]
    every = exports(spark, [*EARLY, landed(late, LATE)], runs, stops)
    lake = Lake(spark, str(tmp_path / "lake"), f"t{uuid.uuid4().hex[:8]}_").create()
    jobs.ingest_bronze(lake, every, LANDED)
    jobs.refresh_silver(lake)
    jobs.refresh_gold(lake)
    others = [
        path
        for layer, table in (("silver", "lecturas_silver"), ("gold", "document_chunks"))
        for path in glob.glob(f"{lake.path(layer, table)}/pozo=007/*/*.parquet")
    ]
    assert len(others) == 2

    rows = every.landed_between(LANDED, LATE)
    jobs.ingest_bronze(lake, every, LATE, refresh=True, only_files=rows.files())
    series = late_rows.touched_series(lake, rows)
    before = late_rows.chunk_marks(lake, series)
    late_rows.update_silver(lake, series)
    changed = late_rows.update_gold(lake, series, before)

    assert {(r.pozo, r.fecha.day) for r in changed.collect()} == {("139", day) for day in days}
    full = LakeFrames(every)
    for written, rebuilt in (
        (jobs.read_lecturas(lake), full.lecturas),
        (jobs.read_gold_cobertura(lake), full.coverage_valid),
        (jobs.read_chunks(lake), full.daily_chunks),
    ):
        assert sorted(map(str, written.collect())) == sorted(map(str, rebuilt.select(*written.columns).collect()))
    assert all(map(os.path.exists, others))
