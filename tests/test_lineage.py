"""Raw rows as JSON and the stamps of loaded files, compared with plain Python over the same rows."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pytest

from pumpline.config import SENSORS
from pumpline.operators.bronze import LoadRun
from pumpline.plans import bronze, checks


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_raw_rows_keep_every_cell_of_their_file(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "well_readings.parquet")).select("source_file", "timestamp", *SENSORS).collect()
    header = {(row.source_file, s) for row in rows for s in SENSORS if row[s] is not None}

    def cells(row) -> str:
        found = {s: row[s] for s in SENSORS if (row.source_file, s) in header}
        found = {s: None if x is None or math.isnan(x) else x for s, x in found.items()}
        return json.dumps({"timestamp": row.timestamp} | found, sort_keys=True)

    want = Counter((row.source_file, cells(row)) for row in rows)
    got = checks.raw_json_landing(spark, folder).collect()
    assert Counter((row.source_file, json.dumps(json.loads(row.raw_data), sort_keys=True)) for row in got) == want
    assert all(row.pozo in row.source_file for row in got)
    files = {(row.source_file, row.id_ingestion) for row in got}
    assert len(files) == len({row.source_file for row in rows}) == len({load for _, load in files})


def test_every_file_has_one_stamp(spark, folder):
    want = Counter()
    for table in ("well_readings", "pump_runs", "pump_stoppages"):
        counts = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).groupBy("source_file").count().collect()
        want.update({row.source_file: row["count"] for row in counts})
    run = LoadRun()
    got = bronze.lineage_stamp(spark, folder, run).collect()
    assert {row.source_file: row.rows for row in got} == dict(want) and len(got) == len(want)
    assert len({row.id_ingestion for row in got}) == len(got)
    assert len({row.ingestion_timestamp for row in got}) == 1
    assert all(row.pozo in row.source_file for row in got)
    again = bronze.lineage_stamp(spark, folder, run).collect()
    assert {(row.source_file, row.id_ingestion) for row in again} == {(row.source_file, row.id_ingestion) for row in got}
