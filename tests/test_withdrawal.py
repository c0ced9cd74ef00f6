"""Withdrawn exports leave no trace, and index changes turn old documents into new ones. All rows are made up."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from fixtures import LANDED, exports, reading_row
from pumpline.plans import jobs
from pumpline.plans.document_changes import changed_documents
from pumpline.plans.frames import LakeFrames
from pumpline.plans.withdrawal import row_counts, withdraw
from pumpline.sources.exports import Exports
from pumpline.sources.tables import TABLES, Lake

AS_OF = "2023-06-01T00:00:00Z"
LATER = LANDED + dt.timedelta(days=1)
LINEAGE = {"id_ingestion", "ingestion_timestamp"}


def made_up(spark) -> Exports:
    readings = [
        reading_row(f"KAAN-{well}_all.csv", f"2023-01-0{day} 12:{minute}0:00-06:00", temp_motor=80.0 + day)
        for well in ("007", "139")
        for day in (1, 2)
        for minute in (0, 1, 2)
    ]
    runs = [
        ("BEC_KAAN-007_all.csv", LANDED, 1, "P", "Acme", "M", "2022-01-01T00:00:00-06:00", None),
        ("BEC_KAAN-139_all.csv", LANDED, 3, "P", "Acme", "M", "2022-01-01T00:00:00-06:00", None),
        ("BEC_KAAN-139_all.csv", LANDED, None, "P", "Acme", "M", "2023-01-02T00:00:00-06:00", None),
    ]
    stops = [("Eventos_KAAN-139_all.csv", LANDED, "Programado", None, "2023-01-02T00:00:00-06:00", None, None)]
    return exports(spark, readings, runs, stops)


def full_lake(spark, folder, source: Exports) -> Lake:
    lake = Lake(spark, str(folder), f"t{uuid.uuid4().hex[:8]}_").create()
    jobs.ingest_bronze(lake, source)
    jobs.refresh_silver(lake, AS_OF)
    jobs.refresh_gold(lake)
    return lake


def contents(lake: Lake) -> dict:
    tables = {}
    for layer, names in TABLES.items():
        for name in names:
            df = lake.read(layer, name)
            tables[layer, name] = sorted(str(r) for r in df.select(*sorted(set(df.columns) - LINEAGE)).collect())
    return tables


@pytest.mark.parametrize(
    "names", [["KAAN-139_all.csv"], ["BEC_KAAN-139_all.csv", "unknown.csv"], ["Eventos_KAAN-139_all.csv"]]
)
def test_a_withdrawn_export_leaves_no_trace(spark, tmp_path, names):
    source = made_up(spark)
    lake = full_lake(spark, tmp_path / "lake", source)
    counts = sorted(row_counts(lake).collect())
    withdraw(lake, names, AS_OF)
    left = [df.where(~df.source_file.isin(names)) for df in (source.readings, source.runs, source.stoppages)]
    without = contents(full_lake(spark, tmp_path / "without", Exports(*left, source.ledger)))
    assert contents(lake) == without
    withdraw(lake, names, AS_OF)
    assert contents(lake) == without

    jobs.ingest_bronze(lake, source)
    jobs.refresh_silver(lake, AS_OF)
    jobs.refresh_gold(lake)
    assert sorted(row_counts(lake).collect()) == counts


def test_changes_turn_earlier_documents_into_later_ones(spark):
    first = made_up(spark)
    late = exports(
        spark,
        [
            ("KAAN-007_all.csv", LATER, *reading_row("", "2023-01-03 12:00:00-06:00", temp_motor=1.0)[2:]),
            # Without values: the sensor of this well falls below the threshold, and its documents go.
            *[("KAAN-139_all.csv", LATER, *reading_row("", f"2023-01-05 1{h}:00:00-06:00")[2:]) for h in range(9)],
        ],
        [],
        [],
    )
    source = Exports(first.readings.union(late.readings), first.runs, first.stoppages, None)

    def documents(instant):
        return {r.id: r.content for r in LakeFrames(source.landed_by(instant)).daily_chunks.collect() if r.id is not None}

    old, new = documents(LANDED), documents(LATER)
    found = changed_documents(source, LANDED, LATER).collect()
    assert {r.change for r in found} == {"added", "changed", "removed"}
    for row in found:
        assert (row.change == "added") == (row.id not in old) and (row.change == "removed") == (row.id not in new)
        assert row.content != old.get(row.id)
        old[row.id] = row.content
    assert {k: v for k, v in old.items() if v is not None} == new
    assert changed_documents(source, LATER, LATER).count() == 0
