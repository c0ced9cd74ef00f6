"""The write jobs: incremental bronze, crash repair, refresh, full runs and incremental updates."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from pumpline.config import LEDGER
from pumpline.operators.bronze import LoadRun
from pumpline.plans import bronze as bronze_plans
from pumpline.plans import jobs, refresh
from pumpline.plans.duckdb_sql import DAILY_CHUNKS, INTERPOLATED_READINGS, LEDGER_REPLAY
from pumpline.plans.frames import LakeFrames
from pumpline.sources.exports import load_exports
from pumpline.sources.tables import Lake


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def new_lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), f"t{uuid.uuid4().hex[:8]}_").create()


def file_rows(lake: Lake) -> dict[str, int]:
    out = {}
    for t in jobs.BRONZE_TABLES:
        for r in lake.read("bronze", t).groupBy("source_file").count().collect():
            out[r.source_file] = r["count"]
    return out


def test_ingest_skips_ledger_files_and_is_idempotent(spark, small, tmp_path):
    exports = load_exports(spark, small)
    lake = new_lake(spark, tmp_path)
    lake.seed_ledger(exports.ledger)
    first = {r.file_name: r.rows for r in jobs.ingest_bronze(lake, exports).collect()}
    ledger_names = {r.file_name for r in exports.ledger.collect()}
    assert first and not (set(first) & ledger_names)
    assert file_rows(lake) == first
    again = jobs.ingest_bronze(lake, exports).collect()
    assert again == []
    ledger = lake.read("bronze", LEDGER)
    assert ledger.count() == ledger.select("file_name").distinct().count() == len(ledger_names | set(first))


def test_rerun_after_crash_repairs_without_doubling(spark, small, tmp_path):
    exports = load_exports(spark, small)
    lake = new_lake(spark, tmp_path)
    lake.seed_ledger(exports.ledger)
    expected = {r.file_name: r.rows for r in refresh.new_files_to_ingest_counts(spark, small).collect()}
    # A first attempt writes the readings files, then stops before the other tables and the ledger.
    plan = jobs.plan_ingest(lake, exports)
    jobs.write_bronze(lake, plan, LoadRun(), tables=("sensor_data",))
    jobs.ingest_bronze(lake, exports)
    assert file_rows(lake) == expected
    ledger = lake.read("bronze", LEDGER)
    assert ledger.count() == ledger.select("file_name").distinct().count()


def test_refresh_reloads_known_files(spark, small):
    out = {r.file_name: r.rows for r in refresh.refresh_known_files(spark, small).collect()}
    exports = load_exports(spark, small)
    truth = {r.file_name: r.rows for r in exports.files().collect()}
    assert out == truth


def test_end_to_end_counts_match_the_queries(spark, small):
    report = {(r.layer, r.table_name): r.row_count for r in refresh.end_to_end_refresh(spark, small).collect()}
    f = LakeFrames.from_folder(spark, small)
    assert report[("silver", "lecturas_silver")] == f.lecturas.count()
    assert report[("gold", "document_chunks")] == f.daily_chunks.count()
    assert report[("gold", "sensor_cobertura_real")] == f.coverage_valid.count()
    assert report[("silver", "eventos_silver")] == f.stoppages_in_runs.count()
    assert report[("bronze", "sensor_data")] == f.bronze_readings.count()
    files = load_exports(spark, small, with_ledger=False).files().count()
    assert report[("bronze", LEDGER)] == files
    assert len(report) == 11


def test_publish_tables_registers_eleven(spark, small):
    tables = {(r.layer, r.table_name): r.n_columns for r in refresh.publish_tables(spark, small).collect()}
    assert tables[("bronze", "sensor_data")] == 15
    assert tables[("silver", "lecturas_silver")] == 13
    assert tables[("gold", "document_chunks")] == 5
    assert len(tables) == 11


def test_gold_refresh_reports_checks(spark, small):
    report = {r.table_name: r for r in refresh.gold_refresh(spark, small).collect()}
    assert set(report) == {"lecturas_silver", "sensor_cobertura_real", "document_chunks"}
    assert report["document_chunks"].failed_checks == 0


def test_late_rows_update_equals_full_rebuild(spark, small):
    assert_same_rows(refresh.late_rows_silver_update(spark, small), INTERPOLATED_READINGS, small)


def test_incremental_chunks_equal_full_rebuild(spark, small):
    assert_same_rows(refresh.incremental_daily_chunks(spark, small), DAILY_CHUNKS, small)


def test_ledger_replay_takes_each_new_file_once(spark, small):
    taken = refresh.ledger_replay(spark, small)
    assert_same_rows(taken, LEDGER_REPLAY, small)
    replay = taken.collect()
    exports = load_exports(spark, small)
    ledger_names = {r.file_name for r in exports.ledger.collect()}
    names = [r.file_name for r in replay]
    assert len(names) == len(set(names)) and not (set(names) & ledger_names)
    first = {r.file_name: r.first_landed_at for r in exports.files().collect()}
    for r in replay:
        assert r.run_time >= first[r.file_name]
        assert r.rows_ingested >= 1
        assert (r.run_time.hour, r.run_time.minute) in {(11, 0), (12, 0)}  # 06:00 in Mexico City


def test_stoppage_ids_are_one_to_n(spark, small):
    from pumpline.plans import checks

    ids = sorted(r.id_evento for r in checks.stoppage_ids(spark, small).collect())
    assert ids == list(range(1, len(ids) + 1))


def test_primary_key_report(spark, small):
    from pumpline.plans import checks

    rows = {r.table_name: r for r in checks.primary_key_checks(spark, small).collect()}
    assert rows["eventos_silver"].duplicate_key_rows == 0 and rows["eventos_silver"].null_key_rows == 0
    assert rows["ingested_files"].duplicate_key_rows == 0
    assert rows["sensor_data"].rows == LakeFrames.from_folder(spark, small).bronze_readings.count()


@pytest.mark.parametrize(
    "publish,name",
    [
        ("publish_lecturas", "interpolated_readings"),
        ("publish_coverage", "sensor_coverage_valid"),
        ("publish_chunks", "daily_chunks"),
    ],
)
def test_written_tables_equal_their_statements(spark, small, publish, name):
    from pumpline.plans.duckdb_sql import STATEMENTS

    assert_same_rows(getattr(refresh, publish)(spark, small), STATEMENTS[name], small)


def test_written_bronze_readings_equal_the_lazy_rows(spark, small):
    from pumpline.plans import bronze

    written = refresh.publish_bronze_readings(spark, small)
    lazy = bronze.bronze_readings(spark, small)
    assert written.columns == lazy.columns
    cols = [c for c in written.columns if c not in ("id_ingestion", "ingestion_timestamp")]
    assert written.select(cols).exceptAll(lazy.select(cols)).count() == 0
    assert lazy.select(cols).exceptAll(written.select(cols)).count() == 0
    per_file = written.groupBy("source_file").agg(F.countDistinct("id_ingestion").alias("n")).collect()
    assert all(r.n == 1 for r in per_file)


def test_each_bronze_run_logs_its_parse_failures(spark, small, tmp_path):
    exports = load_exports(spark, small)
    lake = new_lake(spark, tmp_path)
    jobs.ingest_bronze(lake, exports)
    log = {(r.table_name, r.column_name): (r.non_null, r.failures) for r in lake.read("bronze", "parse_failure_log").collect()}
    assert len(log) == 5
    truth = {
        (r.table_name, r.column_name): (r.non_null, r.failures)
        for r in bronze_plans.parse_failure_report(spark, small).collect()
    }
    assert log == truth  # an empty ledger publishes every file
