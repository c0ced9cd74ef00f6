"""The CSV landing path on small files the test writes itself (all rows made up for the test)."""

from __future__ import annotations

from itertools import permutations

import pytest

from pumpline.sources import landing


def write(folder, name, text):
    (folder / name).write_text(text, encoding="utf-8")


def test_files_are_listed_routed_and_aligned_by_name(spark, tmp_path):
    write(tmp_path, "KAAN-001_all.csv", "timestamp,frecuencia,temp_motor\n2023-01-01 00:00:00-06:00,60.5,\n")
    write(tmp_path, "KAAN-002_all.csv", "timestamp,temp_motor\n2023-01-01 00:10:00-06:00,90\n2023-01-01 00:20:00-06:00,NaN\n")
    write(tmp_path, "BEC_KAAN-001_all.csv", "numero_equipo,fecha_entrada_operacion\n1,2023-01-01T00:00:00-06:00\n")
    write(tmp_path, "notes.csv", "anything\n")
    files = {r.file_name: r.table_name for r in landing.list_export_files(spark, str(tmp_path)).collect()}
    assert files == {"KAAN-001_all.csv": "sensor_data", "KAAN-002_all.csv": "sensor_data", "BEC_KAAN-001_all.csv": "equipos"}
    rows = {(r.source_file, r.timestamp_text): r for r in landing.scan_readings(spark, str(tmp_path)).collect()}
    first = rows[("KAAN-001_all.csv", "2023-01-01 00:00:00-06:00")]
    assert (first.frecuencia, first.temp_motor, first.corriente_entrada) == (60.5, None, None)
    second = rows[("KAAN-002_all.csv", "2023-01-01 00:10:00-06:00")]
    assert (second.frecuencia, second.temp_motor) == (None, 90.0)
    nan = rows[("KAAN-002_all.csv", "2023-01-01 00:20:00-06:00")].temp_motor
    assert nan != nan
    groups = {r.header: r.n_files for r in landing.header_groups(landing.with_headers(
        landing.list_export_files(spark, str(tmp_path)))).collect()}
    assert groups["timestamp,frecuencia,temp_motor"] == 1 and groups["timestamp,temp_motor"] == 1


def test_headers_differing_only_in_case_fail(spark, tmp_path):
    write(tmp_path, "KAAN-001_all.csv", "timestamp,frecuencia\n2023-01-01 00:00:00-06:00,1\n")
    write(tmp_path, "KAAN-002_all.csv", "timestamp,Frecuencia\n2023-01-01 00:00:00-06:00,2\n")
    with pytest.raises(ValueError, match="letter case"):
        landing.scan_readings(spark, str(tmp_path))


def test_junk_sensor_text_fails_naming_file_and_column(spark, tmp_path):
    write(tmp_path, "KAAN-003_all.csv", "timestamp,voltaje_salida\n2023-01-01 00:00:00-06:00,12x\n")
    with pytest.raises(Exception, match="voltaje_salida of file KAAN-003_all.csv"):
        landing.scan_readings(spark, str(tmp_path)).collect()


def test_quoted_comments_with_newlines_survive(spark, tmp_path):
    write(
        tmp_path,
        "Eventos_KAAN-001_all.csv",
        'categoria_principal,comentario\nProgramado,"linea uno\nlinea dos, con coma y ""comillas"""\n',
    )
    files = landing.with_headers(landing.list_export_files(spark, str(tmp_path)))
    (row,) = landing.scan_text(spark, files, multiline=True).collect()
    assert row.comentario == 'linea uno\nlinea dos, con coma y "comillas"'


def test_many_headers_share_few_scans(spark, tmp_path):
    """Each file has its own choice and order of sensors; the plan must not grow with them."""
    sensors = ["frecuencia", "temp_motor", "vibracion_x", "vibracion_y"]
    orders = list(permutations(sensors, 3))
    for i, names in enumerate(orders):
        cells = ",".join(str(sensors.index(n)) for n in names)
        write(tmp_path, f"KAAN-{i:03d}_all.csv", f"timestamp,{','.join(names)}\n2023-01-01 00:00:00-06:00,{cells}\n")
    rows = landing.scan_readings(spark, str(tmp_path))
    expected = {
        (f"KAAN-{i:03d}_all.csv", *[float(sensors.index(s)) if s in names else None for s in sensors])
        for i, names in enumerate(orders)
    }
    assert {tuple(r) for r in rows.select("source_file", *sensors).collect()} == expected
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_a_row_with_too_few_cells_fails(spark, tmp_path):
    write(tmp_path, "KAAN-001_all.csv", "timestamp,frecuencia,temp_motor\n2023-01-01 00:00:00-06:00,1\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        landing.scan_readings(spark, str(tmp_path)).collect()
