"""Names and defaults shared by the whole lake."""

from __future__ import annotations

# The ten sensor columns of a readings export, in table column order.
SENSORS: tuple[str, ...] = (
    "corriente_entrada",
    "corriente_motor",
    "voltaje_salida",
    "frecuencia",
    "temp_motor",
    "temp_entrada",
    "presion_entrada",
    "presion_descarga",
    "vibracion_x",
    "vibracion_y",
)

# Field code in export file names, e.g. KAAN-00417_all.csv.
DEFAULT_FIELD = "KAAN"

# Local zone of the field: decides chunk days and the wall-clock text in lines.
DEFAULT_TZ = "America/Mexico_City"

# Resampling step of the silver readings grid, in microseconds (10 minutes).
GRID_STEP_MICROS = 10 * 60 * 1_000_000

# Default minimum rounded share of valid values for a sensor to count as covered.
DEFAULT_MIN_VALID_SHARE = 0.9

# Bronze table names and the export kind each one receives.
BRONZE_READINGS = "sensor_data"
BRONZE_RUNS = "equipos"
BRONZE_STOPPAGES = "eventos"
LEDGER = "ingested_files"

# Raw export tables handed to the jobs, one Parquet dataset each.
EXPORT_READINGS = "well_readings"
EXPORT_RUNS = "pump_runs"
EXPORT_STOPPAGES = "pump_stoppages"
EXPORT_LEDGER = "ingest_ledger"
