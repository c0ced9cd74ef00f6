"""Sensor columns: found in a table's own columns, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of readings tables that hold times, keys and lineage; every other column is a sensor.
OTHER_COLUMNS = frozenset(
    {"timestamp", "pozo", "numero_equipo", "id_ingestion", "source_file", "ingestion_timestamp", "landed_at"}
)


def sensor_columns(readings: DataFrame) -> tuple[str, ...]:
    """The sensors of a readings table, in its column order."""
    return tuple(c for c in readings.columns if c not in OTHER_COLUMNS)


def named(name: str) -> Column:
    """The column of exactly this name, which may hold dots, commas or quotes."""
    return F.col("`" + name.replace("`", "``") + "`")
