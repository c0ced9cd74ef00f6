"""Export file names: routing to bronze tables and the well id they carry.

A well id exists only inside a file name. Each export kind has its own
case-sensitive pattern that must match the whole name; the captured digits are
kept as text, so ``00417`` and ``417`` are different wells.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pumpline.config import BRONZE_READINGS, BRONZE_RUNS, BRONZE_STOPPAGES, DEFAULT_FIELD

# Name prefix of each export kind, in routing order; the field code follows it.
KIND_PREFIXES: tuple[tuple[str, str], ...] = (
    (BRONZE_READINGS, ""),
    (BRONZE_RUNS, "BEC_"),
    (BRONZE_STOPPAGES, "Eventos_"),
)


def well_pattern(table_name: str, field: str = DEFAULT_FIELD) -> str:
    """Regular expression capturing the well id of one export kind."""
    prefix = dict(KIND_PREFIXES)[table_name]
    return rf"^{re.escape(prefix)}{re.escape(field)}-(\d+)_all\.csv\z"


def route_pattern(table_name: str, field: str = DEFAULT_FIELD) -> str:
    """Whole-name pattern (``KAAN-*_all.csv`` style) routing a file to a table."""
    prefix = dict(KIND_PREFIXES)[table_name]
    return rf"^{re.escape(prefix)}{re.escape(field)}-.*_all\.csv\z"


def route(file_name: Column, field: str = DEFAULT_FIELD) -> Column:
    """Bronze table a file name routes to, or null when no pattern matches."""
    expr = None
    for table_name, _ in KIND_PREFIXES:
        cond = file_name.rlike(route_pattern(table_name, field))
        expr = F.when(cond, F.lit(table_name)) if expr is None else expr.when(cond, F.lit(table_name))
    return expr


def well_from_name(file_name: Column, table_name: str, field: str = DEFAULT_FIELD) -> Column:
    """Well id in the name, failing the query with the file name when it does not fit."""
    pattern = well_pattern(table_name, field)
    well = F.regexp_extract(file_name, pattern, 1)
    # regexp_extract gives "" when the name does not match (the digits are never empty).
    return F.when(well != F.lit(""), well).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"export file name does not fit {table_name} pattern: "),
                F.coalesce(file_name, F.lit("<null>")),
            )
        ).cast("string")
    )


def well_from_routed_name(file_name: Column, table_name: Column, field: str = DEFAULT_FIELD) -> Column:
    """As :func:`well_from_name`, with the export kind given per row."""
    expr = None
    for kind, _ in KIND_PREFIXES:
        cond = table_name == F.lit(kind)
        value = well_from_name(file_name, kind, field)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(
        F.raise_error(F.concat(F.lit("unknown export kind for file: "), file_name)).cast("string")
    )
