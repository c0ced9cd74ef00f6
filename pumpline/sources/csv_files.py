"""Readings exports held as whole CSV files, one per row, with any set of sensors.

A file is one row of ``file_name, landed_at, content``. Its header names its
sensors: every column except ``timestamp``. Files are parsed and checked apart,
so one with a cell that is no number is refused without holding up the others.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.functions.sensors import OTHER_COLUMNS
from pumpline.sources.landing import NUMBER_PATTERN

# Python workers may not have this package on their path: ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BATCH = 10_000


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, landed_at, content in batch.itertuples(index=False):
            lines = (cells for cells in csv.reader(io.StringIO(content, newline="")) if cells)
            header = next(lines, [])
            yield pd.DataFrame({"source_file": [name], "landed_at": landed_at, "is_header": True, "cells": [dict.fromkeys(header)]})
            while rows := list(islice(lines, ROWS_PER_BATCH)):
                if any(len(cells) > len(header) for cells in rows):
                    raise ValueError(f"a row of file {name} has more cells than its header")
                cells = [{column: cell or None for column, cell in zip(header, row)} for row in rows]
                yield pd.DataFrame({"source_file": name, "landed_at": landed_at, "is_header": False, "cells": cells})


def csv_records(files: DataFrame) -> DataFrame:
    """One row per record of each file, its cells by column name; an empty cell is null.

    The header is a record of its own, so a file without data rows still shows its sensors.
    """
    schema = "source_file string, landed_at timestamp, is_header boolean, cells map<string, string>"
    return files.select("file_name", "landed_at", "content").mapInPandas(_records, schema)


def refused_files(records: DataFrame) -> DataFrame:
    """Files with a sensor cell that is neither a number nor NaN: ``file_name, columns`` (the offending ones)."""
    cells = records.select("source_file", F.explode("cells").alias("sensor", "text"))
    bad = cells.where((F.col("sensor") != "timestamp") & ~F.col("text").rlike(NUMBER_PATTERN))
    return bad.groupBy(F.col("source_file").alias("file_name")).agg(F.sort_array(F.collect_set("sensor")).alias("columns"))


def sensor_names(records: DataFrame) -> list[str]:
    """All sensors of the files, in byte order; names that differ only in letter case are an error."""
    names = records.where("is_header").select(F.explode(F.map_keys("cells")).alias("name")).distinct()
    sensors = sorted((r.name for r in names.collect() if r.name != "timestamp"), key=str.encode)
    taken = {name: name for name in OTHER_COLUMNS}
    for sensor in sensors:
        if sensor.lower() in taken:
            raise ValueError(f"column names clash: {taken[sensor.lower()]!r} and {sensor!r}")
        taken[sensor.lower()] = sensor
    return sensors


def typed_readings(records: DataFrame) -> DataFrame:
    """The data rows as a readings table: file, landing time, time text and each sensor as double."""
    cells = F.col("cells")
    return records.where(~F.col("is_header")).select(
        "source_file",
        "landed_at",
        cells["timestamp"].alias("timestamp"),
        *[cells[s].cast("double").alias(s) for s in sensor_names(records)],
    )
