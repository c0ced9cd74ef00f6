"""Raw CSV exports in a landing folder: discovery, routing, headers and typed scans.

Exports of the same kind do not share a header: a well's readings file lists
only the sensors it has, and a sensor can appear mid-history. One Spark CSV
read over files with different headers would silently shift values into the
wrong columns. Almost every file may have a header of its own, and a plan with a
scan for each would grow with the files, so cells are read by place, in one scan
for each number of columns, and then named by the header of their file.

Discovery lists file paths only (Spark's binary-file source with the content
column pruned). Headers are the first line of each file, read inside tasks with
Arrow's filesystem layer, so the listing and the header reads are distributed;
only the list of files with their headers reaches the driver to plan the scans.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.types import StringType, StructField, StructType

from pumpline.config import DEFAULT_FIELD, SENSORS
from pumpline.functions.filenames import route
from pumpline.functions.sensors import named, sensor_columns

# Python workers may not have this package on their path: ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sensor cell must be a plain decimal or scientific number, NaN, or empty.
NUMBER_PATTERN = r"\A(?:[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\z"


def list_export_files(spark: SparkSession, folder: str, field: str = DEFAULT_FIELD) -> DataFrame:
    """Export files directly in ``folder``: ``file_name, path, table_name``; other names are not listed."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(folder)
        .select("path")
    )
    named = listing.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "path")
    return named.withColumn("table_name", route(F.col("file_name"), field)).where(
        F.col("table_name").isNotNull()
    )


def _open_first_line(path: str) -> str:
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        fs, local = pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    else:
        fs, local = pafs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    with fs.open_input_stream(local) as stream:
        head = b""
        while b"\n" not in head:
            chunk = stream.read(4096)
            if not chunk:
                break
            head += chunk
    return head.split(b"\n", 1)[0].decode("utf-8").rstrip("\r")


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            {
                "file_name": batch["file_name"],
                "path": batch["path"],
                "table_name": batch["table_name"],
                "header": [_open_first_line(p) for p in batch["path"]],
            }
        )


def with_headers(files: DataFrame) -> DataFrame:
    """Add each file's header line, read inside the tasks that hold the paths."""
    schema = "file_name string, path string, table_name string, header string"
    return files.select("file_name", "path", "table_name").mapInPandas(_headers, schema)


def header_groups(files_with_headers: DataFrame) -> DataFrame:
    """One row per distinct header: ``header, n_files, files`` (names in ascending order)."""
    return files_with_headers.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_list("file_name")).alias("files")
    )


def _check_header_case(headers: list[str]) -> None:
    seen: dict[str, str] = {}
    for h in headers:
        key = h.lower()
        if key in seen and seen[key] != h:
            raise ValueError(f"headers differ only in letter case: {seen[key]!r} and {h!r}")
        seen[key] = h


# Text no cell holds: only an empty cell without quotes is null, a quoted one is empty text.
NO_CELL = "\u0000"


def _places(names: list[str], columns: Iterable[str]) -> list[int | None]:
    """Where a header with these names has each column, given by its lower-case name."""
    found = {n.lower(): i for i, n in enumerate(names)}
    return [found.get(c) for c in columns]


def scan_text(spark: SparkSession, files_with_headers: DataFrame, multiline: bool = False) -> DataFrame:
    """Read every file with its own header, all columns as text, aligned by name.

    Adds ``source_file``. Columns a file lacks are null in its rows. Files with equally many
    columns share a scan that reads cells by place; their headers say which column lies where.
    """
    files = files_with_headers.select("file_name", "path", "header").collect()
    headers = {f.header: next(csv.reader([f.header]), []) for f in files}
    _check_header_case(list(headers))
    columns: dict[str, str] = {}  # by lower-case name, as Spark matches names
    for header, names in headers.items():
        if len({n.lower() for n in names}) < len(names):
            raise ValueError(f"header names a column twice: {header!r}")
        for n in names:
            columns.setdefault(n.lower(), n)

    places = {h: _places(names, columns) for h, names in headers.items()}
    where = spark.createDataFrame([(f.file_name, places[f.header]) for f in files], "source_file string, _places array<int>")
    frames = []
    for width in sorted({len(names) for names in headers.values()} - {0}):  # an empty file has no rows
        cells = [f"_c{i}" for i in range(width)]
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", multiline)
            .option("nullValue", NO_CELL)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .schema(StructType([StructField(c, StringType(), True) for c in cells]))
            .csv([f.path for f in files if len(headers[f.header]) == width])
        )
        frames.append(df.select(F.array(*cells).alias("_cells"), F.col("_metadata.file_name").alias("source_file")))
    if not frames:
        return spark.createDataFrame([], "source_file string")
    rows = reduce(DataFrame.unionByName, frames).join(F.broadcast(where), "source_file")
    named_cells = [F.get("_cells", F.col("_places")[i]).alias(n) for i, n in enumerate(columns.values())]
    return rows.select(*named_cells, "source_file")


def coerce_measure(text: Column, name: str) -> Column:
    """A sensor cell as double; text that is not a number fails the query naming file and column."""
    text = F.nullif(text, F.lit(""))
    bad = text.isNotNull() & ~text.rlike(NUMBER_PATTERN)
    return F.when(
        bad,
        F.raise_error(
            F.concat(F.lit(f"non-numeric value in column {name} of file "), F.col("source_file"), F.lit(": "), text)
        ).cast("double"),
    ).otherwise(text.cast("double"))


def readings_from_text(text_rows: DataFrame) -> DataFrame:
    """``source_file, timestamp_text`` and each sensor as double (null where a file lacks it).

    The usual sensors come first, then any other column of the files.
    """
    sensors = dict.fromkeys((*SENSORS, *sensor_columns(text_rows)))
    present = set(text_rows.columns)
    cells = [
        (coerce_measure(named(s), s) if s in present else F.lit(None).cast("double")).alias(s) for s in sensors
    ]
    ts = F.col("timestamp") if "timestamp" in present else F.lit(None).cast("string")
    return text_rows.select("source_file", ts.alias("timestamp_text"), *cells)


def scan_readings(spark: SparkSession, folder: str, field: str = DEFAULT_FIELD) -> DataFrame:
    """All reading exports in ``folder`` as typed rows, columns aligned by name."""
    files = list_export_files(spark, folder, field).where(F.col("table_name") == "sensor_data")
    return readings_from_text(scan_text(spark, with_headers(files)))
