"""The lake on storage: layer folders of Parquet tables, registered in Spark's catalog.

Layout under a root folder::

    <root>/<layer>/<table>/versions/00000001.json     where the table's data lies, and its columns
    <root>/<layer>/<table>/data-<id>/...              one folder of Parquet files for each version

Replacing a table writes a new data folder first and then adds the next entry to
``versions``; readers take the last entry. A job that is stopped half-way leaves
the earlier version as it was, and a table without rows keeps its columns.

Bronze tables are partitioned by export file and change in place: reloading a file
replaces exactly its partition (dynamic partition overwrite), and a retried load
never doubles rows. Tables are registered as external Parquet tables in the
``bronze``, ``silver`` and ``gold`` databases; a new column, such as a new sensor,
is added to the version's columns and to the registered table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from pumpline.config import BRONZE_READINGS, BRONZE_RUNS, BRONZE_STOPPAGES, LEDGER
from pumpline.session import stored

LAYERS = ("bronze", "silver", "gold")

# The tables that users query, by layer.
TABLES = {
    "bronze": (BRONZE_READINGS, BRONZE_RUNS, BRONZE_STOPPAGES, LEDGER),
    "silver": ("lecturas_silver", "sensor_coverage_silver", "equipos_silver", "eventos_silver", "pozos_silver"),
    "gold": ("sensor_cobertura_real", "document_chunks"),
}

# How each partitioned table is laid out on storage.
PARTITIONS = {
    ("bronze", "sensor_data"): ("source_file",),
    ("bronze", "equipos"): ("source_file",),
    ("bronze", "eventos"): ("source_file",),
    ("silver", "lecturas_silver"): ("pozo", "numero_equipo"),
    ("gold", "document_chunks"): ("pozo", "numero_equipo"),
    ("silver", "live_readings"): ("period", "batch"),
    ("gold", "live_sensor_hours"): ("period", "batch"),
}

LEDGER_SCHEMA = StructType(
    [StructField("file_name", StringType(), True), StructField("ingestion_timestamp", TimestampType(), True)]
)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Within it, the session has this setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, adaptive execution spreads little data over all cores, too.

    Writing thousands of partitions of a few rows takes its time for the files, not for the bytes.
    """
    return _setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")


def even_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, adaptive execution keeps several tasks for each core, so that no core waits long for the largest one."""
    return _setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionNum", str(4 * spark.sparkContext.defaultParallelism))


def few_listings(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, a few tasks for each core list a table's folders; Spark would start one for each folder, up to 10,000."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    return _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))


@dataclass(frozen=True)
class Version:
    """Where a table's data lies, and its columns, those in folder names last."""

    number: int
    folder: str
    schema: StructType


def _location(spark: SparkSession, name: str) -> str | None:
    """Where a registered table lies, or None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def _plain(path: str) -> str:
    """A path without the scheme of local files, which Spark adds or leaves out."""
    return re.sub(r"^file:/+", "/", path.rstrip("/"))


def with_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose values in the columns of ``keys`` occur there (``left_anti``: don't), null equal to null."""
    renamed = keys.select(*[F.col(c).alias(f"_key_{c}") for c in keys.columns])
    return df.join(renamed, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys.columns]), how)


def _literal(value: str | int) -> str:
    """A partition value in SQL."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str
    db_prefix: str = ""

    def home(self, layer: str, table: str) -> str:
        """The folder that holds a table's versions."""
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def path(self, layer: str, table: str) -> str:
        """The folder with the current data of a written table."""
        return self._current(layer, table).folder

    def database(self, layer: str) -> str:
        return f"{self.db_prefix}{layer}"

    # Setup
    def create(self) -> "Lake":
        """Create the three layer databases and an empty ledger, keeping what exists."""
        for layer in LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root.rstrip('/')}/{layer}'"
            )
        if self.exists("bronze", LEDGER):
            self.read("bronze", LEDGER).isEmpty()  # a ledger that can't be read is an error, not a new lake
        else:
            self.replace_table("bronze", LEDGER, self.spark.createDataFrame([], LEDGER_SCHEMA))
        self.register("bronze", LEDGER)
        return self

    @staticmethod
    def registered_in(spark: SparkSession) -> Lake | None:
        """The lake whose ledger the catalog's ``bronze`` database holds, if there is one."""
        found = _location(spark, f"`bronze`.`{LEDGER}`")
        return Lake(spark, found.rsplit("/", 3)[0]) if found else None

    def seed_ledger(self, entries: DataFrame) -> None:
        """Append ledger entries (``file_name, ingestion_timestamp``) whose name is not recorded yet."""
        current = self.read("bronze", LEDGER).select("file_name")
        fresh = entries.select("file_name", "ingestion_timestamp").dropDuplicates(["file_name"])
        fresh = fresh.join(current, "file_name", "left_anti")
        self.append("bronze", LEDGER, fresh)

    # Versions
    def _hadoop(self, path: str) -> tuple:
        """The file system that holds ``path``, and its path object."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def version(self, layer: str, table: str) -> Version | None:
        """The current version of a table, or None if it was never written."""
        files, folder = self._hadoop(f"{self.home(layer, table)}/versions")
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        names = sorted(n for n in names if re.fullmatch(r"\d{8}\.json", n))
        if not names:
            return None
        stream = files.open(self._hadoop(f"{folder}/{names[-1]}")[1])
        try:
            entry = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(int(names[-1][:8]), f"{self.home(layer, table)}/{entry['folder']}", StructType.fromJson(entry["schema"]))

    def _current(self, layer: str, table: str) -> Version:
        version = self.version(layer, table)
        if version is None:
            raise FileNotFoundError(f"{layer}.{table} was never written under {self.root}")
        return version

    def _publish(self, layer: str, table: str, before: Version | None, folder: str, schema: StructType) -> None:
        """Make ``folder`` the table's data. Of two jobs that replace the same version, the second fails."""
        number = before.number + 1 if before else 1
        entry = json.dumps({"folder": folder.rsplit("/", 1)[1], "schema": schema.jsonValue()})
        files, draft = self._hadoop(f"{self.home(layer, table)}/versions/draft-{uuid.uuid4().hex}")
        out = files.create(draft)
        out.write(entry.encode())
        out.close()
        final = self._hadoop(f"{self.home(layer, table)}/versions/{number:08d}.json")[1]
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another job replaced {layer}.{table} meanwhile")

    def outdated(self, layer: str, table: str) -> list[str]:
        """Data folders of a table that are not its current version: earlier ones, and those of stopped jobs.

        The library never deletes them. Delete them once no query reads them any more.
        """
        files, home = self._hadoop(self.home(layer, table))
        names = [f.getPath().getName() for f in files.listStatus(home)]
        current = self.path(layer, table)
        return sorted(f"{self.home(layer, table)}/{n}" for n in names if n.startswith("data-") and not current.endswith(f"/{n}"))

    def _write(self, layer: str, table: str, df: DataFrame, mode: str, gathered: bool = False) -> None:
        """``replace`` the table, or ``append`` to it or overwrite the ``partitions`` of ``df`` in its current version."""
        parts = PARTITIONS.get((layer, table), ())
        fields = {f.name: StructField(f.name, f.dataType) for f in df.schema.fields}
        before = self.version(layer, table)
        if before and mode != "replace":
            fields = {f.name: f for f in before.schema.fields} | {n: f for n, f in fields.items() if n not in before.schema.names}
            folder = before.folder
        else:
            folder = f"{self.home(layer, table)}/data-{uuid.uuid4().hex[:12]}"
        schema = StructType([f for n, f in fields.items() if n not in parts] + [fields[p] for p in parts])
        if parts and not gathered:  # rows gathered by partition give each few files; adaptive execution splits only those too large for a task
            df = df.hint("rebalance", *parts)
        writer = df.write.option("compression", "zstd").option("partitionOverwriteMode", "dynamic")
        with small_tasks(self.spark), even_tasks(self.spark) if parts else nullcontext():
            writer.mode("overwrite" if mode == "partitions" else "append").partitionBy(*parts).parquet(folder)
        if before is None or folder != before.folder or schema != before.schema:
            self._publish(layer, table, before, folder, schema)

    # I/O
    def read(self, layer: str, table: str) -> DataFrame:
        """The current version of a table, with every column it ever had; files without one read as nulls."""
        version = self._current(layer, table)
        with few_listings(self.spark):
            return self.spark.read.schema(version.schema).parquet(version.folder)

    def exists(self, layer: str, table: str) -> bool:
        return self.version(layer, table) is not None

    def replace_files(self, table: str, df: DataFrame, gathered: bool = False) -> None:
        """Write bronze rows, replacing only the partitions of the files present in ``df``; ``gathered`` as in ``replace_table``."""
        self.replace_present("bronze", table, df, gathered)

    def replace_present(self, layer: str, table: str, df: DataFrame, gathered: bool = False) -> None:
        """Write rows, replacing only the partitions present in ``df``."""
        self._write(layer, table, df, "partitions", gathered)

    def replace_table(self, layer: str, table: str, df: DataFrame, gathered: bool = False) -> None:
        """Replace a whole table, which ``df`` may itself read. Until all is written, readers see the old version.

        ``gathered``: each partition's rows lie in a few tasks already, so they are written without another shuffle.
        """
        self._write(layer, table, df, "replace", gathered)

    def replace_partitions(self, layer: str, table: str, df: DataFrame, keys: DataFrame, gathered: bool = False) -> None:
        """Replace the partitions that ``keys`` names by the rows of ``df``; the others keep their files.

        ``gathered`` is as in ``replace_table``.

        A dynamic overwrite leaves partitions that get no new rows as they were;
        those that still hold an old file afterwards are emptied. Spark can't
        name a partition of a null value: to empty one, the table is written anew.
        """
        parts = PARTITIONS[layer, table]

        def files() -> DataFrame:
            return self.read(layer, table).select(*parts, F.col("_metadata.file_path").alias("file")).distinct()

        old = stored(with_keys(files(), keys.select(*parts)), "old-files")
        self._write(layer, table, df, "partitions", gathered)
        self.register(layer, table)
        stale = stored(with_keys(files(), old).select(*parts).distinct(), "stale-partitions")
        if not stale.where(" OR ".join(f"`{p}` IS NULL" for p in parts)).isEmpty():
            self.replace_table(layer, table, with_keys(self.read(layer, table), stale, "left_anti"))
            self.register(layer, table)
            return
        name = f"`{self.database(layer)}`.`{table}`"
        nothing = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.spark.table(name).schema.fields if f.name not in parts
        )
        for row in stale.collect():
            spec = ", ".join(f"{p} = {_literal(row[p])}" for p in parts)
            self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")

    def append(self, layer: str, table: str, df: DataFrame) -> None:
        self._write(layer, table, df, "append")

    def register(self, layer: str, table: str) -> None:
        """Register a written table in its layer's database, or bring its entry there up to date.

        A table of the same name that lies outside this lake is never replaced: that is an error.
        """
        name, version, parts = f"`{self.database(layer)}`.`{table}`", self._current(layer, table), PARTITIONS.get((layer, table), ())
        column = lambda f: f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}"
        found = _location(self.spark, name)
        if found and not _plain(found).startswith(f"{_plain(self.home(layer, table))}/"):
            raise ValueError(f"{name} is registered at {found}, outside the lake under {self.root}")
        if found and _plain(found) == _plain(version.folder):
            known = self.spark.table(name).columns
            if new := [column(f) for f in version.schema.fields if f.name not in known]:
                self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new)})")
            self.spark.catalog.refreshTable(name)
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            partitioned = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
            columns = ", ".join(map(column, version.schema.fields))
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{partitioned} LOCATION '{version.folder}'")
        if parts:
            with few_listings(self.spark):
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def publish(self) -> "Lake":
        """Create what is missing and register every written table of the three layers; repeating it changes nothing."""
        self.create()
        for layer, tables in TABLES.items():
            for table in tables:
                if self.exists(layer, table):
                    self.register(layer, table)
        return self

    def registered(self) -> DataFrame:
        """One row per registered table of the three layers: ``layer, table_name, n_columns``."""
        rows = []
        for layer in LAYERS:
            db = self.database(layer)
            if not self.spark.catalog.databaseExists(db):
                continue
            for t in self.spark.catalog.listTables(db):
                n = len(self.spark.table(f"`{db}`.`{t.name}`").columns)
                rows.append((layer, t.name, n))
        return self.spark.createDataFrame(rows, "layer string, table_name string, n_columns int")

    def count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count()

