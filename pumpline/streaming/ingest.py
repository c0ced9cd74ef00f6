"""Bronze ingest as a stream of file arrivals.

A file stream over the landing folder sees each new path once; its checkpoint
records which paths were taken, so stopping and restarting never loses a file
or takes it twice, and a file rewritten in place under a known name is not
taken again. Headers drift between files, so the stream carries paths only and
each micro-batch reads its files with the header-aware CSV scan, writes their
bronze partitions and then records them in the ledger. A replayed micro-batch
overwrites the same partitions and skips names already recorded, so the sink
is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pumpline.config import BRONZE_READINGS, BRONZE_RUNS, BRONZE_STOPPAGES, DEFAULT_FIELD, LEDGER
from pumpline.functions.filenames import route, well_from_routed_name
from pumpline.operators import bronze
from pumpline.sources import landing
from pumpline.sources.tables import Lake


# The file source ignores files much older than the newest one unless told otherwise.
NO_AGE_LIMIT = "36500d"


def ingest_paths(lake: Lake, paths: DataFrame, field: str = DEFAULT_FIELD) -> None:
    """Publish the export files at ``paths`` (a ``path`` column) that the ledger does not hold yet."""
    spark = lake.spark
    files = (
        paths.select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"))
        .withColumn("table_name", route(F.col("file_name"), field))
        .where(F.col("table_name").isNotNull())
        .join(lake.read("bronze", LEDGER).select("file_name"), "file_name", "left_anti")
    )
    # A fixed, small list (checkpointed): a bad name fails here, before anything is written.
    files = files.withColumn(
        "pozo", well_from_routed_name(F.col("file_name"), F.col("table_name"), field)
    ).checkpoint(eager=True)
    if files.isEmpty():
        return
    run = bronze.LoadRun(field_code=field)
    with_headers = landing.with_headers(files).checkpoint(eager=True)
    for table in (BRONZE_READINGS, BRONZE_RUNS, BRONZE_STOPPAGES):
        chosen = with_headers.where(F.col("table_name") == table)
        if chosen.isEmpty():
            continue
        text = landing.scan_text(spark, chosen, multiline=table == BRONZE_STOPPAGES)
        if table == BRONZE_READINGS:
            typed = landing.readings_from_text(text).withColumnRenamed("timestamp_text", "timestamp")
            rows = bronze.bronze_readings(typed, run)
        elif table == BRONZE_RUNS:
            rows = bronze.bronze_runs(text, run)
        else:
            rows = bronze.bronze_stoppages(text, run)
        lake.replace_files(table, rows)
        lake.register("bronze", table)
    lake.seed_ledger(files.select("file_name", F.current_timestamp().alias("ingestion_timestamp")))
    lake.register("bronze", LEDGER)


def stream_files(
    spark: SparkSession,
    landing_folder: str,
    lake: Lake,
    checkpoint: str,
    field: str = DEFAULT_FIELD,
) -> StreamingQuery:
    """Take every file that arrived since the last run, then stop (``availableNow``)."""
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", NO_AGE_LIMIT)
        .load(landing_folder)
        .select("path")
    )
    return (
        arrivals.writeStream.foreachBatch(lambda batch, _epoch: ingest_paths(lake, batch, field))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
