"""What new deliveries change in the daily documents, for a search index to follow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.config import BRONZE_READINGS, BRONZE_RUNS, DEFAULT_MIN_VALID_SHARE, DEFAULT_TZ
from pumpline.functions.filenames import well_from_name
from pumpline.plans.frames import LakeFrames
from pumpline.session import stored
from pumpline.sources.exports import Exports, load_exports

PERIOD = dt.timedelta(days=30)


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """``id, change, content`` for each document that is added, removed or changed.

    Both tables have ``id`` and ``content``. Documents without an id can't be indexed and are left out.
    """
    old = before.where("id IS NOT NULL").select("id", F.col("content").alias("old"), F.lit(True).alias("was"))
    new = after.where("id IS NOT NULL").select("id", "content", F.lit(True).alias("is"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("changed")
    both = old.join(new, "id", "full").where("was IS NULL OR is IS NULL OR NOT old <=> content")
    return both.select("id", change.alias("change"), "content")


def changed_documents(
    exports: Exports, t1: dt.datetime | str, t2: dt.datetime | str, tz: str = DEFAULT_TZ, min_share: float = DEFAULT_MIN_VALID_SHARE
) -> DataFrame:
    """Changes from the documents of all rows landed by ``t1`` to those of all rows landed by ``t2``.

    A well's documents depend on its own exports alone, so only wells with rows landed in between are built.
    """
    late = exports.landed_between(t1, t2)
    sides = ((late.readings, BRONZE_READINGS), (late.runs, BRONZE_RUNS))
    found = [df.select(well_from_name(F.col("source_file"), table).alias("well")).distinct() for df, table in sides]
    wells = stored(found[0].union(found[1]).distinct(), "changed-wells")

    def of_wells(df: DataFrame, table: str) -> DataFrame:
        return df.join(wells, well_from_name(F.col("source_file"), table) == F.col("well"), "left_semi")

    touched = Exports(of_wells(exports.readings, BRONZE_READINGS), of_wells(exports.runs, BRONZE_RUNS), exports.stoppages, None)
    before, after = (LakeFrames(touched.landed_by(t), tz=tz, min_share=min_share).daily_chunks for t in (t1, t2))
    return changes_between(before, after)


def document_changes(
    spark: SparkSession,
    source_dir: str,
    t1: dt.datetime | None = None,
    t2: dt.datetime | None = None,
    tz: str = DEFAULT_TZ,
    min_share: float = DEFAULT_MIN_VALID_SHARE,
) -> DataFrame:
    """Documents to add, replace or delete for what landed in ``(t1, t2]``, by default the last 30 days of landings."""
    exports = load_exports(spark, source_dir, with_ledger=False)
    if t2 is None:
        landed = exports.readings.select("landed_at").union(exports.runs.select("landed_at"))
        micros = landed.agg(F.unix_micros(F.max("landed_at"))).first()[0] or 0
        t2 = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    return changed_documents(exports, t2 - PERIOD if t1 is None else t1, t2, tz, min_share)
