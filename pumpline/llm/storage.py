"""Joins that spare shuffles, and shuffles that spare disk."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of the bitmap that ``probably_in`` broadcasts: 2**18 rows of 64 bits, a few MB at any input size.
BITMAP_WORDS = 1 << 18


def probably_in(table: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``column`` occurs in ``wanted``, and few others.

    A bitmap of hashed values, of fixed size, is broadcast, so that a join on
    ``column`` need not shuffle the rows of ``table`` that have no partner.
    """
    slot = F.pmod(F.xxhash64(F.col(column)), F.lit(64 * BITMAP_WORDS))
    word, bit = F.floor(slot / 64), F.expr("shiftleft(1L, int(_slot % 64))")
    bitmap = (
        wanted.select(slot.alias("_slot"))
        .select(F.floor(F.col("_slot") / 64).alias("_word"), bit.alias("_bit"))
        .groupBy("_word")
        .agg(F.bit_or("_bit").alias("_bits"))
    )
    marked = table.withColumn("_slot", slot).withColumn("_word", word)
    held = marked.join(F.broadcast(bitmap), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
    return held.select(*table.columns)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of each query when the query ends, not when the driver collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
