"""Mixing sources to target weights by weighted fair queueing, in DataFrame functions only.

Each source queues its documents in shuffled order. A slice of a document ends at
a virtual time: the source's words up to there, divided by the source's target.
All slices are sorted by that time and taken until the budget is spent, so at any
point every source has given words in proportion to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpline.llm.running import running_totals
from pumpline.session import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Long documents queue in slices of so many words, so that none holds up its source.
SLICE = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Per source: its words, its target, and the words of all sources before it.

    Sources in code point order (null last) take ``weights`` in turn and share
    ``share`` times all words; none gets more than ``repeats`` times its own
    words, and the excess goes to the others by weight.
    """
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    before = Window.unboundedPreceding, -1
    turns = F.array(*map(F.lit, weights))
    ranked = sources.select(
        "source",
        "source_size",
        F.row_number().over(in_order).alias("number"),
        F.coalesce(F.sum("source_size").over(in_order.rowsBetween(*before)), F.lit(0)).alias("source_start"),
    ).withColumn("weight", F.get(turns, (F.col("number") - 1) % len(weights)))
    cap = repeats * F.col("source_size")
    filling = Window.orderBy(cap / F.col("weight"), "number")
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(filling.rowsBetween(*before)), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling.rowsBetween(*before)), F.lit(0))
    )
    levels = ranked.withColumn("level", level).withColumn("full", cap <= F.col("level") * F.col("weight"))
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levels.select(
        "source", "source_size", "source_start", "number", F.when(F.col("full"), cap).otherwise(final * F.col("weight")).cast("double").alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 7
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words
    (null text: 0), ``source_size``, ``target`` (both of its source) and ``taken``.
    A mix may take a document up to ``repeats`` times, the last time in part.
    The result depends on the rows and ``seed`` only, not on their order. Rows
    that repeat a ``doc_id`` queue one after the other. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", words.alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, share, repeats), "targets")
    known = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    known = known.withColumn("turn", F.xxhash64("doc_id", F.lit(seed)))
    queued = running_totals(known, ["number", "turn", "doc_id", "size", "row"], {"place": "size"})
    queued = stored(queued.withColumn("place", F.col("place") - F.col("source_start")), "queue")

    cut = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(SLICE))).alias("start")
    slices = queued.where("size > 0").select("row", "number", "place", "size", "source_size", "target", cut)
    slices = slices.withColumn("words", F.least(F.lit(SLICE), F.col("size") - F.col("start")))
    slices = slices.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    position = F.col("round") * F.col("source_size") + F.col("place") + F.col("start")
    slices = slices.select("row", "number", "words", position.alias("position"), ((position + F.col("words")) / F.col("target")).alias("finish"))
    budget = targets.agg(F.floor(F.sum("target") + 0.5).alias("budget"))
    sent = running_totals(slices, ["finish", "number", "position"], {"spent": "words"}).join(F.broadcast(budget))
    taken = sent.where("spent < budget").groupBy("row").agg(F.sum(F.least("words", F.col("budget") - F.col("spent"))).alias("taken"))
    return queued.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )


def first_words(text: Column, count: Column) -> Column:
    """The start of ``text`` up to the end of its ``count``-th word, white space kept."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")
