"""A training corpus from raw documents, in five stages.

Toxic documents go, of equal and of near-equal documents one stays, sources are
mixed to target weights, and the mix is packed into training sequences. Each
stage reads what the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.llm.exact_dedup import equal_texts
from pumpline.llm.ngram_jaccard import similar_documents
from pumpline.llm.packing import pack_documents
from pumpline.llm.source_mixing import first_words, mix_sources
from pumpline.llm.toxicity import score_toxicity
from pumpline.session import stored


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def row_by_row(stage: Stage) -> Stage:
    """Run ``stage`` with a ``doc_id`` of its own for every row, and give the rows their former ids back.

    The first row of each id keeps it; others, and rows without an id, get
    numbers above all ids. So decisions about one row never hit another.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        rows, ids, highest = docs.agg(F.count("*"), F.count_distinct("doc_id"), F.max("doc_id")).first()
        if rows == ids:
            return stage(spark, docs, folder)
        numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
        first = numbered.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("_row").alias("_row")).select("_row", F.lit(True).alias("_first"))
        own = F.when(F.col("_first"), F.col("doc_id")).otherwise(F.col("_row") + F.lit((highest or 0) + 1))
        keyed = numbered.join(first, "_row", "left").select(
            own.cast("long").alias("doc_id"), *(c for c in docs.columns if c != "doc_id"), F.col("doc_id").alias("_given")
        )
        kept = stage(spark, stored(keyed, "keyed"), folder)
        return kept.withColumn("doc_id", F.col("_given")).select(*docs.columns)

    return run_stage


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the documents whose ``doc_id`` is in ``dropped``."""
    return docs.join(stored(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(*docs.columns)


@row_by_row
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the folder's labels, doesn't reject."""
    scored = score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, scored.where("predicted = 1"))


@row_by_row
def drop_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the longest, then the one with the smallest id.

    Repeated rows count once.
    """
    return _without(docs, equal_texts(docs).where("keep_id <> doc_id"))


@row_by_row
def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80% common 5-word shingles: the one with the smallest id."""
    return _without(docs, similar_documents(docs).where("component_id <> doc_id"))


@row_by_row
def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, as often as it takes them; a part of one ends after its last word taken."""
    taken = mix_sources(docs).where("taken > 0").select("doc_id", "size", "taken")
    copies = docs.join(stored(taken, "taken"), "doc_id").withColumn("start", F.explode(F.expr("sequence(0, taken - 1, size)")))
    words = F.col("taken") - F.col("start")
    text = F.when(words >= F.col("size"), F.col("text")).otherwise(first_words(F.col("text"), words))
    return copies.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens, one row per piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop equal documents", drop_equal),
    ("drop similar documents", drop_similar),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
