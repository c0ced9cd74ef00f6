"""Labelled documents for classifiers, with a fixed held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one in five by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of rows to learn from; unlabelled rows have none."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, size: int) -> list:
    """At most ``size`` labelled documents (``text``, ``label``), chosen by a hash of their ids.

    The sample is the only thing that reaches the driver; its ids are broadcast.
    """
    chosen = training_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label").orderBy("doc_id", "text").toArrow()
