"""The training-data operators over a folder of corpus tables.

Each function takes a session and the folder that holds ``documents``,
``embeddings``, ``pages``, ``labels`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.llm import conversations, exact_dedup, main_text, ngram_jaccard, packing, quality, repeated_passages, source_mixing, top_inner_products, toxicity, whitening


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85% common 4-word shingles."""
    return ngram_jaccard.similar_documents(read(spark, folder, "documents"), words=4, percent=85)


def equal_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal up to white space, and the one of each that stays."""
    return exact_dedup.equal_texts(read(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of each document."""
    return source_mixing.mix_sources(read(spark, folder, "documents")).drop("source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, folder, "documents")).drop("ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_inner_products.highest_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and its offending sentences."""
    return toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all conversations that no longer one continues."""
    return conversations.render_conversations(read(spark, folder, "conversations"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    return quality.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(read(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the 32 leading principal components of all vectors, at unit variance."""
    return whitening.whiten(read(spark, folder, "embeddings"))
