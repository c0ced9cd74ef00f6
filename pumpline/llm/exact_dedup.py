"""Exact deduplication by content-defined chunk recipes, in DataFrame functions only.

A text is cut where its own content says so, each chunk gets a short identifier,
and texts are equal when their ordered identifier lists (recipes) are. Only
recipes are shuffled, never texts. Identifiers are verified first: all chunks
that share one must have the same SHA-256 digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpline.session import stored

#: A chunk ends at the first sentence mark after 512 characters, or after 2048.
CHUNK = r"(?s).{512,2047}?[.!?]|.{1,2048}"


def without_white_space(text: Column) -> Column:
    """``text`` without space, tab, line feed, vertical tab, form feed and carriage return; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def equal_texts(docs: DataFrame, identifier=F.xxhash64) -> DataFrame:
    """Groups of documents whose texts are equal up to white space.

    Of each group the row with the longest original text stays, then the one
    with the smallest ``doc_id`` (a null ``doc_id`` comes last), then any one of
    fully repeated rows. Null and empty texts are equal to each other.

    Returns one row per input row: ``doc_id``, ``keep_id`` (``doc_id`` of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256`` of the text without
    white space. Other columns are ignored. ``identifier`` maps a chunk to its
    short identifier; any function gives right results.
    """
    plain = docs.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("n_points"), without_white_space(F.col("text")).alias("plain")
    )
    chunked = plain.select(
        "doc_id", "n_points", F.sha2("plain", 256).alias("text_sha256"), F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0)).alias("chunks")
    )
    recipes = stored(
        chunked.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_points",
            "text_sha256",
            F.transform("chunks", lambda chunk: identifier(chunk)).alias("short"),
            F.transform("chunks", lambda chunk: F.unhex(F.sha2(chunk, 256))).alias("digests"),
        ),
        "recipes",
    )
    chunk = recipes.select(F.explode(F.arrays_zip("short", "digests")).alias("chunk")).select("chunk.*")
    ambiguous = chunk.groupBy("short").agg(F.min("digests").alias("least"), F.max("digests").alias("most")).where("least <> most")
    recipe = "short" if ambiguous.isEmpty() else "digests"

    rows = recipes.select("row", "doc_id", "n_points", "text_sha256", F.col(recipe).alias("recipe"))
    best = F.max_by(F.struct("row", "doc_id"), F.struct("n_points", F.col("doc_id").isNotNull(), -F.col("doc_id"), -F.col("row")))
    groups = rows.groupBy("recipe").agg(F.count("*").alias("n"), best.alias("best")).where("n > 1")
    groups = stored(groups.selectExpr("recipe", "n", "best.row AS keep_row", "best.doc_id AS best_id"), "copies")
    return rows.join(groups, "recipe", "left").select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
        (F.col("n").isNull() | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "text_sha256",
    )
