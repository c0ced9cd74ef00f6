"""Chat formatting of logged conversations, in DataFrame functions only.

A log often holds a conversation several times, each snapshot some turns longer.
Rolling hashes of turn prefixes find the snapshots that another conversation
continues; only maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpline.llm.running import running_totals
from pumpline.session import stored


def turn_text(role: Column, text: Column) -> Column:
    """One turn with its role, between start and end marks."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("")), F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that no other one repeats or continues.

    Of equal conversations, the one with the smallest ``conv_id`` stays.
    """
    prints = [F.xxhash64(F.lit(salt), "turn", "role", "text", F.col("role").isNull(), F.col("text").isNull()) for salt in (1, 2)]
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", prints[0].alias("a"), prints[1].alias("b")).distinct()
    before = running_totals(rows, ["conv_id", "turn", "a", "b"], {"before_a": "a", "before_b": "b"}, F.bit_xor, Column.bitwiseXOR)
    before = stored(before, "turn-hashes")
    place = F.struct("turn", "a", "b")
    bounds = stored(
        before.groupBy("conv_id").agg(
            F.count("*").alias("n_turns"),
            F.min(F.struct(place, "before_a", "before_b")).alias("first"),
            F.max(F.struct(place, "before_a", "before_b")).alias("last"),
        ),
        "conversation-hashes",
    )
    start = bounds.select("conv_id", F.col("first.before_a").alias("start_a"), F.col("first.before_b").alias("start_b"))
    prefixes = before.join(start, "conv_id").select(
        F.col("before_a").bitwiseXOR(F.col("start_a")).alias("whole_a"), F.col("before_b").bitwiseXOR(F.col("start_b")).alias("whole_b")
    )

    def whole(part: str) -> Column:
        last = F.col(f"last.before_{part}").bitwiseXOR(F.col(f"last.col1.{part}"))
        return last.bitwiseXOR(F.col(f"first.before_{part}")).alias(f"whole_{part}")

    distinct = bounds.select("conv_id", "n_turns", whole("a"), whole("b")).groupBy("whole_a", "whole_b")
    distinct = distinct.agg(F.min("conv_id").alias("conv_id"), F.min("n_turns").alias("n_turns"))
    return distinct.join(prefixes.distinct(), ["whole_a", "whole_b"], "left_anti").select("conv_id", "n_turns")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation as training text.

    Returns one row for each, however long: ``conv_id``, ``n_turns`` and ``text``,
    its turns in order.
    Fully repeated rows count once; turns that share a number follow each other
    by role and text; a missing turn number comes first, a missing role or text
    is empty. Rows without ``conv_id`` belong to no conversation. Other columns
    are ignored.
    """
    kept = stored(maximal_conversations(turns), "maximal")
    lines = turns.select("conv_id", F.struct("turn", "role", "text").alias("line")).join(kept, "conv_id")
    grouped = lines.groupBy("conv_id", "n_turns").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    rendered = F.transform("lines", lambda line: turn_text(line["role"], line["text"]))
    return grouped.select("conv_id", "n_turns", F.array_join(rendered, "").alias("text"))
