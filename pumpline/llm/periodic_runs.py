"""Finds word sequences that repeat themselves at once, in tiles that fit each scale of periods.

A document is laid out in overlapping tiles, longer ones for longer periods, so
that every run lies in one tile or reaches well into each of several. A tile is
solved by itself: at boundaries one octave of periods apart, Z-functions tell how
far the words before and after agree with those one period on. What the tiles
find is shuffled by document and period, and fragments that overlap by a period
are stitched together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpline.llm.prefix_names import doubled, scattered

#: Words of the smallest tiles. A tile serves periods of up to a sixteenth of its length.
TILE = 4096
#: Words solved at a time, at least one tile.
BATCH_WORDS = 1 << 17

WORD = r"[^\x20\x09-\x0D]+"


def word_tiles(words: Column, tile: int) -> Column:
    """Overlapping tiles of a word array, as structs: first word, least and greatest period to look for, words.

    Tile lengths double from ``tile`` until one tile holds all; each length takes
    the octave of periods that the shorter ones leave.
    """
    n = F.size(words)
    top = F.greatest(F.lit(0), F.ceil(F.log2(n / tile)).cast("int"))

    def of_length(level: Column) -> Column:
        length = F.call_function("shiftleft", F.lit(tile), level)
        steps = F.greatest(F.lit(0), F.ceil((n - length) * 2 / length).cast("int"))
        least = F.when(level == 0, 1).otherwise((length / 32).cast("int"))
        most = F.when(level == top, (n / 4).cast("int")).otherwise((length / 16).cast("int") - 1)
        place = lambda k: (k * length / 2).cast("int")
        return F.transform(
            F.sequence(F.lit(0), steps),
            lambda k: F.struct(place(k).alias("first"), least.alias("least"), most.alias("most"), F.slice(words, place(k) + 1, length).alias("words")),
        )

    return F.flatten(F.transform(F.sequence(F.lit(0), top), of_length))


def agreement(names: list[np.ndarray], at: np.ndarray, period: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """Values of the Z-functions at boundaries ``at``: how many words from there (or, ``back``, before there) equal those ``period`` on.

    ``names[k]`` names the stretches of ``2**k`` words at each position; ``room``
    is how far the tile reaches.
    """
    found = np.zeros(len(at), dtype=np.int64)
    for k in reversed(range(len(names))):
        size = 1 << k
        fits = np.flatnonzero(found + size <= room)
        start = at[fits] - found[fits] - size if back else at[fits] + found[fits]
        equal = names[k][start] == names[k][start + period[fits]]
        found[fits[equal]] += size
    return found


def solve_tiles(words: np.ndarray, offsets: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, ...]:
    """All long repetitions within tiles laid end to end: tile, period, start and end (positions in ``words``)."""
    names, longest = [scattered(words.view(np.uint64))], int(np.diff(offsets).max())
    while 2 << (len(names) - 1) <= longest:
        names.append(doubled(names[-1], 1 << (len(names) - 1)))
    tile_of = np.repeat(np.arange(len(least)), np.diff(offsets))
    found = []
    for k, here in enumerate(names):
        octave = 1 << k
        rows = -(-len(here) // octave)
        ahead = np.zeros(rows * octave, dtype=np.uint64)
        ahead[: max(0, len(here) - octave)] = here[octave:]
        row, column = np.nonzero(here[::octave, None] == ahead.reshape(rows, octave))
        at, period = row * octave, column + octave
        tile = tile_of[at]
        good = (at + period + octave <= offsets[tile + 1]) & (period >= least[tile]) & (period <= most[tile])
        at, period, tile = at[good], period[good], tile[good]
        after = agreement(names, at, period, offsets[tile + 1] - at - period, back=False)
        before = agreement(names, at, period, at - offsets[tile], back=True)
        start, end = at - before, at + after + period
        long = end - start >= 3 * period
        found.append(np.stack([tile, period, start, end])[:, long])
    tile, period, start, end = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    new = np.ones(len(order), dtype=bool)  # multiples of a period repeat over the same words
    new[1:] = (np.diff(start[order]) != 0) | (np.diff(end[order]) != 0)
    return tuple(x[order][new] for x in (tile, period, start, end))


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("words")
        sizes = np.cumsum(np.diff(words.offsets.to_numpy()), dtype=np.int64)
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + BATCH_WORDS, "right")))
            part = batch.slice(begin, end - begin)
            begin = end
            words = part.column("words")
            offsets = words.offsets.to_numpy().astype(np.int64)
            number = lambda c: part.column(c).to_numpy().astype(np.int64)
            tile, period, start, stop = solve_tiles(words.flatten().to_numpy(), offsets - offsets[0], number("least"), number("most"))
            shift = number("first")[tile] - (offsets - offsets[0])[tile]
            yield pa.RecordBatch.from_pydict({"doc": part.column("doc").take(pa.array(tile)), "period": period, "start": start + shift, "end": stop + shift})


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split = re.compile(WORD).findall
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            words = split(text or "")
            if runs:
                size = len(words) + 1
                change = np.bincount([r["start"] + r["period"] for r in runs], minlength=size) - np.bincount([r["start"] + r["length"] for r in runs], minlength=size)
                words = [word for word, inside in zip(words, np.cumsum(change)[:-1].tolist(), strict=True) if not inside]
            texts.append(" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, min_words: int = 6, times: int = 4, tile: int = TILE) -> DataFrame:
    """Runs of words that repeat with a period at least ``times`` times, and each text with one period of every run.

    A run is a stretch of at least ``min_words`` words and ``times`` periods (4 or
    more) in which words one period apart are equal, and which no neighbouring word
    extends. Its period is the smallest that fits. Words are what white space
    leaves; their case counts.

    Returns one row per input row: ``doc_id``, ``runs`` (start, length and period
    in words, by start and period) and ``collapsed``: the words, joined by one
    space, without those that any run holds after its first period. Null and empty
    texts have no runs and collapse to nothing. Repeated rows are judged alike, and
    other columns are ignored.
    """
    if times < 4 or tile < 64:
        raise ValueError("runs need 4 periods or more, and tiles 64 words or more")
    named = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    words = named.select("doc", F.transform(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("words"))
    tiles = words.select("doc", F.explode(word_tiles(F.col("words"), tile)).alias("tile")).select("doc", "tile.*").where(F.size("words") >= min_words)
    fragments = tiles.mapInArrow(_fragments, "doc long, period long, start long, end long")

    by_start = Window.partitionBy("doc", "period").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") > reached - F.col("period"), 1).otherwise(0)
    numbered = fragments.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_start))
    stitched = numbered.groupBy("doc", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    long = stitched.where((F.col("length") >= min_words) & (F.col("length") >= times * F.col("period")))
    runs = long.groupBy("doc", "start", "length").agg(F.min("period").alias("period"))
    by_place = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    runs = runs.groupBy("doc").agg(F.transform(by_place, lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))).alias("runs"))

    kind = docs.schema["doc_id"].dataType.simpleString()
    empty = F.array().cast("array<struct<start: long, length: long, period: long>>")
    return named.join(runs, "doc", "left").select("doc_id", "text", F.coalesce("runs", empty).alias("runs")).mapInArrow(
        _collapsed, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
