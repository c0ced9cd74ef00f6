"""Removes passages that an earlier document holds already, by distributed prefix doubling.

Every string of ``length`` bytes is compared with those of all other documents,
but few have to travel. Strings get names for their first 1, 2, 4, ... bytes by
joining pairs of names at growing offsets. At 16 bytes, only seeds take part:
positions that the bytes around them pick, so that equal strings pick equal ones.
Spark sorts the pairs (name of the seed, name of the stretch of strings that share
it). Seeds that occur once are out; a stretch that an earlier document repeats
whole is decided; only the strings of the others are named at full length and
sorted in a second round.

Documents are dealt out over blocks of some megabytes. A block sends each name
once, so no name can gather more rows than there are blocks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.llm.prefix_names import doubled, joined, scattered
from pumpline.llm.storage import short_lived_shuffles
from pumpline.llm.word_hashing import text_bytes
from pumpline.session import stored

#: Bytes of text in a block, and bytes of text whose names one task sorts at a time.
BLOCK_BYTES, RANGE_BYTES = 1 << 21, 1 << 23
#: Names of whole strings are compared in so many turns, each with its share of them on disk.
TURNS = 2
#: Bytes named at a time within a block.
SLICE = 1 << 16
#: Stands for "no earlier document holds the whole stretch, but perhaps parts of it".
OPEN = np.iinfo(np.int64).max

_BYTE_NAMES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64((1 << 20) - 1)


class Strings:
    """All strings of ``length`` bytes in the documents of a block."""

    def __init__(self, rows: pa.Table, length: int, slice_bytes: int):
        self.raw, self.offsets = text_bytes(pa.concat_arrays(rows["text"].chunks))
        self.ids = rows["doc_id"].cast(pa.int64()).fill_null(OPEN - 1).to_numpy()
        self.doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.offsets))
        self.length, self.slice, self.seed, self.half = length, slice_bytes, 1, 1
        while 6 * self.seed <= length:
            self.seed *= 2
        while 2 * self.half <= length:
            self.half *= 2

    def slices(self):
        """Position, names of the seeds and names of the strings, slice by slice."""
        for begin in range(0, len(self.raw) - self.length + 1, self.slice):
            names, size, seeds = _BYTE_NAMES[self.raw[begin : begin + self.slice + self.length - 1]], 1, None
            while size < self.half:
                seeds = names if size == self.seed else seeds
                names, size = doubled(names, size), 2 * size
            rest = self.length - self.half
            yield begin, scattered(seeds), joined(names[: len(names) - rest], names[rest:])

    def stretches(self) -> tuple[np.ndarray, ...]:
        """Each longest row of strings with the same seed: first and last string, name of the seed, of the whole row."""
        found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2]
        spread = self.length - self.seed + 1
        for begin, seeds, names in self.slices():
            least, reach = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64), 1
            while 2 * reach <= spread:
                least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
            least = np.minimum(least[: len(names)], least[spread - reach :][: len(names)])
            end = begin + len(names)
            strings = np.flatnonzero(self.doc[begin:end] == self.doc[begin + self.length - 1 : end + self.length - 1])
            if len(strings):
                picked = (least[strings] & _PLACE).astype(np.int64)
                starts = np.flatnonzero(np.concatenate(([True], picked[1:] != picked[:-1])))
                first, last = strings[starts], strings[np.append(starts[1:], len(strings)) - 1]
                whole = scattered(joined(names[first], names[last]) + (last - first).astype(np.uint64))
                found.append((first + begin, last + begin, scattered(seeds[picked[starts]]), whole))  # least names lie close together
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def spread_out(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and names of all strings from each ``first`` to its ``last``."""
        wanted = np.repeat(first, last - first + 1) + ramp(last - first + 1)
        names = [scattered(names[wanted[slice(*np.searchsorted(wanted, (begin, begin + len(names))))] - begin]) for begin, _, names in self.slices()]
        return wanted, np.concatenate([np.zeros(0, np.uint64), *names])


def ramp(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def starts_of(names: np.ndarray) -> np.ndarray:
    """Whether each of the sorted ``names`` differs from the one before."""
    new = np.ones(len(names), dtype=bool)
    new[1:] = names[1:] != names[:-1]
    return new


def over_equal(names: np.ndarray, values: np.ndarray, reduce: np.ufunc = np.minimum) -> np.ndarray:
    """For each row, the least (or what else ``reduce`` finds) of ``values`` over the rows with the same name."""
    if not len(names):
        return values
    order = np.argsort(names)
    new = starts_of(names[order])
    out = np.empty_like(values)
    out[order] = reduce.reduceat(values[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return out


def found_earlier(names: np.ndarray, rows: pa.Table, kind: str) -> np.ndarray:
    """What the other blocks answered for each name: the earliest document with it, ``OPEN``, or -1 for nothing."""
    answers = [(from_distances(r["names"]), from_weights(r["firsts"])) for r in rows.to_pylist() if r["kind"] == kind]
    if not answers:
        return np.full(len(names), -1)
    known, firsts = map(np.concatenate, zip(*answers, strict=True))
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, names, sorter=order), len(known) - 1)]
    return np.where(known[at] == names, firsts[at], -1)


def by_weight(values: np.ndarray) -> bytes:
    """Whole numbers with their bytes of equal weight side by side, which compress well where numbers are small."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_weights(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def by_distance(names: np.ndarray) -> bytes:
    """Sorted names as the distances between them, whose upper bytes are zero where names are many."""
    return by_weight(np.diff(names, prepend=np.uint64(0)))


def from_distances(data: bytes) -> np.ndarray:
    return np.cumsum(from_weights(data).view(np.uint64), dtype=np.uint64)


def sent(block: int, ranges: int, names: np.ndarray, stretches: np.ndarray, ids: np.ndarray) -> pa.Table:
    """Each name once with what belongs to it, one row for each range of names that the block has something for."""
    names, once = np.unique(names, return_index=True)
    stretches, ids = stretches[once], ids[once]
    part = (names >> np.uint64(33)).astype(np.int64) * ranges >> 31
    cuts = np.append(np.flatnonzero(starts_of(part)), len(part)).tolist()
    packed = [pa.array([pack(x[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()) for x, pack in ((names, by_distance), (stretches, by_weight), (ids, by_weight))]
    return pa.table([part[cuts[:-1]], np.full(len(cuts) - 1, block), *packed], names=["part", "block", "names", "stretches", "ids"])


SENT = "part long, block long, names binary, stretches binary, ids binary"


def answered(rows: pa.Table) -> pa.Table:
    """Sort the names that all blocks sent for one range, and answer each block that has to know."""
    names = np.concatenate([from_distances(x) for x in rows["names"].to_pylist()])
    stretches = np.concatenate([from_weights(x) for x in rows["stretches"].to_pylist()]).view(np.uint64)
    ids = np.concatenate([from_weights(x) for x in rows["ids"].to_pylist()])
    first, mixed = over_equal(joined(names, stretches), ids), stretches == 0
    differ = over_equal(names, stretches) != over_equal(names, stretches, np.maximum)
    answers = np.where((first < ids) & ~mixed, first, np.where(differ | mixed, OPEN, -1))
    out, at = [], 0
    for block, size in zip(rows["block"].to_pylist(), rows["ids"].to_pylist(), strict=True):
        part = slice(at, at + len(size) // 8)
        told = answers[part] >= 0
        out.append((block, by_distance(names[part][told]), by_weight(answers[part][told])))
        at = part.stop
    blocks, known, firsts = zip(*out, strict=True)
    table = pa.table([pa.array(blocks, pa.int64()), pa.array(known, pa.binary()), pa.array(firsts, pa.binary())], names=["block", "names", "firsts"])
    return table.filter([len(x) > 0 for x in known])


def remove_repeated_passages(docs: DataFrame, length: int = 50, slice_bytes: int = SLICE) -> DataFrame:
    """Cut out every byte of a string of ``length`` bytes that also starts in an earlier document.

    Texts count as UTF-8 bytes, and strings are judged on the input, not on what
    is left. "Earlier" means a smaller ``doc_id``: nothing is removed for the sake
    of the same document or of another row with the same id. Rows with a null id
    come after all others. Null and empty texts, and those shorter than ``length``,
    stay as they are. Names of strings have 64 bits. Strings are named
    ``slice_bytes`` of text at a time, also within one long text, to bound memory.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (start and
    length of each removed stretch, in bytes) and ``kept``, the bytes left. A cut
    may part a character of several bytes. Other columns are ignored.
    """
    if length < 6:
        raise ValueError("passages need at least 6 bytes")
    kind = docs.schema["doc_id"].dataType.simpleString()
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, ranges = 1 + total // BLOCK_BYTES, 1 + total // RANGE_BYTES
    placed = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), "doc_id", "text")

    def seeds_of(rows: pa.Table) -> pa.Table:
        strings = Strings(rows, length, slice_bytes)
        first, _, seeds, whole = strings.stretches()
        ids = strings.ids[strings.doc[first]]
        least, most = over_equal(seeds, whole), over_equal(seeds, whole, np.maximum)
        whole = np.where(least == most, whole, np.uint64(0))  # where stretches differ already within the block, 0 says so
        return sent(rows["block"][0].as_py(), ranges, seeds, whole, over_equal(seeds, ids))

    def judged(strings: Strings, answers: pa.Table) -> tuple[np.ndarray, ...]:
        """First and last strings of each stretch, whether it is repeated whole, and whether its strings have to be compared."""
        first, last, seeds, whole = strings.stretches()
        ids = strings.ids[strings.doc[first]]
        known = found_earlier(seeds, answers, "seed")
        repeated = (over_equal(whole, ids) < ids) | ((known >= 0) & (known < ids))
        return first, last, repeated, ~repeated & (known == OPEN)

    def strings_of(turn: int):
        def named(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
            strings = Strings(rows, length, slice_bytes)
            first, last, _, unsure = judged(strings, answers)
            at, names = strings.spread_out(first[unsure], last[unsure])
            due = names % np.uint64(TURNS) == turn
            at, names = at[due], names[due]
            return sent(key[0].as_py(), ranges, names, np.ones(len(names), np.uint64), over_equal(names, strings.ids[strings.doc[at]]))

        return named

    def cut(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        strings = Strings(rows, length, slice_bytes)
        first, last, repeated, unsure = judged(strings, answers)
        at, names = strings.spread_out(first[unsure], last[unsure])
        ids = strings.ids[strings.doc[at]]
        known = found_earlier(names, answers, "string")
        again = at[(over_equal(names, ids) < ids) | ((known >= 0) & (known < ids))]
        starts, ends = np.concatenate((first[repeated], again)), np.concatenate((last[repeated], again)) + length
        size = len(strings.raw) + 1
        gone = np.cumsum(np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size))[:-1] > 0
        out = []
        for doc_id, start, end in zip(rows["doc_id"].to_pylist(), strings.offsets[:-1], strings.offsets[1:], strict=True):
            edges = np.flatnonzero(np.diff(gone[start:end], prepend=False, append=False)).reshape(-1, 2).tolist()
            out.append((doc_id, int(end - start), [{"start": a, "length": b - a} for a, b in edges], strings.raw[start:end][~gone[start:end]].tobytes()))
        columns = list(zip(*out, strict=True)) or [[], [], [], []]
        spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        types = (rows.schema.field("doc_id").type, pa.int64(), spans, pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "n_bytes", "removed", "kept"])

    def compared(names: DataFrame, label: str) -> DataFrame:
        answers = names.groupBy("part").applyInArrow(answered, "block long, names binary, firsts binary")
        with short_lived_shuffles(docs.sparkSession):
            return stored(answers.withColumn("kind", F.lit(label)), "passages")

    with_answers = lambda answers: placed.groupBy("block").cogroup(answers.groupBy("block"))
    seeds = compared(placed.groupBy("block").applyInArrow(seeds_of, SENT), "seed")
    strings = [compared(with_answers(seeds).applyInArrow(strings_of(turn), SENT), "string") for turn in range(TURNS)]
    result = f"doc_id {kind}, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"
    return with_answers(reduce(DataFrame.unionByName, strings, seeds)).applyInArrow(cut, result)
