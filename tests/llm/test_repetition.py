"""Removal of repeated passages and search for periodic runs against brute force, on small made-up texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from pumpline.llm import repeated_passages
from pumpline.llm.periodic_runs import find_periodic_runs
from pumpline.llm.repeated_passages import remove_repeated_passages


def without_earlier_strings(rows, length):
    """Number of bytes, removed stretches and bytes left, comparing every string with every other."""
    raw = [(i if i is not None else float("inf"), (text or "").encode()) for i, text in rows]
    first = {}
    for i, text in raw:
        for at in range(len(text) - length + 1):
            string = text[at : at + length]
            first[string] = min(first.get(string, i), i)
    found = []
    for (i, text), (doc_id, _) in zip(raw, rows, strict=True):
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[at : at + length] = [True] * length
        edges = [k for k in range(len(text) + 1) if (k > 0 and gone[k - 1]) != (k < len(text) and gone[k])]
        spans = [(a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        found.append((doc_id, len(text), spans, bytes(c for c, out in zip(text, gone, strict=True) if not out)))
    return sorted(found, key=str)


def made_up_texts(seed):
    """Texts that share passages of many lengths, some only in part."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (5, 9, 14, 30, 60)] + ["the same common words in between ", "-" * 40, "-" * 90, "ab" * 60]
    texts = [None, "", "x", shared[3], shared[3], shared[4][:49], shared[4][:50], "y" * 300, "y" * 49, "y" * 50]
    for _ in range(60):
        parts = [prose(rng.randrange(12)) for _ in range(3)]
        for part in rng.sample(shared, 3):
            cut = rng.randrange(len(part) // 2) if rng.random() < 0.4 else 0
            parts.insert(rng.randrange(len(parts) + 1), part[cut:])
        texts.append(rng.choice(["", " "]).join(parts))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("length, block, slice_bytes", [(50, 1 << 22, 1 << 19), (50, 2000, 70), (13, 900, 1 << 19), (64, 3000, 200)])
def test_repeated_passages_match_brute_force(spark, monkeypatch, length, block, slice_bytes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", 2 * block)
    texts = made_up_texts(length)
    rows = [(7 * i % 89, text) for i, text in enumerate(texts)]
    rows += [(None, texts[20]), (None, texts[20]), (rows[5][0], texts[11]), rows[12]]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in rows], "doc_id long, text string, block string")
    found = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in remove_repeated_passages(docs, length, slice_bytes).collect()]
    assert sorted(found, key=str) == without_earlier_strings(rows, length)
    assert any(spans for _, _, spans, _ in found)


def test_no_documents(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def runs_by_comparison(words, min_words=6, times=4):
    """All runs of a word list as (start, length, period), trying every period at every place."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_words, times * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_texts(seed):
    """Made-up word sequences with runs of many periods, within and across tiles."""
    rng = random.Random(seed)
    parity = [f"t{bin(k).count('1') % 2}" for k in range(700)]
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "A a A a A a a a", "b " * 1500, "x y " * 333 + "x", " ".join(parity)]
    for _ in range(60):
        words = []
        while len(words) < rng.choice([20, 90, 400, 1200]):
            part = rng.choices("abcdefgh"[: rng.choice([1, 2, 8])], k=rng.choice([1, 2, 3, 5, 8, 17, 40, 130]))
            words += (part * rng.choice([1, 1, 4, 5, 9]))[: rng.randrange(1, 700)]
        texts.append(rng.choice([" ", "\n", "\t  "]).join(words))
    return texts


@pytest.mark.parametrize("tile", [64, 256, 4096])
def test_periodic_runs_match_comparison(spark, tile):
    texts = repetitive_texts(tile)
    rows = list(enumerate(texts)) + [(None, texts[12]), (12, texts[12]), (3, texts[13])]
    docs = spark.createDataFrame([(i, text, 0) for i, text in rows], "doc_id long, text string, doc int")
    want = []
    for i, text in rows:
        words = (text or "").split()
        runs = runs_by_comparison(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in find_periodic_runs(docs, tile=tile).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert find_periodic_runs(docs.limit(0)).collect() == []


def test_names_travel_in_fewer_bytes_than_they_have():
    names = np.unique(np.random.default_rng(1).integers(0, 2**64, 100_000, dtype=np.uint64))
    packed = repeated_passages.by_distance(names)
    assert (repeated_passages.from_distances(packed) == names).all()
    assert len(zlib.compress(packed)) < 0.8 * names.nbytes
