"""The similarity join, exact deduplication and vector search against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpline.llm.exact_dedup import equal_texts
from pumpline.llm.ngram_jaccard import similar_documents
from pumpline.llm.parity_sketches import Bands, piece_keys
from pumpline.llm.top_inner_products import highest_products

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def linked_groups(texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited_copies(seed: int, copies: int):
    """Made-up texts of many lengths, each with copies edited at random places."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [None, "", " \t\n", "One", "one", "One two", "one two three four", "É a b c d", "é a b c d", "x " * 50]
    for length in (3, 7, 12, 13, 14, 20, 27, 40, 80, 200, 900):
        base = rng.choices(vocabulary, k=length)
        for copy in range(copies):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + length // 18 + copy % 3)):
                words[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 70)])
def test_similarity_join_finds_every_link(spark, words, percent):
    rows = edited_copies(words, 9)
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string").withColumn("key", F.lit("clash"))
    found = [(r.doc_id, (r.n_shingles, r.component_id)) for r in similar_documents(docs, words, percent).collect()]
    assert len(found) == len(rows) + 5
    assert dict(found) == linked_groups(rows, words, percent)


def test_similarity_join_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(docs).collect() == []


@pytest.mark.parametrize("identifier", [F.xxhash64, lambda chunk: F.length(chunk).cast("long")])
def test_equal_texts_whatever_the_identifier(spark, identifier):
    long = "Some words. " * 900
    texts = [None, "", " \n", "a b", "ab", "a  b", "b a", "ba", long, long.replace(" ", "\n\n"), long[:-14] + "x. ", "é 😀" * 3000, "é😀 " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit(0))
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for row in equal_texts(docs, identifier).collect():
        group = [i for i, p in enumerate(plain) if p == plain[row.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        digest = hashlib.sha256(plain[row.doc_id].encode()).hexdigest()
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (keep, len(group), row.doc_id == keep, digest)


def test_equal_texts_keep_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    found = equal_texts(docs).collect()
    assert [r.keep_id for r in found] == [1, 1, 1] and sum(r.kept for r in found) == 1
    assert equal_texts(docs.limit(0)).collect() == []


@pytest.mark.parametrize("block_rows", [8192, 16])
def test_vector_search_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    vectors = [(i, (rng.normal(size=8) * rng.choice([0.1, 1, 5])).tolist()) for i in range(400)]
    vectors += [(i, vectors[7][1]) for i in range(400, 440)]
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 8), (503, [float("inf")] * 8), (504, []), (600, [1.0])]
    table = spark.createDataFrame(vectors + odd + vectors[:3], "vec_id long, embedding array<double>")
    usable = {i: np.floor(1024 * np.array(v + [0.0] * (8 - len(v)))).astype(int) for i, v in vectors + [odd[4], odd[5]]}
    found = {}
    for r in highest_products(table, F.col("vec_id") % 100 == 0, k=10, block_rows=block_rows).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {}
    for q in (i for i in usable if i % 100 == 0):
        scores = [(i, int(v @ usable[q])) for i, v in usable.items() if i != q]
        want[q] = sorted(scores, key=lambda x: (-x[1], x[0]))[:10]
    assert found == want


def test_vector_search_with_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in highest_products(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert highest_products(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_vector_search_with_large_components(spark):
    rows = [(0, [100_000.0, 1.0]), (1, [70_000.0, 0.0]), (2, [90_000.0, 0.0]), (3, [1e30, 0.0]), (4, [2e30, 0.0]), (5, [-1e30, 0.0]), (6, [0.5, 0.5])]
    found = highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [4, 3, 2, 1, 6, 5]
    assert [r.score for r in found] == [None, None, 2**20 * 9 * 10**9, 2**20 * 7 * 10**9, 2**19 * 100_001, None]


def test_unrelated_sets_share_no_piece():
    """Sets whose sketch has few filled pieces once met all others like them on an empty one."""
    rng, bands, seen = np.random.default_rng(1), Bands(80), set()
    for size in [*range(1, 400)] * 2:
        elements = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        keys = set(np.concatenate([piece_keys(elements, band) for band in bands.of_size(len(elements))]).tolist())
        assert not keys & seen
        seen |= keys
