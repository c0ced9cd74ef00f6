"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Documents whose sets of n-word shingles have at least the asked similarity are
linked. Sets become parity sketches (``parity_sketches``); linked sets share a
piece of their sketches, so an equi-join on pieces finds every link. Pairs are
never listed for a whole group: a document is first compared with the partner
it shares most pieces with, and only sets that still lie in different components
are compared further, by folded sketches and then by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.llm.connected import components, relabelled
from pumpline.llm.parity_sketches import Bands, differing_bits, fold, folded_bits, piece_keys
from pumpline.llm.storage import probably_in
from pumpline.llm.word_hashing import mix, shingle_sets, small_batches
from pumpline.session import stored

#: Documents that share one piece are compared in blocks of about this many.
BLOCK = 2048


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's component under the links: ``doc_id``, ``n_shingles``, ``component_id``.

    ``words`` is the shingle length and ``percent`` the least similarity in
    hundredths. ``component_id`` is the smallest ``doc_id`` reachable by links.
    A null or empty text, or one without words, has no shingles and is linked
    with nothing. ``doc_id`` names one text: repeated rows give repeated results,
    and a row without ``doc_id`` stands alone. Other columns are ignored.
    """
    bands = Bands(percent)
    texts = docs.select("doc_id", "text")
    sketched = stored(_sketches(texts, words, bands), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    sets = stored(
        sketched.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(F.min("doc_id").alias("node")),
        "sets",
    )
    nodes = sketched.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    met = stored(_shared_pieces(nodes), "shared-pieces")

    best = met.where("node <> hub").groupBy("node", "hub").count().groupBy("node")
    best = best.agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub"))
    links = _verified(best.selectExpr("node AS a", "hub AS b"), texts, words, percent)
    found = components(links)
    bits = sketched.select(F.col("doc_id").alias("node"), "n_shingles", "bits")
    for closest in (True, False):
        pairs = stored(_pairs_between_components(met, found, bits, bands, closest), "pairs")
        if pairs.isEmpty():
            break
        more = components(relabelled(relabelled(_verified(pairs, texts, words, percent), "a", found), "b", found))
        found = stored(relabelled(found, "root", more).unionByName(more), "components")

    groups = stored(
        relabelled(sets.withColumn("component_id", F.col("node")), "component_id", found).drop("node"), "groups"
    )
    return sketched.select("doc_id", *same_set).join(groups, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def _sketches(texts: DataFrame, words: int, bands: Bands) -> DataFrame:
    """Per document: set size, two fingerprints of the set, piece keys and folded sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sizes, prints, keys, bits = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                in_bands = bands.of_size(len(shingles)) if len(shingles) else []
                sizes.append(len(shingles))
                prints.append((np.bitwise_xor.reduce(shingles), mix(shingles).sum(dtype=np.uint64)))
                keys.append(np.concatenate([piece_keys(shingles, b) for b in in_bands] or [shingles]).view(np.int64))
                bits.append(folded_bits(shingles, in_bands[0]).tobytes() if in_bands else b"")
            both = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(both[:, 0]),
                    pa.array(both[:, 1]),
                    pa.ListArray.from_arrays(ends, np.concatenate(keys or [np.zeros(0, np.int64)])),
                    pa.array(bits, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "bits"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        sketch, f"doc_id {kind}, n_shingles long, set_a long, set_b long, keys array<long>, bits binary"
    )


def _shared_pieces(nodes: DataFrame) -> DataFrame:
    """Documents that share a piece with others: ``key``, ``node`` and ``hub``, the piece's first document."""

    def crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, hub, alone = None, None, False
        for batch in batches:
            keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(keys):
                continue
            starts = np.concatenate(([keys[0] != last_key], keys[1:] != keys[:-1]))
            firsts = np.flatnonzero(starts)
            hubs = ids[firsts[np.maximum(np.cumsum(starts) - 1, 0)]] if len(firsts) else np.full(len(ids), hub)
            shared = ~starts
            shared[:-1] |= ~starts[1:]
            if not starts[0]:
                hubs[: firsts[0] if len(firsts) else len(ids)] = hub
                if alone:
                    yield _rows([last_key], [hub], [hub])
            yield _rows(keys[shared], ids[shared], hubs[shared])
            alone = bool(starts[-1])
            last_key, hub = keys[-1], hubs[-1]

    def _rows(keys, ids, hubs) -> pa.RecordBatch:
        columns = [pa.array(np.asarray(x, dtype=np.int64)) for x in (keys, ids, hubs)]
        return pa.RecordBatch.from_arrays(columns, names=["key", "node", "hub"])

    pieces = nodes.select(F.explode("keys").alias("key"), F.col("doc_id").cast("long").alias("node"))
    ordered = pieces.repartition("key").sortWithinPartitions("key", "node")
    return ordered.mapInArrow(crowded, "key long, node long, hub long")


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts have at least the asked similarity."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text_a"):
            sets = zip(shingle_sets(batch.column("text_a"), words), shingle_sets(batch.column("text_b"), words), strict=True)
            keep = []
            for left, right in sets:
                together = np.sort(np.concatenate((left, right)))
                common = np.count_nonzero(together[1:] == together[:-1])
                keep.append(100 * common >= percent * (len(together) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "candidates")
    for side in ("a", "b"):
        named = texts.select(F.col("doc_id").cast("long").alias(side), F.col("text").alias(f"text_{side}"))
        pairs = pairs.join(probably_in(named, side, pairs), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(linked, "a long, b long")


def _pairs_between_components(met: DataFrame, found: DataFrame, bits: DataFrame, bands: Bands, closest: bool) -> DataFrame:
    """Possible links between components: pairs that share a piece and have close sketches.

    With ``closest``, only each document's closest partner in a piece's other components.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            place = frame[["key", "low", "high"]].to_numpy()
            cuts = np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1
            edges = np.concatenate(([0], cuts))
            rest = frame.iloc[edges[-1] :]
            yield pairs(frame, edges)
        if rest is not None:
            yield pairs(rest, np.array([0, len(rest)]))

    def pairs(frame: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        node, root, size = (frame[c].to_numpy() for c in ("node", "root", "n_shingles"))
        sketch = frame["bits"].to_numpy()
        out = set()
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if (root[start:end] == root[start]).all():
                continue
            width = min(map(len, sketch[start:end])) // 8
            words = np.stack([fold(np.frombuffer(x, dtype=np.uint64), width) for x in sketch[start:end]])
            ids, tops, sizes = node[start:end], root[start:end], size[start:end]
            for k in range(1, end - start):
                apart = differing_bits(words[k], words[:k])
                near = (tops[:k] != tops[k]) & (apart <= (sizes[:k] + sizes[k]) * (100 - bands.percent) // (100 + bands.percent))
                others = np.flatnonzero(near)
                if closest and len(others):
                    others = others[[np.argmin(apart[others])]]
                out.update((int(ids[j]), int(ids[k])) for j in others)
        return pd.DataFrame(sorted(out), columns=["a", "b"], dtype="int64")

    placed = relabelled(met.select("key", "node", F.col("node").alias("root")), "root", found)
    placed = stored(placed, "placed-pieces")
    mixed = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most"))
    mixed = stored(mixed.where("least <> most").selectExpr("key", f"int(ceil(n / {BLOCK})) AS blocks"), "mixed-pieces")
    own, other = F.expr("pmod(xxhash64(node), blocks)"), F.col("other")
    split = (
        placed.join(mixed, "key")
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("key", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "node", "root")
        .join(bits, "node")
    )
    runs = split.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "node")
    return runs.mapInPandas(compare, "a long, b long").distinct()
