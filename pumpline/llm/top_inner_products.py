"""Exact search for the vectors with the highest inner products.

Vectors are stored in blocks by descending length. All queries search the block of
the longest vectors first; the scores that they find there tell how long a vector
must be to matter (Cauchy-Schwarz). Queries are then put in blocks by that length,
and meet only the vector blocks that reach it. Within a block, a query skips the
vectors that are too short for its tenth best score so far, then those whose leading
components in an SVD-rotated basis, plus a bound on the rest, fall short. Only the
others get their exact integer score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpline.session import stored

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
CHUNK = 1024
#: Products of lengths below this keep scores exact in 64 bits; others are worked out in integers of any size.
SAFE = 2.0**62
#: Above any score of finite vectors.
BEYOND = 10**700


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers, padded with zeros to ``width``."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _scores(data: np.ndarray, whole: np.ndarray, asked: np.ndarray, near: np.ndarray, safe: bool) -> np.ndarray:
    """Exact inner products of the ``near`` rows with a query; ``whole`` holds ``data`` in 64 bits."""
    if safe:
        return whole[near] @ asked.astype(np.int64)
    exact = np.frompyfunc(int, 1, 1)
    return (exact(data[near]) * exact(asked)).sum(axis=1)


def _first(scores: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; ties go to the smaller name."""
    if scores.dtype == object:
        return np.array(sorted(range(len(scores)), key=lambda n: (-scores[n], names[n]))[:k], dtype=np.int64)
    return np.lexsort((names, -scores))[:k]


def _packed(table: DataFrame, rows: int, width: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors in the order of ``table``: ``ids``, ``data`` and ``edges`` as bytes, and the first ``edge``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                ids, edges = part.column("vec_id").to_numpy().astype(np.int64), part.column("edge").to_numpy()
                data = _matrix(pa.concat_arrays([part.column("whole")]), width)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "data": [data.tobytes()], "edges": [edges.tobytes()], "edge": edges[:1]})

    return table.select("vec_id", "whole", "edge").mapInArrow(pack, "ids binary, data binary, edges binary, edge double")


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, from their summed outer products."""

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": np.arange(width * width), "total": total.ravel()})

    cells = vectors.select("whole").mapInArrow(outer, "cell long, total double").groupBy("cell").agg(F.sum("total")).toArrow()
    square = np.zeros(width * width)
    square[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
    return np.linalg.eigh(square.reshape(width, width))[1][:, ::-1]


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Components count as ``floor(scale * x)``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; a query is no candidate for itself, and
    ties go to the smaller ``vec_id``. A score outside 64 bits is null, but ranks by
    its true value. A vector that is null or holds a null or
    non-finite component takes no part; missing trailing components count as 0.
    Rows that repeat a ``vec_id`` count once, with their largest vector. Other
    columns are ignored. Vectors are searched ``block_rows`` at a time.
    """
    # From 2**53 on every double is whole, and floor() would leave 64 bits.
    number = lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)
    whole = F.transform("embedding", lambda x: number(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    usable = usable.select("vec_id", whole.alias("whole")).groupBy("vec_id").agg(F.max("whole").alias("whole"))
    length = F.aggregate("whole", F.lit(0.0), lambda total, x: total + x * x)
    usable = stored(usable.withColumn("length", F.sqrt(length)), "vectors")
    width = max(1, usable.agg(F.max(F.size("whole"))).first()[0] or 1)
    turn = _rotation(usable.where(F.col("length") < 1e100), width)
    lead = max(1, width // 4)

    by_length = usable.withColumn("edge", F.col("length")).repartitionByRange(F.col("edge").desc()).sortWithinPartitions(F.col("edge").desc())
    blocks = stored(_packed(by_length, block_rows, width).withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    longest = F.col("block") == F.lit(blocks.agg(F.min("block")).first()[0])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                query_ids, ids = (np.frombuffer(x, dtype=np.int64) for x in (row.query_ids, row.ids))
                reach = np.frombuffer(row.query_edges)
                asked, data = (np.frombuffer(x).reshape(-1, width) for x in (row.query_data, row.data))
                with np.errstate(over="ignore", invalid="ignore"):
                    yield best_in_block(query_ids, asked, reach, ids, data)

    def best_in_block(query_ids: np.ndarray, asked: np.ndarray, reach: np.ndarray, ids: np.ndarray, data: np.ndarray) -> pd.DataFrame:
        whole = data.astype(np.int64)
        turned_q, turned = asked @ turn, data @ turn
        rest_q, rest = (np.linalg.norm(x[:, lead:], axis=1) for x in (turned_q, turned))
        size_q, size = (np.linalg.norm(x, axis=1) for x in (turned_q, turned))
        slack = 1e-9 * size_q * size.max() + 1e-3
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        least = np.where(np.isfinite(reach), reach * size_q - slack, -np.inf)
        floor = least.copy()
        for start in range(0, len(ids), CHUNK):
            part = slice(start, start + CHUNK)
            open_queries = np.flatnonzero(~(size_q * size[part].max() + slack < floor))
            if not len(open_queries):
                break
            most = turned_q[open_queries, :lead] @ turned[part, :lead].T + rest_q[open_queries, None] * rest[part]
            hopeful = ~(most + slack[open_queries, None] < floor[open_queries, None])
            for q, row in zip(open_queries.tolist(), hopeful, strict=True):
                near = np.flatnonzero(row) + start
                near = near[ids[near] != query_ids[q]]
                safe = size_q[q] * size[part].max() < SAFE
                scores = _scores(data, whole, asked[q], near, safe)
                enough = (scores >= least[q]).astype(bool)
                scores = np.concatenate((found[q][0], scores[enough]))
                names = np.concatenate((found[q][1], ids[near[enough]]))
                keep = _first(scores, names, k)
                found[q] = scores[keep], names[keep]
                if len(keep) == k and abs(scores[keep[-1]]) < 10**300:
                    floor[q] = max(least[q], scores[keep[-1]])
        counts = [len(scores) for scores, _ in found]
        scores = np.concatenate([x[0] for x in found])
        tier, beyond = np.zeros(len(scores), dtype=np.int64), np.full(len(scores), "", dtype=object)
        if scores.dtype == object:
            for n, score in enumerate(scores):
                if abs(score) >= 1 << 63:
                    tier[n], beyond[n], scores[n] = -1 if score > 0 else 1, f"{BEYOND - score:0701d}", 0
        return pd.DataFrame(
            {
                "query_id": np.repeat(query_ids, counts),
                "vec_id": np.concatenate([x[1] for x in found]),
                "score": scores.astype(np.int64),
                "tier": tier,
                "beyond": beyond,
            }
        )

    def met(queries: DataFrame, blocks: DataFrame) -> DataFrame:
        """The best of each block for each query: all ``blocks`` that hold vectors as long as the queries need."""
        asked = stored(_packed(queries, QUERY_ROWS, width), "query-blocks").select(*(F.col(c).alias(f"query_{c}") for c in ("ids", "data", "edges", "edge")))
        pairs = asked.join(blocks, F.col("edge") * (1 + 1e-9) >= F.col("query_edge"))
        return pairs.select("query_ids", "query_data", "query_edges", "ids", "data").mapInPandas(search, "query_id long, vec_id long, score long, tier long, beyond string")

    queries, anything = usable.where(is_query), F.lit(float("-inf"))
    first = stored(met(queries.withColumn("edge", anything), blocks.where(longest)), "first-scores")
    full = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"), F.max(F.abs("tier")).alias("outside"))
    full = full.where((F.col("n") == k) & (F.col("outside") == 0)).select(F.col("query_id").alias("vec_id"), "least")
    needed = F.when(F.col("length") > 0, F.col("least") / F.col("length"))
    queries = queries.join(full, "vec_id", "left").withColumn("edge", F.coalesce(needed, anything))
    near = first.unionByName(met(queries.repartitionByRange("edge").sortWithinPartitions("edge"), blocks.where(~longest)))

    # Scores above 64 bits come first and those below last, each by the text of their distance from BEYOND.
    order = Window.partitionBy("query_id").orderBy("tier", "beyond", F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", F.when(F.col("tier") == 0, F.col("score")).alias("score"))
