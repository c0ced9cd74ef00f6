"""Text quality by a support vector machine on naive Bayes features.

A document's features are the byte trigrams it holds. Each is scaled by the log
ratio of its frequencies in good and bad documents, counted over all labelled
rows; a linear hinge-loss model is then fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.llm.storage import probably_in
from pumpline.llm.training_sample import held_out, sample_texts, training_labels
from pumpline.llm.word_hashing import small_batches, text_bytes

#: Hashed trigrams; the model's size whatever the input.
FEATURES = 1 << 18
_BLOCK = 1 << 20


def trigram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed byte trigrams of each text, ascending."""
    raw, offsets = text_bytes(texts)
    seen = np.zeros(FEATURES, dtype=bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        for at in range(start, end - 2, _BLOCK):
            part = raw[at : min(at + _BLOCK + 2, end)].astype(np.uint32)
            code = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
            seen[code >> 14] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found


def feature_counts(docs: DataFrame, labels: DataFrame, label: str) -> tuple[np.ndarray, np.ndarray]:
    """How many labelled documents of either class hold each feature, over all of them.

    Each task adds up its own documents, so at most one row per task and feature
    is shuffled, and one row per feature reaches the driver. The last entry of
    each array counts the documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, FEATURES + 1), dtype=np.int64)
        for batch in small_batches(batches, "text"):
            for found, kind in zip(trigram_sets(batch.column("text")), batch.column("label").to_pylist(), strict=True):
                totals[kind, found] += 1
                totals[kind, -1] += 1
        held = np.flatnonzero(totals.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, totals[:, held])], names=["feature", "bad", "good"])

    known = training_labels(labels, label)
    texts = probably_in(docs.select("doc_id", "text"), "doc_id", known).join(known, "doc_id").select("text", "label")
    sums = texts.mapInArrow(count, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad"), F.sum("good"))
    rows = sums.toArrow()
    totals = np.zeros((2, FEATURES + 1))
    totals[:, rows.column(0).to_numpy()] = rows.column(1).to_numpy(), rows.column(2).to_numpy()
    return totals[0], totals[1]


def log_ratios(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of each feature's share among good and among bad documents."""
    return np.log((good[:-1] + 1) / (good[-1] + 2)) - np.log((bad[:-1] + 1) / (bad[-1] + 2))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a linear hinge-loss model over unit-length scaled rows, by dual coordinate descent.

    The last weight is that of a constant feature.
    """
    weights = np.zeros(len(scale) + 1)
    values = [np.append(scale[row] / max(1e-12, np.linalg.norm(scale[row])), 1.0) for row in rows]
    places = [np.append(row, len(scale)) for row in rows]
    share = max(1, (signs > 0).sum()) / max(1, (signs < 0).sum())
    bounds = np.where(signs > 0, cost, cost * max(1.0, share))
    alpha, order = np.zeros(len(rows)), np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(rows)).tolist():
            slope = signs[i] * (weights[places[i]] @ values[i]) - 1
            moved = min(max(alpha[i] - slope / (values[i] @ values[i]), 0.0), bounds[i])
            if moved != alpha[i]:
                weights[places[i]] += (moved - alpha[i]) * signs[i] * values[i]
                alpha[i] = moved
    return weights


def margins(rows: Iterator[np.ndarray], scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    product, squares = scale * weights[:-1], scale**2
    return np.array([product[row].sum() / max(1e-12, squares[row].sum() ** 0.5) + weights[-1] for row in rows])


def fit_sigmoid(margin: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method with smoothed labels."""
    target = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    a, b = 1.0, 0.0
    inputs = np.stack([margin, np.ones(len(margin))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        slope = inputs @ (p - target) + [1e-3 * a, 0]
        bend = (inputs * (p * (1 - p) + 1e-6)) @ inputs.T + np.diag([1e-3, 1e-9])
        step = np.linalg.solve(bend, slope)
        a, b = a - np.clip(step[0], -2, 2), b - np.clip(step[1], -2, 2)
    return float(a), float(b)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 5000, threshold: float = 0.3) -> DataFrame:
    """Score every document's quality.

    Feature statistics come from all labelled documents outside the held-out
    fifth, the linear model from at most ``sample`` of them; a quarter of these
    only calibrates the scores. Returns one row per input row: ``doc_id``,
    ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from
    ``threshold`` on). A null, empty or very short text has no features and gets
    the model's constant score. Without labels of both kinds, all documents get
    the share of good ones. Other columns are ignored.
    """
    rows = sample_texts(docs, labels, "quality", sample)
    good = rows.column("label").to_numpy().astype(float)
    scale, weights, slope, offset = np.zeros(FEATURES), np.zeros(FEATURES + 1), 0.0, float(np.log((good.sum() + 1) / ((1 - good).sum() + 1)))
    if 0 < good.sum() < len(good):
        scale = log_ratios(*feature_counts(docs, labels, "quality"))
        sets = list(trigram_sets(rows.column("text").combine_chunks()))
        check = np.arange(len(sets)) % 4 == 3
        weights = fit_hinge([s for s, c in zip(sets, check, strict=True) if not c], 2 * good[~check] - 1, scale)
        slope, offset = fit_sigmoid(margins((s for s, c in zip(sets, check, strict=True) if c), scale, weights), good[check])
    model = docs.sparkSession.sparkContext.broadcast((scale, weights, slope, offset))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale, weights, slope, offset = model.value
        for batch in small_batches(batches, "text"):
            logits = slope * margins(trigram_sets(batch.column("text")), scale, weights) + offset
            scores = 1 / (1 + np.exp(-np.clip(logits, -40, 40)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
