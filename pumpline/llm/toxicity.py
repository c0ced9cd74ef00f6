"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's features are its words and their beginnings. Each sentence gets a
probability from a linear model, and a document is toxic unless all its sentences
are clean (noisy-or). The model is fitted through that formula to document labels
alone, and so learns which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.llm.training_sample import held_out, sample_texts
from pumpline.llm.word_hashing import prefix_hashes, small_batches, text_bytes

#: Hashed features; the model's size whatever the input.
FEATURES = 1 << 20
#: Word beginnings that count as features, in bytes, beside the whole word.
BEGINNINGS = (None, 4, 5, 6)

_BYTES = np.arange(256)
_BETWEEN_WORDS = ~((_BYTES >= 128) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122))
_SENTENCE_END = np.isin(_BYTES, [ord(c) for c in ".!?\n"])


@dataclass(frozen=True)
class SentenceModel:
    weights: np.ndarray
    bias: float

    def probabilities(self, features: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        """Probability of each of ``count`` sentences from the features and sentences of all words."""
        logits = np.bincount(sentence, self.weights[features].sum(axis=0), count) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def sentence_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's features and its sentence among all that have words; each such sentence's text and first byte."""
    hashes, offsets, starts = prefix_hashes(texts, _BETWEEN_WORDS, BEGINNINGS)
    salt = np.arange(len(BEGINNINGS), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    features = ((hashes + salt) >> np.uint64(44)).astype(np.int32)
    marks = np.flatnonzero(_SENTENCE_END[text_bytes(texts)[0]])
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    place = np.searchsorted(marks, starts) + text
    new = np.concatenate(([True], place[1:] != place[:-1]))[: len(place)]
    return features, np.cumsum(new) - 1, text[new], starts[new]


def sample_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``sentence_words`` of all texts but the first bytes, worked out in small batches to bound memory."""
    parts, sentences, done = [], 0, 0
    for batch in small_batches([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
        features, sentence, document, _ = sentence_words(batch.column(0))
        parts.append((features, (sentence + sentences).astype(np.int32), document + done))
        sentences, done = sentences + len(document), done + len(batch)
    return tuple(np.concatenate(part, axis=-1) for part in zip(*parts, strict=True))


def telling_features(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which features are commoner in toxic documents than chance explains, by a likelihood ratio test.

    The bar rises with the number of features tested, so rare words that happen
    to occur in toxic documents stay out.
    """
    chosen = np.zeros(FEATURES, dtype=bool)
    share = toxic.mean()
    for row in features:
        pairs = np.unique(text.astype(np.int64) * FEATURES + row)
        guilty = toxic[pairs // FEATURES] > 0
        with_it = np.bincount(pairs % FEATURES, minlength=FEATURES)
        toxic_with_it = np.bincount(pairs[guilty] % FEATURES, minlength=FEATURES)
        found = np.flatnonzero(toxic_with_it > share * with_it)
        n, k = with_it[found].astype(float), toxic_with_it[found].astype(float)
        ratio = 2 * (k * np.log(k / n / share) + (n - k) * np.log(np.maximum(1 - k / n, 1e-300) / (1 - share)))
        chosen[found[ratio > 2 * np.log(max(2, (with_it > 1).sum()))]] = True
    return chosen


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> SentenceModel:
    """Fit the sentence model to document labels by Adam on the noisy-or likelihood."""
    if not len(toxic) or toxic.min() == toxic.max():
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return SentenceModel(np.zeros(FEATURES), float(np.log(share / (1 - share))))
    toxic = toxic.astype(float)
    features, sentence, document = sample_words(texts)
    chosen = telling_features(features, document[sentence], toxic)
    used = np.flatnonzero(chosen)
    held = chosen[features]
    places = np.searchsorted(used, features[held])
    owners = np.broadcast_to(sentence, features.shape)[held]
    weights = np.append(np.ones(len(used)), -7.0)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = np.bincount(owners, weights[places], len(document)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
        clean = np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(toxic))
        pull = (1 - toxic) - toxic * np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9)
        slope = p * pull[document] / len(toxic)
        gradient = np.append(np.bincount(places, slope[owners], len(used)), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    full = np.zeros(FEATURES)
    full[used] = weights[:-1]
    return SentenceModel(full, float(weights[-1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> DataFrame:
    """Score every document and name its toxic sentences.

    The model learns from at most ``sample`` labelled documents outside the
    held-out fifth. Returns one row per input row: ``doc_id``, ``held_out``,
    ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``sentences``, the
    offending sentences' texts. A null or empty text, or one without words, has
    no sentences and scores 0. Without labels of both kinds, every sentence gets
    the same score. Other columns are ignored.
    """
    rows = sample_texts(docs, labels, "toxic", sample)
    model = fit(rows.column("text").combine_chunks(), rows.column("label").to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text")
            features, sentence, document, starts = sentence_words(texts)
            p = shared.value.probabilities(features, sentence, len(document))
            clean = np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts))
            guilty = [[] for _ in range(len(texts))]
            bad = np.flatnonzero(p >= 0.5)
            if len(bad):
                raw, offsets = text_bytes(texts)
                for k in bad.tolist():
                    rest = raw[starts[k] : offsets[document[k] + 1]]
                    marks = np.flatnonzero(_SENTENCE_END[rest])
                    sentence_bytes = rest[: marks[0] + 1] if len(marks) else rest
                    guilty[document[k]].append(sentence_bytes.tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(-np.expm1(clean)), pa.array(guilty, pa.list_(pa.string()))],
                names=["doc_id", "score", "sentences"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, sentences array<string>")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )
