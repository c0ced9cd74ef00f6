"""Licences of files: notices matched to templates, then inherited along directories.

Every line of a file, the file as a whole, and every run of lines about as long as
a notice are compared with licence notices by the cosine of their TF-IDF vectors,
with term weights from all files. A match must also hold the phrases that tell the
licence from its near relatives. A file without a notice of its own takes the
licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.llm.licence_templates import NOTICES, Notice
from pumpline.llm.word_hashing import prefix_hashes, small_batches, text_bytes
from pumpline.session import stored

_BYTES = np.arange(256)
_BETWEEN_WORDS = ~((_BYTES >= 128) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) | (_BYTES >= 48) & (_BYTES <= 57))
#: Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.\-_].*)?$"

_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.\-]*[A-Za-z0-9])?\+?\)*"
#: An SPDX expression after its tag, such as ``(MIT OR Apache-2.0) AND BSD-3-Clause``.
EXPRESSION = re.compile(rf"(?i:SPDX-License-Identifier):[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)")


def names_apart(texts: pa.Array) -> pa.Array:
    """The texts, with a line for each name in an SPDX expression, so that each is compared on its own."""
    tagged = pc.fill_null(pc.match_substring(texts, "SPDX-License-Identifier:", ignore_case=True), False)
    lines = lambda match: "".join(f"SPDX-License-Identifier: {name}\n" for name in re.split(r"[\s()]+(?:(?:AND|OR|WITH)[\s()]+)?", match[1]) if name)
    apart = [EXPRESSION.sub(lines, text) for text in texts.filter(tagged).to_pylist()]
    return pc.replace_with_mask(texts, tagged, pa.array(apart, texts.type))


def whole_expression(text: str, licence: str) -> str:
    """The first SPDX expression in ``text`` that names ``licence`` or a variant of it, such as ``-only``; else ``licence``."""
    for match in EXPRESSION.finditer(text):
        names = re.split(r"[\s()+]+", match[1].lower())
        if any(f"{name}-".startswith(f"{licence.lower()}-") for name in names):
            return " ".join(match[1].split())
    return licence


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, line (counted over all texts) and text of every word."""
    hashes, offsets, starts = prefix_hashes(texts, _BETWEEN_WORDS, (None,))
    breaks = np.flatnonzero(text_bytes(texts)[0] == 10)
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return hashes[0], np.searchsorted(breaks, starts) + text, text


def _phrase_starts(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Positions at which the words of ``phrase`` follow one another."""
    starts = np.flatnonzero(words[: max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        starts = starts[words[starts + k] == word]
    return starts


def _distinct_sums(at: np.ndarray, before: np.ndarray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each span of words, the sum of the values in it, with repeated words counted once.

    ``before`` is the last position of the same word before each of ``at``. Starts
    and ends of the spans never fall, so each word counts for one run of spans.
    """
    first = np.maximum(np.searchsorted(starts, before, "right"), np.searchsorted(ends, at, "right"))
    last = np.maximum(first, np.searchsorted(starts, at, "right"))
    size = len(starts) + 1
    return np.cumsum(np.bincount(first, values, size) - np.bincount(last, values, size))[:-1]


class Templates:
    """Notices over a sorted vocabulary of word hashes."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.licences = [notice.licence for notice in notices]
        words, _, owner = _words(pa.array([notice.text for notice in notices], pa.string()))
        self.vocabulary, term = np.unique(words, return_inverse=True)
        self.holds = np.zeros((len(notices), len(self.vocabulary)), dtype=bool)
        self.holds[owner, term] = True
        self.lengths = np.bincount(owner, minlength=len(notices))
        self.needs, self.bars = (
            [[_words(pa.array([phrase], pa.string()))[0] for phrase in phrases] for phrases in column]
            for column in ([notice.needs for notice in notices], [notice.bars for notice in notices])
        )

    def weigh(self, frequency: np.ndarray, files: int) -> None:
        """Set squared term weights from the number of files that hold each term; the last is that of unknown terms."""
        self.squares = (np.log((files + 1) / (np.append(frequency, 0) + 1)) + 1) ** 2
        self.weights = (self.holds * self.squares[:-1]).T.astype(np.float32)
        self.norms = self.holds @ self.squares[:-1]

    def terms(self, words: np.ndarray) -> np.ndarray:
        """Vocabulary index of each word, -1 for others."""
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == words, place, -1)

    def candidates(self, term: np.ndarray, bounds: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
        """Files and the notices that some part of them may match.

        A part has a cosine of at most the root of the share of the notice's
        squared weight that it holds, and no part holds more than its file.
        """
        for start in range(0, len(bounds) - 1, 256):
            held = np.zeros((min(256, len(bounds) - 1 - start), len(self.vocabulary) + 1), dtype=np.float32)
            ends = bounds[start : start + len(held) + 1]
            held[np.repeat(np.arange(len(held)), np.diff(ends)), term[ends[0] : ends[-1]]] = 1
            possible = held[:, :-1] @ self.weights >= (threshold**2 - 1e-4) * self.norms
            for file in np.flatnonzero(possible.any(axis=1)).tolist():
                yield start + file, np.flatnonzero(possible[file])

    def best(self, words: np.ndarray, term: np.ndarray, line: np.ndarray, notices: np.ndarray, threshold: float) -> tuple[str, float] | None:
        """The licence of the match that shares most weight with its notice, and its cosine."""
        order = np.argsort(words, kind="stable")
        again = words[order[1:]] == words[order[:-1]]
        before = np.full(len(words), -1)
        before[order[1:][again]] = order[:-1][again]
        squares = self.squares[term]
        bounds = np.append(np.flatnonzero(np.diff(line, prepend=-1)), len(words))
        found = (0.0, 0.0, "")
        for k in notices.tolist():
            needed = [_phrase_starts(words, phrase) for phrase in self.needs[k]]
            if not all(map(len, needed)):
                continue
            barred = [_phrase_starts(words, phrase) for phrase in self.bars[k]]
            for starts, ends in self.spans(bounds, self.lengths[k]):
                right = np.ones(len(starts), dtype=bool)
                for places, wanted in [(places, True) for places in needed] + [(places, False) for places in barred]:
                    right &= (np.searchsorted(places, ends) > np.searchsorted(places, starts)) == wanted
                starts, ends = starts[right], ends[right]
                if not len(starts):
                    continue
                at = np.arange(starts[0], ends[-1])
                total = _distinct_sums(at, before[at], squares[at], starts, ends)
                at = at[(term[at] >= 0) & self.holds[k, term[at]]]
                common = _distinct_sums(at, before[at], squares[at], starts, ends)
                cosine = np.minimum(common / np.sqrt(total * self.norms[k]), 1)
                common = np.where(cosine >= threshold, common, 0).round(6)
                if common.any():
                    top = np.lexsort((cosine, common))[-1]
                    found = max(found, (float(common[top]), float(cosine[top]), self.licences[k]))
        return (found[2], found[1]) if found[2] else None

    @staticmethod
    def spans(bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts and ends of the parts to compare: lines, the whole file, and runs of lines just over and just under ``length`` words."""
        starts, lines = bounds[:-1], np.arange(1, len(bounds))
        yield starts, bounds[1:]
        yield bounds[:1], bounds[-1:]
        yield starts, bounds[np.minimum(np.searchsorted(bounds, starts + length), len(starts))]
        yield starts, bounds[np.maximum(np.searchsorted(bounds, starts + length, "right") - 1, lines)]


def scan_licences(files: DataFrame, notices: tuple[Notice, ...] = NOTICES, threshold: float = 0.75) -> DataFrame:
    """The licence of every file: ``path``, ``licence``, ``score`` and ``stated_in``.

    ``files`` has ``path`` (parts separated by ``/``) and ``text``. ``stated_in``
    is the file's own path if a notice in it reaches ``threshold`` (of several, the
    one that shares most weight with the file counts), or the directory whose licence file it inherits from; all three are null if neither
    exists. Of several licence files in a directory, the best match counts, then
    the first by licence name. Where a file names the licence in an SPDX expression,
    ``licence`` is the whole expression. A null text is empty; a row without ``path`` can
    state a licence but not inherit one. Repeated rows give repeated results.
    Other columns are ignored.
    """
    templates = Templates(notices)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, files = np.zeros(len(templates.vocabulary), dtype=np.int64), 0
        for batch in small_batches(batches, "text"):
            words, _, text = _words(batch.column(0))
            term = templates.terms(words)
            pairs = np.unique(text[term >= 0] * len(held) + term[term >= 0])
            held += np.bincount(pairs % len(held), minlength=len(held))
            files += len(batch)
        yield pa.RecordBatch.from_pydict({"term": np.arange(-1, len(held)), "files": np.concatenate(([files], held))})

    totals = files.select("text").mapInArrow(count, "term long, files long").groupBy("term").agg(F.sum("files").alias("files"))
    frequency = dict(map(tuple, totals.collect()))
    templates.weigh(np.array([frequency.get(k, 0) for k in range(len(templates.vocabulary))], dtype=float), frequency.get(-1, 0))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, line, text = _words(names_apart(batch.column("text")))
            term, bounds = templates.terms(words), np.searchsorted(text, np.arange(len(batch) + 1))
            found = [None] * len(batch)
            for file, possible in templates.candidates(term, bounds, threshold):
                part = slice(bounds[file], bounds[file + 1])
                if match := templates.best(words[part], term[part], line[part], possible, threshold):
                    found[file] = whole_expression(batch.column("text")[file].as_py(), match[0]), match[1]
            names, scores = ([one and one[k] for one in found] for k in (0, 1))
            scores = pa.array(scores, pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(names, pa.string()), scores], names=["path", "licence", "score"])

    own = files.select("path", "text").mapInArrow(match, "path string, licence string, score double")
    own = own.withColumn("directory", F.regexp_replace("path", "/?[^/]*$", "")).withColumn("name", F.substring_index("path", "/", -1))
    own = stored(own, "licences")

    stated = own.where(F.col("licence").isNotNull() & F.col("name").rlike(LICENCE_FILE)).groupBy(F.col("directory").alias("above"))
    stated = stated.agg(F.min(F.struct((-F.col("score")).alias("minus"), "licence")).alias("stated"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    seeking = own.where("licence IS NULL AND path IS NOT NULL").select("directory").distinct()
    nearest = seeking.select("directory", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), above))).alias("above"))
    nearest = nearest.join(stated, "above").groupBy("directory").agg(F.max_by(F.struct("above", "stated"), F.length("above")).alias("from"))
    nearest = stored(nearest, "directory-licences")
    return own.join(nearest, "directory", "left").select(
        "path",
        F.coalesce("licence", "from.stated.licence").alias("licence"),
        F.coalesce("score", -F.col("from.stated.minus")).alias("score"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("stated_in"),
    )
