"""Vectorised 64-bit hashes of the words and word shingles of Arrow text batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; the letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
BATCH_BYTES = 1 << 22

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = int(_rng.integers(2**62, 2**63, dtype=np.uint64)) | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_FACTORS = _rng.integers(2**62, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, at least ``length`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of few megabytes of text, or one row, to bound memory."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            reach = (sizes[start - 1] if start else 0) + BATCH_BYTES
            end = max(start + 1, int(np.searchsorted(sizes, reach, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the offsets between them."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and the word offsets between texts."""
    hashes, offsets, _ = prefix_hashes(texts, _IS_SPACE, (None,))
    return hashes[0], offsets


def prefix_hashes(
    texts: pa.Array, separators: np.ndarray, lengths: tuple[int | None, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word's first bytes, one row for each of ``lengths`` (None: the whole word).

    ``separators`` marks the byte values between words. Also returns the word
    offsets between texts and the byte position at which each word starts.
    Texts are worked through in blocks, so memory follows the number of words.
    """
    raw, offsets = text_bytes(texts)
    hashes, starts_at = [np.zeros((len(lengths), 0), dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    at = 0
    while at < len(raw):
        end = min(at + BLOCK_BYTES, len(raw))
        while end < len(raw) and not separators[raw[end]]:
            ahead = np.flatnonzero(separators[raw[end : end + 4096]])
            end = end + int(ahead[0]) if len(ahead) else min(end + 4096, len(raw))
        block = raw[at:end]
        inner = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "left")] - at
        word = np.concatenate(([False], ~separators[block], [False]))
        begins, ends = word[1:] & ~word[:-1], word[:-1] & ~word[1:]
        inside = inner[word[inner] & word[inner + 1]]
        begins[inside] = True
        ends[inside] = True
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        values = _BYTE_VALUES[block] * _power_table(_BASE, len(block))[: len(block)]
        sums = np.concatenate(([np.uint64(0)], np.cumsum(values)))
        unshift = _power_table(_BASE_INVERSE, len(block) + 1)[first]
        stops = [last if n is None else np.minimum(last, first + n) for n in lengths]
        hashes.append(np.stack([mix((sums[stop] - sums[first]) * unshift) for stop in stops]))
        starts_at.append(first + at)
        at = end
    starts = np.concatenate(starts_at)
    return np.concatenate(hashes, axis=1), np.searchsorted(starts, offsets), starts


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, offsets = word_hashes(texts)
    runs = max(0, len(words) - size + 1)
    shingles = np.zeros(runs, dtype=np.uint64)
    for k in range(size):
        shingles += words[k : k + runs] * _WORD_FACTORS[k]
    shingles = mix(shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        n = end - start
        if n >= size:
            found = np.sort(shingles[start : end - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif n:
            whole = np.add.reduce(words[start:end] * _WORD_FACTORS[:n], keepdims=True)
            yield mix(whole + _WORD_FACTORS[-n])
        else:
            yield np.zeros(0, dtype=np.uint64)
