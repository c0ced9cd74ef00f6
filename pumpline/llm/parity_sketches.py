"""Parity sketches of shingle sets, and the pieces by which similar sets meet.

Every shingle of a set flips one bit of a wide sketch, so two sketches differ in
at most as many bits as the sets have elements outside their intersection. Sets
with a Jaccard similarity of at least ``t`` and ``a`` and ``b`` elements differ in
at most ``(a + b) * (1 - t) / (1 + t)`` elements. Cut into more pieces than that
bound, their sketches agree in at least one whole piece (pigeonhole principle).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np

from pumpline.llm.word_hashing import mix


#: Most times that a sketch is cut.
CUTS = 8


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high`` elements, and how their sketches are cut."""

    number: int
    low: int
    high: int
    allowed: int
    pieces: int


@dataclass(frozen=True)
class Bands:
    """Size bands for one similarity threshold, ``percent`` in hundredths."""

    percent: int

    def difference(self, total: int) -> int:
        """Most elements that two linked sets of ``total`` elements together can differ in."""
        return total * (100 - self.percent) // (100 + self.percent)

    @lru_cache(maxsize=4096)
    def band(self, number: int) -> Band:
        """Bands grow by half, or by ``1 / t`` if that is more, so partners are at most one band apart."""
        growth = max(Fraction(3, 2), Fraction(100, self.percent))
        low = high = 1
        for _ in range(number):
            low, high = high + 1, max(high + 1, math.floor(high * growth))
        allowed = self.difference(2 * high)
        smallest = max(1, low * self.percent // 100)
        pieces = allowed + 1
        for _ in range(6):
            pieces = allowed + 1 + math.ceil(1.3 * pieces * math.exp(-smallest / pieces)) * (allowed > 0)
        return Band(number, low, high, allowed, pieces)

    def of_size(self, size: int) -> list[Band]:
        """The band of a set, and the next one if a larger partner may lie there."""
        number = _band_number(self, size)
        own = self.band(number)
        return [own, self.band(number + 1)] if 100 * size >= self.percent * (own.high + 1) else [own]


@lru_cache(maxsize=1 << 16)
def _band_number(bands: Bands, size: int) -> int:
    number = 0
    while bands.band(number).high < size:
        number += 1
    return number


def piece_keys(shingles: np.ndarray, band: Band) -> np.ndarray:
    """One key per piece of the sketch that has a flipped bit.

    A piece is far wider than a memory word; its key is the XOR of random words,
    one for each flipped bit. Linked sets agree in at least ``pieces - allowed``
    pieces, so they share a filled piece if either has more than ``allowed`` filled
    ones. A set with fewer is cut again, by other hashes, until it has more: of two
    linked sets, the one that needs fewer cuts has enough in its last one, which the
    other has too. Only a set that no cut fills also gives keys for its empty pieces,
    which it shares with all others like it; at a similarity of 0.8 there are none.
    """
    keys = []
    for cut in range(CUTS):
        piece = ((shingles >> np.uint64(32)) * np.uint64(band.pieces)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
        words, places = np.bitwise_xor.reduceat(mix(shingles + np.uint64(1)), first), piece[first]
        filled = len(first) > band.allowed
        if not filled and cut == CUTS - 1:
            empty = np.setdiff1d(np.arange(band.pieces, dtype=np.uint64), places)
            places = np.concatenate((places, empty))
            words = np.concatenate((words, np.zeros(len(empty), dtype=np.uint64)))
        keys.append(mix(words ^ mix(places + np.uint64((cut << 56) + (band.number << 40)))))
        if filled:
            break
        shingles = np.sort(mix(shingles ^ np.uint64(band.number + 1)))
    return np.concatenate(keys)


def folded_bits(shingles: np.ndarray, band: Band) -> np.ndarray:
    """The sketch folded to 1024 bits, or a few per allowed difference if that is more, as 64-bit words."""
    width = 1 << max(10, (4 * band.allowed).bit_length())
    flips = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def differing_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hamming distance of each row of ``right`` from ``left``, all of one width."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def fold(words: np.ndarray, length: int) -> np.ndarray:
    """Fold a sketch to ``length`` words; its distances still bound the difference."""
    return np.bitwise_xor.reduce(words.reshape(-1, length), axis=0)
