"""Names of strings by prefix doubling: 64-bit values that are equal where the strings are."""

from __future__ import annotations

import numpy as np

from pumpline.llm.word_hashing import mix

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of strings from those of their first and last parts; the parts may overlap."""
    return (left ^ (left >> _SHIFT)) * _FACTOR + right


def doubled(names: np.ndarray, length: int) -> np.ndarray:
    """Names of the strings of ``2 * length`` from those of ``length``, for each start that leaves room."""
    return joined(names[:-length], names[length:])


def scattered(names: np.ndarray) -> np.ndarray:
    """The same names with all their bits usable for sorting and dealing out."""
    return mix(names)
