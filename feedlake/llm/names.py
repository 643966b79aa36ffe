"""Names of byte strings by prefix doubling: equal strings get equal 64-bit names.

The name of ``2 * L`` bytes mixes the names of its two halves, so the names of
all strings of 64 bytes take six steps over the text, whatever it holds.
"""

from __future__ import annotations

import numpy as np

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names for pairs of names; the order counts."""
    mixed = left * _A
    mixed ^= mixed >> _HALF
    mixed += right
    mixed *= _B
    mixed ^= mixed >> _HALF
    return mixed


def byte_names(text: np.ndarray, length: int) -> np.ndarray:
    """Names of every string of ``length`` bytes (a power of two) in ``text``, by start."""
    names = (text.astype(np.uint64) + np.uint64(1)) * _B
    step = 1
    while step < length:
        names = pair(names[:-step], names[step:]) if len(names) > step else names[:0]
        step *= 2
    return names


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, by start."""
    if len(values) < width:
        return values[:0]
    least, step = values, 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    rest = width - step
    return np.minimum(least[:-rest], least[rest:]) if rest else least
