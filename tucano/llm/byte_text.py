"""Vectorised hashing of UTF-8 text: words, word runs and byte windows.

A text is hashed once into prefix sums of ``table[byte] * B**position`` modulo
2**64; the hash of any slice is then two lookups and one multiplication, so
every window of a text costs the same whatever its length.  Memory is a small
multiple of the longest single text.
"""

from __future__ import annotations

import numpy as np

#: Bytes that end a word: space and the controls tab to carriage return.
SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SEPARATOR = np.isin(np.arange(256), SEPARATORS)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, size: int) -> np.ndarray:
    """``base**0 .. base**(size-1)`` modulo 2**64, kept and grown by doubling."""
    have = _powers[base]
    while len(have) < size:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
        _powers[base] = have
    return have[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so no value is merged)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def codes(text: str | None, lower: bool = False) -> np.ndarray:
    """The text's UTF-8 bytes, A-Z lower-cased on demand; a missing text has none."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    return _LOWER[raw] if lower else raw


class Slices:
    """Hashes of slices of one sequence of bytes or of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        values = _TABLE[symbols] if symbols.dtype == np.uint8 else symbols
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(_BASE_INVERSE, len(self.sums))[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all slices of ``size`` symbols, by start."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * powers(_BASE_INVERSE, len(self.sums))[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that are no separators."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_IS_SEPARATOR[text]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(text: np.ndarray) -> np.ndarray:
    """One hash per word, in text order."""
    return Slices(text)(*word_bounds(text))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, in two passes over blocks."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])
