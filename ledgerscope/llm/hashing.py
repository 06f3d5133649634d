"""Vectorised 64-bit hashes of the words and word windows of one text.

A word's hash is a difference of polynomial prefix sums over the text's bytes,
so a whole text takes a few array passes and no loop over its words.
"""

from __future__ import annotations

import numpy as np

# Tab, line feed, vertical tab, form feed, carriage return and space part words.
WHITE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
# A-Z to a-z, everything else as it is.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_rng = np.random.default_rng(20260109)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2^64."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(raw: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums of the bytes; one entry more than there are bytes."""
    up, _ = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * up[:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end): equal spans are equal wherever they stand."""
    _, down = powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_bounds(raw: np.ndarray, gap: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and the byte after it; ``gap`` tells which byte values part words."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~gap[raw]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(raw: np.ndarray, gap: np.ndarray = WHITE) -> np.ndarray:
    starts, ends = word_bounds(raw, gap)
    return span_hashes(prefix_sums(raw), starts, ends)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words; none if there are fewer words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:count] * _PLACES[0]
    for k in range(1, width):
        total += words[k : k + count] * _PLACES[k]
    return mix(total + np.uint64(width))


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)
