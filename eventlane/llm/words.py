"""Vectorised hashing of the words of a text, for shingles and fingerprints."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20)
# One random 64-bit value per byte; A-Z share those of a-z.
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_STEP = np.uint64(0xD1342543DE82EF95)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a finaliser without collisions)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 14)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def word_hashes(text: bytes, longest: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, in order.

    Words are runs without ASCII white space; A-Z count as a-z. With ``longest``, longer
    words are cut every so many bytes, so that text without spaces still has parts.
    """
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text, np.uint8)
    edge = np.ones(len(data) + 2, bool)
    edge[1:-1] = _SPACE[data]
    edges = np.flatnonzero(edge[1:] != edge[:-1])
    starts, ends = edges[::2], edges[1::2]
    if longest and len(starts) and (ends - starts).max() > longest:
        parts = -(-(ends - starts) // longest)
        first = np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + (np.arange(parts.sum()) - first) * longest
        ends = np.minimum(starts + longest, np.repeat(ends, parts))
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    length = min(size, len(words))
    out = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        out = out * _STEP + words[i : i + len(out)]
    return mix(out)
