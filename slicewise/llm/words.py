"""64-bit hashes of the words of a text, computed for all bytes at once."""

from __future__ import annotations

import numpy as np

SLICE = 1 << 18
_FACTOR = 0x9E3779B97F4A7C13
_random = np.random.default_rng(64)
_LETTERS = _random.integers(1, 1 << 64, 256, dtype=np.uint64, endpoint=False)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def _powers(factor: int, n: int) -> np.ndarray:
    factors = np.full(n, factor, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_FACTOR, SLICE), _powers(pow(_FACTOR, -1, 1 << 64), SLICE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each number's information over all of its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of ``text.split()``, in order."""
    return hashed_words(text)[0]


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each word of ``text.split()``, in order, a hash and the number that its last two bytes make.

    A word's hash is a sum of random numbers for its bytes, times powers of an odd number by
    their places. Sums from the text's start give it as a difference, shifted back by the
    inverse power. Long texts are taken in slices that end at a blank.
    """
    if len(text) <= SLICE:
        return _slice_hashes(text)
    parts, at = [], 0
    while at < len(text):
        end = at + SLICE
        if end < len(text):
            end = max(text.rfind(b, at, end) for b in (b" ", b"\n")) + 1 or end
            while end < len(text) and _IN_WORD[text[end - 1]]:
                end += 1
        parts.append(_slice_hashes(text[at:end]))
        at = end
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _slice_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    inside = np.zeros(n + 2, np.int8)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if n <= SLICE else (_powers(_FACTOR, n), _powers(pow(_FACTOR, -1, 1 << 64), n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up[:n], out=sums[1:])
    if not len(starts):
        return sums[:0], np.zeros(0, np.int64)
    before = np.where(ends - starts > 1, data[ends - 2], 0).astype(np.int64)
    return mix((sums[ends] - sums[starts]) * down[starts]), before * 256 + data[ends - 1]


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, from the words' hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return words[:0]
    runs = words[:n].copy()
    for k in range(1, width):
        runs *= np.uint64(_FACTOR)
        runs += words[k : n + k]
    return mix(runs)
