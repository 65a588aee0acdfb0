"""Rabin-Karp hashes of words and word windows, computed for many texts at once.

A range of values v[a:b] hashes to sum(v[i] * P**(i - a)) modulo 2**64 for an odd
P.  One running sum over all values gives the hash of any range by a difference
and a multiplication with the inverse power, so every window costs the same
whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_CHARS = 1_000_000

# Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mixed hash of values[start:end] for every pair of starts and ends."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(BASE, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(BASE_INVERSE, len(values))[starts])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in order, and how many words each text has."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8)
    apart = SEPARATOR[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], apart, [True])).astype(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    hashes = range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    text_ends = np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def windows(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and each run's first word."""
    first = np.repeat(np.cumsum(counts) - np.maximum(width - 1, 0), counts)
    starts = np.flatnonzero(np.arange(len(words)) < first)
    return range_hashes(words, starts, starts + width), starts


def blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of the list holding about ``limit`` characters each, a longer text alone."""
    begin = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(begin, at)
            begin, size = at, 0
        size += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))
