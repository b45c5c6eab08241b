"""Whole texts as NumPy arrays: words, lines and shingles hashed without making Python strings.

Tasks receive texts as Arrow columns. Arrow keeps the UTF-8 bytes of a column
in one buffer, so splitting and hashing run over that buffer at once. White
space and the letters A-Z are single bytes in UTF-8 and never occur inside
another character, which makes byte-wise splitting and lower-casing exact.

Hashes are 64 bits wide: a polynomial over random byte values modulo 2**64,
mixed at the end. They depend on the text alone, never on the process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20  # arrays of 8 bytes a character stay within some 100 MB
_BASE = 0x9E3779B97F4A7C15 | 1
_TABLES = {seed: np.random.Generator(np.random.PCG64(seed)).integers(0, 2**64, 256, dtype=np.uint64)
           for seed in (11, 12)}
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base and its inverse modulo 2**64, raised to 0..n."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(n + 1, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, bytes, and where each text starts and ends.

    A null text counts as empty. A text longer than the limit comes alone.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 11) -> np.ndarray:
    """A hash for each span ``data[start:end]``; empty spans hash alike."""
    up, down = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_TABLES[seed][data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased; all other characters stay."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words precede each text: runs without ASCII white space."""
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a text's edge also ends a word
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` lower-cased words, text by text, and where each text's hashes start.

    A text with fewer words gives its whole word sequence as one shingle; a text without words gives none.
    """
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(lower(data), starts, ends)
    n = np.diff(first)
    runs = np.where(n >= size, n - size + 1, (n > 0).astype(n.dtype))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], runs)
    room = np.repeat(np.minimum(n, size), runs)  # words in the shingle
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    out = room.astype(np.uint64)
    for k in range(size):
        factor = np.uint64(pow(_BASE, 2 * k + 3, 2**64))
        out = mix(out + np.where(k < room, padded[at + k], np.uint64(0)) * factor) if k == size - 1 else \
            out + np.where(k < room, padded[at + k], np.uint64(0)) * factor
    return out, bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each segment sorted and without repeats, and the new bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(values)]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return values[fresh], kept[bounds]
