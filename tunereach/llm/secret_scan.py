"""Secrets in texts: known patterns, and strings that pass a battery of randomness tests.

A long string with letters and digits may be an encoded key. Its encoding is
the smallest alphabet that holds all its characters; in a random key every
character of the alphabet is equally likely and independent of the one before.
Three tests look for the opposite: chi-squared uniformity over the alphabet,
runs above and below its middle, and serial correlation. Their p-values are
combined by Fisher's method. A string is dismissed as ordinary only when the
Benjamini-Hochberg procedure rejects randomness, with p-values weighted by
length, since short strings carry less evidence: so few real keys are lost.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Whether a text can hold any secret at all; every kind but assignments needs a run of 20 such characters.
HINT = r"""(?:(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=])|[A-Za-z0-9+/_-]{20,}"""
ALPHABETS = tuple({c: k for k, c in enumerate(letters)} for letters in (
    "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_"))
LOST = 0.01  # share of real keys among the dismissed strings, at most


def _normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _chi_tail(x: float, freedom: int) -> float:
    """Upper tail of the chi-squared distribution, by the cube-root normal approximation."""
    spread = 2 / (9 * freedom)
    return _normal_tail(((max(x, 0) / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(spread))


def randomness(text: str) -> float | None:
    """Combined p-value of the hypothesis that ``text`` is a random key; None where no encoding fits.

    A run without a digit or without a letter is a word or a number, not an encoding.
    """
    found = set(text)
    alphabet = next((a for a in ALPHABETS if found <= a.keys()), None)
    if alphabet is None or text.isalpha() or not any(c.isalpha() for c in found) or not any(c.isdigit() for c in found):
        return None
    n, size = len(text), len(alphabet)
    x = np.array([alphabet[c] for c in text], float)
    bins = max(2, min(size, n // 5))
    counts = np.bincount((x * bins // size).astype(int), minlength=bins)
    expected = n * np.bincount(np.arange(size) * bins // size, minlength=bins) / size
    uniform = _chi_tail(float(((counts - expected) ** 2 / expected).sum()), bins - 1)
    high = x >= size / 2
    n_high = int(high.sum())
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 1 + 2 * n_high * (n - n_high) / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-12))
    alternating = 2 * _normal_tail(abs(runs - mean) / spread) if 0 < n_high < n else 2.0 ** (1 - n)
    centred = x - (size - 1) / 2
    serial = 2 * _normal_tail(abs(float((centred[1:] * centred[:-1]).sum())) / ((size * size - 1) / 12 * math.sqrt(n - 1)))
    return _chi_tail(-2 * sum(math.log(max(p, 1e-300)) for p in (uniform, alternating, serial)), 6)


def random_strings(text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans of long strings outside ``taken`` that can't be told from random keys."""
    spans = [m.span() for m in LONG.finditer(text)]
    starts = sorted(start for start, _, _ in taken)
    reach = list(accumulate((end for _, end, _ in sorted(taken)), max))  # how far the spans up to each start go
    spans = [(a, b) for a, b in spans if not (k := bisect_left(starts, b)) or reach[k - 1] <= a]
    tested = [(p, a, b) for a, b in spans if (p := randomness(text[a:b])) is not None]
    if not tested:
        return []
    mean = sum(b - a for _, a, b in tested) / len(tested)
    ranked = sorted((p * mean / (b - a), a, b) for p, a, b in tested)
    dismissed = max((k for k, (p, _, _) in enumerate(ranked, 1) if p <= LOST * k / len(ranked)), default=0)
    return [(a, b, "random") for _, a, b in ranked[dismissed:]]


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret, in code points, by start and then in the order of ``KINDS``."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(*m.span(), "hex") for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    return sorted(found + random_strings(text, found), key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    for batch in batches:
        hints = pc.fill_null(pc.match_substring_regex(batch.column(1), HINT), False)
        found: list[list] = [[] for _ in range(batch.num_rows)]
        for row in np.flatnonzero(hints.to_numpy(zero_copy_only=False)).tolist():
            found[row] = [dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_secrets(batch.column(1)[row].as_py())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(kind))], ["doc_id", "secrets"])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``: start, end (exclusive, code points) and kind of every secret in the whole text.

    Kinds: ``assign`` (a value assigned to a name such as password or token),
    ``access`` (access key ids), ``hex`` (long lower-case hexadecimal strings)
    and ``random`` (see the module). Null and empty texts have none.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, secrets array<struct<start: long, end: long, kind: string>>")

