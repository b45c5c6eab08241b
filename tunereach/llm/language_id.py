"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds the
vectors of its letters by multiplication, each permuted (rotated) by its place,
so order matters. A text's profile bundles the vectors of all its n-grams by
addition, and a language's prototype bundles the profiles of its texts. A text
gets the language whose prototype has the largest cosine with its profile.

A letter's vector follows from its code point alone, so tasks share no table.
Profiles are computed for many texts at once: n-gram counts times the vectors
of the n-grams that occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunereach.llm import textarrays

DIMENSIONS = 1024
GRAM = 3
UNKNOWN = "und"
#: Of held-out long texts, 99.6 % in a taught language reach ``LEAST``, but 0.6 % in a language that was left out.
LONG, LEAST = 200, 0.35
_UNIT = 1 << 20  # profiles are summed as integers, so that prototypes don't depend on the order of rows


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """A vector of +1 and -1 for each code point; 0 stands for a gap between words."""
    lanes = np.arange(DIMENSIONS // 64, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = textarrays.mix(points.astype(np.uint64)[:, None] * np.uint64(0xD1B54A32D192ED03) + lanes + np.uint64(7))
    return np.unpackbits(bits.view(np.uint8).reshape(len(points), -1), axis=1).astype(np.int8) * 2 - 1


def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    table = np.zeros(0x110000, bool)
    table[: 0x32000] = [chr(c).isalpha() for c in range(0x32000)]
    return table


def _profiles(texts: pa.Array, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, profiles of unit length, and which texts have a letter, for runs of texts."""
    for first, data, offsets in textarrays.chunks(pc.utf8_lower(texts), 1 << 20):
        n = len(offsets) - 1
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        bounds = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        row = np.repeat(np.arange(n), np.diff(bounds))
        symbol = np.where(letters[points], points, 0)
        # each text starts after a gap, ends with one, and has single gaps inside
        symbol = np.insert(symbol, bounds[1:], 0)
        row = np.insert(row, bounds[1:], np.arange(n))
        stays = np.ones(len(symbol), bool)
        stays[1:] = (symbol[1:] > 0) | (symbol[:-1] > 0)
        symbol, row = symbol[stays], row[stays]
        present = np.bincount(row[symbol > 0], minlength=n) > 0
        seen = np.flatnonzero(np.bincount(symbol))
        vectors = letter_vectors(seen)
        place = np.zeros(int(seen[-1]) + 1, np.int64)
        place[seen] = np.arange(len(seen))
        code = place[symbol]
        grams, inside = np.zeros(max(len(code) - GRAM + 1, 0), np.int64), np.ones(max(len(code) - GRAM + 1, 0), bool)
        for k in range(GRAM):
            grams = grams * len(seen) + code[k : k + len(grams)]
            inside &= row[k : k + len(inside)] == row[: len(inside)]
        grams, owner = grams[inside], row[: len(inside)][inside]
        if len(seen) ** GRAM <= 1 << 22:
            kinds = np.flatnonzero(np.bincount(grams, minlength=1))
            lookup = np.zeros(len(seen) ** GRAM, np.int64)
            lookup[kinds] = np.arange(len(kinds))
            index = lookup[grams]
        else:
            kinds, index = np.unique(grams, return_inverse=True)
        out = np.zeros((n, DIMENSIONS), np.float32)
        # a stable sort of 16-bit numbers takes a few passes only
        order = np.argsort(index.astype(np.uint16) if len(kinds) <= 1 << 16 else index, kind="stable")
        index, owner = index[order], owner[order]
        width = max(256, min(4096, (4 << 20) // n))
        for a in range(0, len(kinds), width):
            some = kinds[a : a + width]
            bound = np.ones((len(some), DIMENSIONS), np.int8)
            for k in range(GRAM):
                bound *= np.roll(vectors, k, axis=1)[some // len(seen) ** (GRAM - 1 - k) % len(seen)]
            lo, hi = np.searchsorted(index, [a, a + width])
            counts = np.bincount(owner[lo:hi] * len(some) + index[lo:hi] - a, minlength=n * len(some))
            out += counts.reshape(n, len(some)).astype(np.float32) @ bound.astype(np.float32)
        length = np.linalg.norm(out, axis=1, keepdims=True)
        yield first, out / np.where(length > 0, length, 1), present


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters, sums = _letters(), {}
    for batch in batches:
        names = np.array(batch.column(1).to_pylist(), object)
        for first, profiles, present in _profiles(batch.column(0), letters):
            whole = np.rint(profiles * _UNIT).astype(np.int64)
            own = names[first : first + len(whole)]
            for name in set(own[present]):
                sums[name] = sums.get(name, 0) + whole[present & (own == name)].sum(axis=0)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])],
                                         ["lang", "bundle"])


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Prototypes by language from ``text`` and ``lang``; rows without a language or a letter teach nothing.

    Every labelled row teaches, so a rare language is learned from a table of
    any size. Tasks bundle their own texts, so a vector for each language
    leaves a task.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    rows = (labelled.mapInArrow(_bundle, "lang string, bundle array<long>")
            .select("lang", F.posexplode("bundle").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("all")).collect())
    found = {r["lang"]: np.array([x["value"] for x in r["all"]], np.float64) for r in sorted(rows)}
    return {lang: (v / (np.linalg.norm(v) or 1)).astype(np.float32) for lang, v in found.items()}


def _languages(prototypes: dict[str, np.ndarray]):
    """A function from a column of texts to first row, languages and scores, for runs of texts."""
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS, np.float32)])

    def run(texts: pa.Array, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for first, profiles, present in _profiles(texts, letters):
            cosine = profiles @ matrix.T
            cosine[:, -1] = -2
            best = np.where(present & (len(names) > 1), cosine.argmax(axis=1), len(names) - 1)
            yield first, names[best], np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(np.float64)

    return run


def _predict(prototypes: dict[str, np.ndarray]):
    languages = _languages(prototypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in batches:
            for first, names, score in languages(batch.column(1), letters):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(names)), pa.array(names, pa.string()),
                                                  pa.array(score)], ["doc_id", "lang_pred", "score"])

    return run


def _keep(prototypes: dict[str, np.ndarray], text: int):
    languages = _languages(prototypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in batches:
            for first, names, score in languages(batch.column(text), letters):
                rows = batch.slice(first, len(names))
                long = pc.fill_null(pc.greater_equal(pc.utf8_length(rows.column(text)), LONG), False)
                yield rows.filter(pa.array((names != UNKNOWN) & ~(long.to_numpy(zero_copy_only=False) & (score < LEAST))))

    return run


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) of every whole text.

    A null text or one without a letter is ``und`` with score 0; so is every
    text when no language was learned. Ties go to the first language by name.
    """
    return documents.select("doc_id", "text").mapInArrow(_predict(prototypes), "doc_id long, lang_pred string, score double")


def keep_known_languages(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The documents, all columns, without those in no known language.

    Those have no letter, or at least ``LONG`` characters and a score below
    ``LEAST``; a shorter text has too few n-grams for a high score and stays.
    When no language was learned, nothing tells documents apart and all stay.
    """
    if not prototypes:
        return documents
    return documents.mapInArrow(_keep(prototypes, documents.columns.index("text")), documents.schema)


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from, by the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds == fold
