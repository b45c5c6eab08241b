"""Embedding whitening: principal components from exact variances of dimensions and of their pairwise sums.

The covariance of two dimensions follows from three variances, since
var(a + b) = var(a) + var(b) + 2 cov(a, b). So one kind of total is enough: the
squared centred values of every dimension and of every sum of two. Components
become whole numbers first, which makes all totals exact and independent of how
rows are dealt. Each task passes on one row of totals for each pair of
dimensions, tasks merge them, and only as many rows as there are pairs reach the
driver for the eigenvectors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
ROWS = 8192  # vectors held as whole numbers at once
_SAFE = 1 << 23  # sums of two such values, squared, stay within 64 bits for so many rows
_TOTALS = "i int, j int, total string, square string"


def whole_numbers(column: pa.Array) -> np.ndarray:
    """Equally long lists as rows of floor(1024 c) + 100000; Python integers where 64 bits would not do."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() >= 1 << 52:
        values = np.array([int(v) for v in values.tolist()], object)
    else:
        values = values.astype(np.int64)
    return (values + SHIFT).reshape(len(column), -1)


def _rows_of(totals: dict[tuple[int, int], tuple[int, int]]) -> pa.RecordBatch:
    """Totals as text, since they may outgrow any number type of a table."""
    return pa.RecordBatch.from_arrays([
        pa.array([k[0] for k in totals], pa.int32()), pa.array([k[1] for k in totals], pa.int32()),
        pa.array([str(t) for t, _ in totals.values()]), pa.array([str(s) for _, s in totals.values()])],
        ["i", "j", "total", "square"])


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: the total of each dimension, and under -1 the number of vectors."""
    total, rows = 0, 0
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS):
            x = whole_numbers(batch.column(0).slice(k, ROWS))
            total, rows = total + x.sum(axis=0).astype(object), rows + len(x)
    if rows:
        yield _rows_of({(-1, -1): (rows, 0)} | {(i, i): (t, 0) for i, t in enumerate(total)})


def _squares(centre: np.ndarray):
    """Per task: total and total square of the centred values of each dimension and of each sum of two."""
    size = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, size, size), object)
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                x = whole_numbers(batch.column(0).slice(k, ROWS)) - centre
                if x.dtype != object and np.abs(x).max() >= _SAFE:
                    x = x.astype(object)
                for i in range(size):
                    both = x[:, i:] + x[:, i : i + 1]
                    both[:, 0] = x[:, i]  # the dimension itself
                    found[:, i, i:] += np.stack([both.sum(axis=0), (both * both).sum(axis=0)]).astype(object)
        yield _rows_of({(i, j): (found[0, i, j], found[1, i, j]) for i in range(size) for j in range(i, size)})

    return run


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict = defaultdict(lambda: (0, 0))
    for batch in batches:
        for i, j, total, square in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            before = found[i, j]
            found[i, j] = before[0] + int(total), before[1] + int(square)
    yield _rows_of(found)


def _merged(vectors: DataFrame, totals) -> dict[tuple[int, int], tuple[int, int]]:
    """Totals over all tasks, one row for each pair of dimensions."""
    rows = vectors.select("embedding").mapInArrow(totals, _TOTALS).repartition("i", "j").mapInArrow(_add, _TOTALS)
    return {(r["i"], r["j"]): (int(r["total"]), int(r["square"])) for r in rows.collect()}


@dataclass
class Whitening:
    """What the vectors taught: ``n``, the ``sums`` of their dimensions, and per component its direction and variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Vectors in whole numbers, less their mean, on each component in units of its standard deviation."""
        centre = [s // self.n for s in self.sums]
        rest = np.array([float(Fraction(s - c * self.n, self.n)) for s, c in zip(self.sums, centre, strict=True)])
        return ((x - np.array(centre)).astype(np.float64) - rest) @ self.directions / np.sqrt(self.variances)


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors of the most common length that hold finite numbers only."""
    finite = vectors.select("vec_id", "embedding").filter(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    usual = finite.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return finite.filter(F.size("embedding") == (usual["size"] if usual else 0))


def learn_whitening(sound: DataFrame, count: int) -> Whitening | None:
    """The ``count`` components of largest variance, or fewer, if the vectors vary in fewer directions."""
    totals = _merged(sound, _sums)
    if not totals:
        return None
    n = totals.pop((-1, -1))[0]
    sums = [totals[i, i][0] for i in range(len(totals))]
    found = _merged(sound, _squares(np.array([s // n for s in sums])))
    exact = {key: Fraction(n * square - total * total, n * n) for key, (total, square) in found.items()}
    matrix = np.zeros((len(sums), len(sums)))
    for i, j in exact:
        covariance = exact[i, j] if i == j else (exact[i, j] - exact[i, i] - exact[j, j]) / 2
        matrix[i, j] = matrix[j, i] = float(covariance)
    variances, directions = np.linalg.eigh(matrix)
    kept = [k for k in np.argsort(-variances, kind="stable")[:count] if variances[k] > 1e-12 * max(np.trace(matrix), 1e-300)]
    return Whitening(n, sums, directions[:, kept], variances[kept], variances[kept] / max(np.trace(matrix), 1e-300))


def _products(learned: Whitening):
    """Per task: totals of the whitened values and of their products, as one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(learned.variances)
        found = np.zeros((size + 1, size + 1))
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                values = learned.project(whole_numbers(batch.column(0).slice(k, ROWS)))
                values = np.column_stack([values, np.ones(len(values))])
                found += values.T @ values
        at = np.arange(found.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found.reshape(-1))], ["at", "total"])

    return run


def identity_error(sound: DataFrame, learned: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' measured covariance, less the identity."""
    rows = sound.select("embedding").mapInArrow(_products(learned), "at int, total double").groupBy("at").agg(F.sum("total"))
    means = np.array([t for _, t in sorted(rows.collect())]).reshape(len(learned.variances) + 1, -1) / learned.n
    return float(np.abs(means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1]) - np.eye(len(means) - 1)).max())


def _whiten(learned: Whitening):
    count = len(learned.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                some = batch.slice(k, ROWS)
                x = whole_numbers(some.column(1))
                largest = max(abs(int(x.max())), abs(int(x.min()))) * learned.n + max(map(abs, learned.sums))
                away = (x.astype(object) if largest >= 1 << 62 else x) * learned.n - np.array(learned.sums)
                if away.dtype != object and int(np.abs(away).max()) ** 2 * x.shape[1] >= 1 << 63:
                    away = away.astype(object)
                deviation = [str(v) for v in (away * away).sum(axis=1).tolist()]
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * count)
                values = pa.ListArray.from_arrays(ends, pa.array(learned.project(x).reshape(-1)))
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(deviation), values],
                                                 ["vec_id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """``vec_id``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` for every sound vector.

    Components c count as floor(1024 c) + 100000. ``whitened`` holds the vector
    on the ``count`` principal components of largest variance, each with mean 0
    and variance 1 over all sound vectors, of which there are ``n``;
    ``explained`` is each one's share of the whole variance. ``deviation`` is the
    exact squared distance from the mean times n squared, as decimal text.
    ``identity_error`` says how far the covariance of the result is from the
    identity at most.

    Vectors that are null, empty, of another length than most (of equally common
    ones the shortest counts) or hold null, infinite or not-a-number components
    are left out. Directions without variance are no components, so equal
    vectors have none. Repeated rows count each. An empty table gives no rows.
    """
    sound = sound_vectors(vectors)
    learned = learn_whitening(sound, count)
    schema = "vec_id long, deviation string, whitened array<double>"
    if learned is None:
        found, explained, error = sound.sparkSession.createDataFrame([], schema), [], 0.0
    else:
        found, explained = sound.mapInArrow(_whiten(learned), schema), learned.explained.tolist()
        error = identity_error(sound, learned) if explained else 0.0
    return found.select("vec_id", F.lit(learned.n if learned else 0).cast("long").alias("n"), "deviation", "whitened",
                        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
