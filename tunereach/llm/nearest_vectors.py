"""Approximate nearest vectors: stable projections, a kd-tree over them, and a chi-square stopping test.

Vectors are projected to a few dimensions by Gaussian (2-stable) random
directions, so a pair's squared projected distance is its true one times a
chi-squared variable. A kd-tree over the projections deals the vectors into
cells. A query first searches its own cell: projected neighbours are verified
on the original vectors, bucket by bucket from the nearest on, until the next
ones lie so far out that a vector nearer than the best found would, with
probability ``SURE``, have come earlier. The distance so found bounds which
other cells it must visit, and the same test ends the search there.

Largest inner products are nearest neighbours after one more coordinate has
brought all vectors to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunereach.session import shared_dir

PLANES = 8
SURE = 0.97
CELL = 8192  # vectors that a task holds at once
SAMPLE_ROWS = 20_000  # projections that the tree's splits are taken from
BUCKET = 256  # vectors in a bucket of a cell's own tree
TOGETHER = 1024  # queries searched at once


def chi_square_quantile(share: float, freedom: int) -> float:
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _project(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Projections of vectors brought to length ``longest`` by one more coordinate, which queries leave at 0."""
    rng = np.random.Generator(np.random.PCG64(31))
    planes = rng.standard_normal((vectors.shape[1] + 1, PLANES))
    rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return vectors @ planes[:-1] + rest[:, None] * planes[-1]


class Tree:
    """A kd-tree: inner nodes split the widest side of a sample at its median; leaves are boxes."""

    def __init__(self, points: np.ndarray, leaves: int) -> None:
        self.side, self.cut, self.next = [], [], []
        low, high = np.full(PLANES, -np.inf), np.full(PLANES, np.inf)
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        self._grow(points, leaves, low, high)
        self.low, self.high = (np.stack(b) for b in zip(*self.boxes, strict=True))

    def _grow(self, points: np.ndarray, leaves: int, low: np.ndarray, high: np.ndarray) -> int:
        """The node's number; leaves count down from -1."""
        side = int(np.ptp(points, axis=0).argmax()) if len(points) else 0
        cut = float(np.median(points[:, side])) if len(points) else 0.0
        right = points[:, side] > cut if len(points) else np.zeros(0, bool)
        if leaves < 2 or not right.any():
            self.boxes.append((low, high))
            return -len(self.boxes)
        node = len(self.side)
        self.side.append(side)
        self.cut.append(cut)
        self.next.append([0, 0])
        upper, lower = high.copy(), low.copy()
        upper[side] = lower[side] = cut
        self.next[node] = [self._grow(points[~right], leaves // 2, low, upper),
                           self._grow(points[right], leaves - leaves // 2, lower, high)]
        return node

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.full(len(points), 0 if self.side else -1)
        side, cut, after = np.array(self.side, int), np.array(self.cut), np.array(self.next, int).reshape(-1, 2)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            node[inner] = after[at, (points[inner, side[at]] > cut[at]).astype(int)]
        return -node - 1

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to every leaf's box."""
        total = np.zeros((len(points), len(self.low)))
        for low, high, at in zip(self.low.T, self.high.T, points.T, strict=True):
            total += np.maximum(np.maximum(low - at[:, None], at[:, None] - high), 0) ** 2
        return total


def _place(tree: Tree, longest: float, query: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.leaf(_project(_matrix(batch.column(1)), longest, query))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(leaf.astype(np.int32))],
                                                 ["vec_id", "embedding", "leaf"])

    return run


def _visit(tree: Tree, longest: float):
    """The leaves besides its own that a query must visit, given the score of the last of its best."""
    reach = chi_square_quantile(SURE, PLANES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, bound = _matrix(batch.column(1)), batch.column(3).to_numpy()
                points = _project(vectors, longest, True)
                far = (vectors**2).sum(axis=1) + longest**2 - 2 * bound
                near = [np.setdiff1d(np.flatnonzero(tree.distances(p[None])[0] <= reach * max(d, 0) + 1e-9), [own]).tolist()
                        for p, d, own in zip(points, far, batch.column(2).to_numpy(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3),
                                                  pa.array(near, pa.list_(pa.int32()))],
                                                 ["vec_id", "embedding", "bound", "leaves"])

    return run


class Cell:
    """The vectors of one cell under a kd-tree of their own, searched for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        points = _project(vectors, longest, False)
        self.longest, self.tree = longest, Tree(points, -(-len(ids) // BUCKET))
        bucket = self.tree.leaf(points)
        order = np.argsort(bucket, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.searchsorted(bucket[order], np.arange(len(self.tree.low) + 1))

    def _verify(self, bucket: int, asking: np.ndarray, queries: np.ndarray, bound: np.ndarray, count: int):
        """Vectors of a bucket that may be among the best: query (by position), id and score."""
        a, b = self.starts[bucket], self.starts[bucket + 1]
        rough = queries @ self.vectors[a:b].T
        if b - a > count + 1:  # one may be the query itself
            bound = np.maximum(bound, np.partition(rough, -count - 1, axis=1)[:, -count - 1])
        query, at = np.nonzero(rough >= bound[:, None] - 1e-9)
        other = self.ids[a + at] != asking[query]
        query, at = query[other], at[other] + a
        # summed alike for every pair, so that equal vectors have equal scores
        return query, self.ids[at], (queries[query] * self.vectors[at]).sum(axis=1)

    def search(self, asking: np.ndarray, queries: np.ndarray, bound: np.ndarray, count: int):
        """Query (by position), id and score of the best, buckets nearest in the projection first."""
        reach = chi_square_quantile(SURE, PLANES)
        gaps = self.tree.distances(_project(queries, self.longest, True))
        order = np.argsort(gaps, axis=1, kind="stable")
        edge = (queries**2).sum(axis=1) + self.longest**2
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        bound = bound.copy()
        for bucket in order.T:
            near = gaps[np.arange(len(bucket)), bucket] <= reach * np.maximum(edge - 2 * bound, 0) + 1e-9
            if not near.any():
                break
            parts = [best]
            for k in np.unique(bucket[near]):
                who = np.flatnonzero(near & (bucket == k))
                query, ids, scores = self._verify(k, asking[who], queries[who], bound[who], count)
                parts.append((who[query], ids, scores))
            query, ids, scores = (np.concatenate(c) for c in zip(*parts, strict=True))
            ranked = np.lexsort((ids, -scores, query))
            query = query[ranked]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            top = ranked[rank < count]
            last = ranked[rank == count - 1]
            best = query[rank < count], ids[top], scores[top]
            bound[query[rank == count - 1]] = np.maximum(bound[query[rank == count - 1]], scores[last])
        return best


def _search(longest: float, count: int):
    """Stream the rows of one cell after another: first its vectors, then the queries that visit it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, cell = None, [], None
        for batch in batches:
            keys = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)] if len(keys) else []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                rows = batch.slice(a, b - a)
                if keys[a] // 2 != number:
                    number, parts, cell = keys[a] // 2, [], None
                ids, vectors = rows.column(2).to_numpy(), _matrix(rows.column(3))
                if keys[a] % 2 == 0:
                    parts.append((ids, vectors))
                elif parts:
                    cell = cell or Cell(*(np.concatenate(c) for c in zip(*parts, strict=True)), longest)
                    bound = rows.column(4).to_numpy()
                    for k in range(0, len(ids), TOGETHER):
                        some = slice(k, k + TOGETHER)
                        query, found, scores = cell.search(ids[some], vectors[some], bound[some], count)
                        yield pa.RecordBatch.from_arrays([pa.array(ids[some][query]), pa.array(found), pa.array(scores)],
                                                         ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the ``count`` largest inner products for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` says which of its
    rows ask. A query is no candidate for itself. Scores are inner products of
    the original vectors in double precision, ties go to the smaller
    ``vec_id``, and fewer candidates give fewer rows. Vectors that are null,
    zero, of another length than most (of equally common lengths the smallest
    counts), or hold null, infinite or not-a-number components take no part, nor
    do those without ``vec_id``. Of several with one ``vec_id``, the first by its
    components counts.
    Every vector is indexed; only the tree's splits come from a sample of about
    ``SAMPLE_ROWS`` projections.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    schema = "query_id long, vec_id long, score double"
    sound = vectors.select("vec_id", "embedding").filter(
        "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) "
        "and exists(embedding, x -> x != 0)")
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    usual = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = usual["size"]
    sound = sound.filter(F.size("embedding") == size)
    total, different, longest = sound.agg(F.count("*"), F.countDistinct("vec_id"), F.sqrt(F.max(length))).first()
    if different < total:
        total, sound = different, sound.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    part = int(min(1.0, SAMPLE_ROWS / total) * (1 << 30))
    sample = sound.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < part).select("embedding").toArrow()
    points = np.array(sample.column(0).to_pylist(), np.float64).reshape(len(sample), size)
    tree = Tree(_project(points, longest, False), min(-(-total // CELL), max(len(sample) // 16, 1)))

    schema_placed = "vec_id long, embedding array<double>, leaf int"
    doubles = sound.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    placed = doubles.mapInArrow(_place(tree, longest, False), schema_placed).checkpoint()
    asking = doubles.filter(queries).mapInArrow(_place(tree, longest, True), schema_placed).checkpoint()
    # a leaf with more vectors than a task should hold, such as one of many equal vectors, is dealt to several cells;
    # the sample bounds the number of leaves, so this table fits everywhere
    blocks = F.broadcast(placed.groupBy("leaf").agg(F.ceil(F.count("*") / CELL).cast("int").alias("blocks")).checkpoint())
    cell = (F.col("leaf").cast("long") * (1 << 31) + F.col("block")).alias("cell")
    index = (placed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
             .select(cell, F.lit(0).alias("asks"), "vec_id", "embedding", F.lit(0.0).alias("bound")))

    def search(visits: DataFrame) -> DataFrame:
        visits = (visits.join(blocks, "leaf").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
                  .select(cell, F.lit(1).alias("asks"), "vec_id", "embedding", "bound"))
        return (index.unionByName(visits).repartition("cell").sortWithinPartitions("cell", "asks")
                .mapInArrow(_search(longest, count), schema))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    lowest = -2.0 * longest**2  # below any inner product
    first = search(asking.withColumn("bound", F.lit(lowest))).checkpoint()
    bounds = best(first).filter(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    visits = (asking.join(bounds, "vec_id", "left").select("vec_id", "embedding", "leaf", F.coalesce("bound", F.lit(lowest)).alias("bound"))
              .mapInArrow(_visit(tree, longest), "vec_id long, embedding array<double>, bound double, leaves array<int>")
              .select("vec_id", "embedding", "bound", F.explode("leaves").alias("leaf")))
    return best(first.unionByName(search(visits))).select("query_id", "rank", "vec_id", "score")
