"""Nearest vectors against all inner products, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunereach.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("cell", [8192, 150])
def test_recall_order_and_ties(spark, monkeypatch, cell):
    monkeypatch.setattr(nv, "CELL", cell)  # small cells make queries travel
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, 16))
    made = (centres[rng.integers(0, 8, 900)] + 0.5 * rng.standard_normal((900, 16))).astype(np.float32)
    made[300:500] = made[299]  # one vector is very common
    rows = [(k, v.tolist(), "x") for k, v in enumerate(made)]
    rows += [(2000, None, "x"), (2020, [0.0] * 16, "x"), (2040, [float("nan")] + [1.0] * 15, "x"), (2060, [None] * 16, "x"),
             (2080, [1.0], "x"), (2100, [float("inf")] * 16, "x"), (2120, [], "x")]
    found = nv.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 10).toPandas()
    exact = made.astype(float)
    assert set(found.query_id) == set(range(0, 900, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        scores = (exact * exact[query]).sum(axis=1)
        others = np.array([k for k in range(900) if k != query])
        best = others[np.lexsort((others, -scores[others]))[:10]]
        hits += len(set(best) & set(own.vec_id))
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own.score, scores[own.vec_id], rtol=0, atol=1e-9)
        assert own.vec_id.tolist() == own.sort_values(["score", "vec_id"], ascending=[False, True]).vec_id.tolist()
    assert hits >= 0.95 * 10 * 45


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.5, 0.0], "x"), (2, [1.0, 0.0], "x")], SCHEMA)
    rows = nv.nearest_vectors(few, F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in rows) == [(1, 2, 1.0), (2, 1, 0.5)]
    assert nv.nearest_vectors(few.limit(0), F.lit(True)).collect() == []


def test_an_overlong_vector_leaves_the_others_in(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [0.5, 0.0], "x"), (2, [1.0, 0.0, 9.0], "x")]
    found = nv.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in found) == [(0, 1, 0.5), (1, 0, 0.5)]


def test_null_and_repeated_ids(spark):
    rows = [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (20, [2.0, 0.0]), (None, [9.0, 9.0]), (3, [5.0, 1.0]), (3, [4.0, 1.0]), (4, [1.0, 1.0])]
    found = nv.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(20, 1, 3, 4.0), (20, 2, 4, 1.0)]


def test_few_leaves_are_visited_where_vectors_cluster():
    """Made-up vectors around 40 centres: a query's 20 nearest lie around its own."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 64))
    vectors = np.repeat(centres, 100, axis=0) + 0.05 * rng.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = nv.Tree(nv._project(vectors, 1.0, False), 64)
    queries = vectors[::50]
    bound = np.sort(queries @ vectors.T, axis=1)[:, -21]
    near = tree.distances(nv._project(queries, 1.0, True)) <= nv.chi_square_quantile(nv.SURE, nv.PLANES) * (2 - 2 * bound)[:, None]
    assert near.any(axis=1).all() and near.mean() < 0.3
