"""Whitening against NumPy's covariance and exact integer arithmetic, on made-up vectors."""

import math
import random

import numpy as np
import pytest

from tunereach.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"
NAN, INF = float("nan"), float("inf")


def made_up(spark, rows):
    return spark.createDataFrame([(k, v, "clash") for k, v in enumerate(rows)], SCHEMA).repartition(3)


def test_components_and_deviations_equal_numpy(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] + [1.0] * 5, [NAN] + [1.0] * 5, [INF] + [1.0] * 5, [-INF] + [1.0] * 5]
    found = {r["vec_id"]: r for r in whitening.whiten(made_up(spark, good + odd), 4).collect()}
    assert set(found) == set(range(200))
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in good]
    sums = [sum(c) for c in zip(*x, strict=True)]
    assert all(int(found[k]["deviation"]) == sum((200 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for k, v in enumerate(x))
    matrix = np.cov(np.array(x, float).T, bias=True)
    variances, directions = np.linalg.eigh(matrix)
    got = np.array([found[k]["whitened"] for k in range(200)])
    for k in range(4):
        wanted = (np.array(x, float) - np.mean(x, axis=0)) @ directions[:, -1 - k] / variances[-1 - k] ** 0.5
        assert np.allclose(got[:, k], wanted * np.sign(wanted @ got[:, k]), atol=1e-7)
    assert np.allclose(found[0]["explained"], variances[::-1][:4] / np.trace(matrix))
    assert found[0]["n"] == 200 and found[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("large", [1e6, 1e12, 3e38])
def test_large_components_stay_exact(spark, large):
    rng = random.Random(1)
    rows = [[rng.random(), rng.random() * large] for _ in range(20)]
    sound = whitening.sound_vectors(made_up(spark, rows))
    learned = whitening.learn_whitening(sound, 2)
    x = [[math.floor(1024 * c) + 100_000 for c in r["embedding"]] for r in sound.collect()]
    assert learned.sums == [sum(c) for c in zip(*x, strict=True)]
    assert whitening.identity_error(sound, learned) < 1e-4
    assert {int(r["deviation"]) for r in whitening.whiten(sound).collect()} == {
        sum((20 * c - s) ** 2 for c, s in zip(v, learned.sums, strict=True)) for v in x}


def test_equal_vectors_have_no_component_and_nothing_gives_nothing(spark):
    same = whitening.whiten(made_up(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r["whitened"], r["deviation"], r["identity_error"]) for r in same] == [([], "0", 0.0)] * 3
    assert whitening.whiten(made_up(spark, [[1.0]]).limit(0)).collect() == []
    assert whitening.whiten(made_up(spark, [None, [NAN]])).collect() == []
