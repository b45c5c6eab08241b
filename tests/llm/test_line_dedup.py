"""Repeated lines against a version in plain Python, on made-up texts."""

import random
from collections import defaultdict

import pytest

from tunereach.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\r\x0b\x0c"
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least=20, docs=3):
    def key(line):
        return line.strip(SPACE).translate(LOW)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or len(holders[key(x)]) < docs or max(holders[key(x)]) == i]
        out[i] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.fixture(params=[10_000, 2])
def small_tasks(spark, request):
    """Several ranges, and few rows that a task sees at once, so that common lines cross both borders."""
    conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": request.param,
            "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": 7}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_equals_plain_version(documents, small_tasks):
    rng = random.Random(5)
    pool = [f"  Common line number {k} of the pool\t" for k in range(6)] + ["short", "", "é" * 19, "é" * 20, "ONE line in every text of all"]
    rows = [(k, "\n".join([*rng.choices(pool, k=rng.randrange(1, 7)), "one LINE in every text of all ", f"own line of document {k} alone"]))
            for k in range(60)]
    rows += [(100, None), (101, ""), (102, "\n"), (103, "common line number 1 of the pool\n" * 3)]
    found = drop_repeated_lines(documents(rows, 5))
    assert found.columns == ["doc_id", "text", "keep", "component_id", "n_lines", "n_dropped"]
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()} == brute_force(rows)


def test_repeated_rows_count_as_one_document(documents):
    line = "a line that is long enough to count"
    rows = drop_repeated_lines(documents([(1, line), (1, line), (2, line)])).collect()
    assert [r["n_dropped"] for r in rows] == [0, 0, 0]
    assert drop_repeated_lines(documents([])).collect() == []
