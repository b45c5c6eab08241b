"""The whole pipeline over the smallest stored documents, and what its stages take from made-up ones."""

import random

import pytest

import corpus_pipeline


def test_run_packs_the_documents_that_stay(spark, small):
    assert len(corpus_pipeline.STAGES) == 5
    packed = corpus_pipeline.run(spark, small)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    stored = {r["doc_id"] for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    assert ids < stored and len(ids) > 0.8 * len(stored)
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024


@pytest.fixture(scope="module")
def planted(spark, small, tmp_path_factory):
    """The stored documents with made-up ones, one group for each stage."""
    rng = random.Random(5)
    root = str(tmp_path_factory.mktemp("planted"))
    stored = spark.read.parquet(f"{small}/documents.parquet")
    english = [w for r in stored.filter("lang = 'en'").limit(60).collect() for w in r["text"].split() if w.isalpha()]

    def prose(n):
        return " ".join(rng.choices(english, k=n))

    item = " ".join(f"{w}{k}" for k, w in enumerate(rng.choices(english, k=30)))
    line, copied = prose(15), prose(200)
    greek = " ".join("".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=6)) for _ in range(200))
    texts = {900_001: greek, 900_002: f"{prose(80)}\n{line}", 900_003: f"{prose(80)}\n{line}", 900_004: f"{line}\n{prose(80)}",
             900_005: copied, 900_006: copied + " " + prose(3), 900_007: f"{prose(100)} {item} {prose(100)}", 900_008: prose(120)}
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    stored.unionByName(made, allowMissingColumns=True).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, line


def test_each_stage_takes_what_it_is_for(spark, planted):
    root, line = planted
    stages = corpus_pipeline.run_stages(spark, root, list(corpus_pipeline.REASONS))
    texts = [{r["doc_id"]: r["text"] for r in docs.filter("doc_id > 900000").collect()} for docs in stages]
    gone = [set(before) - set(after) for before, after in zip(texts, texts[1:], strict=False)]
    assert gone == [{900_001}, set(), {900_006}, {900_007}]
    assert [line in texts[2][k] for k in (900_002, 900_003, 900_004)] == [False, False, True]
    assert texts[-1][900_008] == texts[0][900_008]


def test_report_adds_up(spark, planted):
    root, _ = planted
    rows = corpus_pipeline.corpus_report(spark, root).orderBy("step").collect()
    assert [r["stage"] for r in rows] == list(corpus_pipeline.REASONS)
    for row, after in zip(rows, rows[1:], strict=False):
        assert row["documents"] - row["removed"] == after["documents"]
        assert row["characters"] - row["characters_removed"] == after["characters"]
        assert row["tokens"] - row["tokens_removed"] == after["tokens"] > 0
    assert all(r["removed"] >= 1 for r in rows if r["stage"] != "line_dedup") and rows[1]["removed"] == 0 and rows[1]["changed"] >= 2
