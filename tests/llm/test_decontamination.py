"""Benchmark items in long documents, on made-up texts."""

import random
import re

import pytest

from tunereach.llm import decontamination as dc


def shingle_set(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


@pytest.mark.parametrize("few", [dc.FEW, 0])
def test_pairs_equal_whole_shingle_sets(spark, documents, monkeypatch, few):
    """Made-up texts over few words, so that items share shingles; repeated and null ids are searched one by one."""
    monkeypatch.setattr(dc, "FEW", few)
    rng = random.Random(9)
    parts = [" ".join(rng.choices("abcdefgh", k=6)) for _ in range(12)]
    items = [(k % 25, " ".join(rng.choices(parts, k=rng.randrange(1, 9)))) for k in range(30)]
    rows = [(k % 35 or None, " ".join([*rng.choices(parts, k=rng.randrange(12)), *rng.choices("xyz", k=rng.randrange(50))])) for k in range(40)]
    rows += [(100 + k, f"{text} and more") for k, (_, text) in enumerate(items)]
    found = dc.contained_items(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    wanted = []
    for doc, text in rows:
        for item, passage in items:
            whole, shared = shingle_set(passage), len(shingle_set(passage) & shingle_set(text))
            if whole and 100 * shared >= 80 * len(whole):
                wanted.append((doc, item, shared, len(whole)))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted)) and len(wanted) > 30
    kept = dc.drop_contaminated(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    bad = {w[0] for w in wanted}
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(doc) for doc, _ in rows if doc not in bad)


def test_finds_items_inside_long_documents(spark, documents):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(3000)]
    items = [(k, " ".join(rng.choices(words, k=rng.choice([5, 8, 40, 150])))) for k in range(20)]
    items += [(90, "only four words here"), (91, None), (92, ""), (93, "w1 w2 w3 w4 w5")]
    rows = []
    for k, (_, text) in enumerate(items[:20]):
        filler = rng.choices(words, k=4000)
        cut = rng.randrange(4000)
        rows.append((k, " ".join([*filler[:cut], text.upper(), *filler[cut:]])))
    changed = items[0][1].split()
    changed[len(changed) // 2] = "other"
    rows += [(50, " ".join(rng.choices(words, k=500))), (51, None), (52, ""), (53, "only four words here")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = dc.contained_items(documents(rows), table)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(k, k) for k in range(20)]
    clean = dc.drop_contaminated(documents(rows), table)
    assert sorted(r["doc_id"] for r in clean.collect()) == [50, 51, 52, 53]
    assert clean.columns == documents([]).columns


def test_share_decides(spark, documents):
    item = " ".join(f"t{k}" for k in range(104))  # 100 shingles
    table = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents([(80, " ".join(item.split()[:84])), (79, " ".join(item.split()[:83]))])
    assert [(r["doc_id"], r["n_shared"], r["n_shingles"]) for r in dc.contained_items(docs, table).collect()] == [(80, 80, 100)]


def test_small_items_get_one_minimum_more_than_they_may_lack():
    assert dc.sketch_depth(4, 80) == 1 and dc.sketch_depth(30, 80) == 7 and dc.sketch_depth(5000, 80) == 13


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.contained_items(documents([(1, "a b c d e")]), none).collect() == []
    assert dc.drop_contaminated(documents([(1, "a b c d e")]), none).count() == 1
