"""Near duplicates against all pairs, on made-up texts."""

import random
import re

import numpy as np
import pytest

from tunereach.llm import near_duplicates as nd
from tunereach.llm.components import connected_components

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOW))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up(seed=3):
    rng = random.Random(seed)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "é ü x y z"), (7, "É ü x y z")]
    for group in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(120)]
        for _ in range(9):
            words = list(base)
            for _ in range(rng.randrange(9)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9999)}"
            rows.append((len(rows) + 10 * group, " ".join(words)))
        rows.append((len(rows) + 10 * group, " ".join(base).upper()))
    return rows


@pytest.mark.parametrize("block", [1_000_000, 3_000])
def test_groups_equal_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)  # a small one deals each gathering over many tasks
    rows = made_up()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in nd.near_duplicates(documents(rows), 4).collect()}
    assert found == brute_force(rows, 4, 80)


def test_texts_are_read_once_for_signing_and_once_for_each_comparison(spark, documents, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 3_000)
    rows, seen = made_up(), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    docs = documents(rows).select("doc_id", "text")
    nd.near_duplicates(docs.mapInArrow(count, docs.schema), 4).collect()
    assert seen.value <= 3 * len(rows)


def test_linked_documents_agree_in_enough_minima():
    assert nd.least_agreement(80) == 77 and nd.least_agreement(100) == 128


def test_one_document_of_a_group_stays_with_all_columns(documents):
    docs = documents([(5, "a b c d e f g"), (2, "A b c d e f g"), (9, "quite another text of some length"), (1, None)])
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 9]


def test_repeated_rows_and_empty_table(documents):
    rows = nd.near_duplicates(documents([(3, "a b c d e f"), (3, "a b c d e f")])).collect()
    assert [(r["component_id"], r["kept"]) for r in rows] == [(3, True)] * 2
    assert nd.near_duplicates(documents([])).collect() == []


def test_shared_counts():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3], [2, 3, 4, 5], [], [9])]
    bounds = np.cumsum([0, *map(len, sets)])
    assert nd.shared_counts(np.concatenate(sets), bounds)[0].tolist() == [2, 2, 0, 0]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k + 1, k) for k in range(40)] + [(100 + k, 99) for k in range(1, 30)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "high long, low long")).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {100 + k: 99 for k in range(1, 30)}
