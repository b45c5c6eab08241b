"""The prefix trie against one built from dictionaries of whole prefixes, on made-up turns."""

import hashlib
import random

import pytest

from tunereach.llm import jobs, prefix_trie
from tunereach.llm.radix_tree import RadixTree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    """Rows of the trie from all prefixes of ``conversations`` (id to turns)."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                  saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed, longest):
    rng = random.Random(seed)
    said = [("user", "a"), ("user", "bé"), ("assistant", "a"), ("", ""), ("user:", "a"), ("user", ":a")]
    found = {c: [rng.choice(said) for _ in range(rng.randrange(longest))] for c in range(40)}
    for c in range(40, 70):  # copies, continuations and beginnings of others
        base = found[rng.randrange(40)]
        found[c] = [base, base + [rng.choice(said)], base[: len(base) // 2]][c % 3]
    return found


@pytest.mark.parametrize("segment, longest", [(64, 8), (2, 12), (3, 30)])
def test_nodes_equal_all_prefixes(spark, monkeypatch, segment, longest):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)  # a short one deals long conversations over rows
    found = made_up(segment, longest)
    rows = [(c, k if k else None, r or None, t or None, "clash") for c, turns in found.items() for k, (r, t) in enumerate(turns)]
    turnless = spark.createDataFrame([(c,) for c, turns in found.items() if not turns], "conv_id long")
    nodes = jobs.trie_nodes(spark.createDataFrame(rows, SCHEMA).repartition(5), turnless).collect()
    assert len(nodes) == len({tuple(n) for n in nodes})
    assert {tuple(n) for n in nodes} == brute_force(found)


def test_repeated_rows_are_turns_and_nothing_gives_nothing(spark):
    turns = spark.createDataFrame([(3, 1, "user", "x", None)] * 2 + [(None, 1, "user", "x", None)], SCHEMA)
    nodes, ends = prefix_trie.prefix_trie(turns)
    assert sorted((n["depth"], n["n_ends"]) for n in nodes.collect()) == [(0, 0), (1, 0), (2, 1)]
    assert [r["conv_id"] for r in ends.collect()] == [3]
    nodes, ends = prefix_trie.prefix_trie(turns.limit(0))
    assert nodes.collect() == [] and ends.collect() == []


def test_radix_tree_in_all_layouts():
    rng = random.Random(5)
    keys = [bytes([rng.randrange(256), rng.randrange(3)]) * 2 for _ in range(900)] + [bytes([k, 0]) for k in range(256)]
    tree = RadixTree(2)
    for k, key in enumerate(keys):
        tree.add(key, k, 1, k, 1)
    found = {keys[row][: 2 * depth]: rest for row, depth, *rest in tree.nodes()}
    assert set(found) == {key[: 2 * d] for key in keys for d in range(1, len(key) // 2 + 1)}
    for prefix, (least, strings, ends, total, _) in found.items():
        below = [k for k, key in enumerate(keys) if key.startswith(prefix)]
        assert (least, strings, total) == (min(below), len(below), sum(below))
        assert ends == sum(keys[k] == prefix for k in below)
