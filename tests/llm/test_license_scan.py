"""License scan against word lists and sets in plain Python, on made-up texts."""

import random
import re

import pytest

from tunereach.llm import license_scan

LOW = str.maketrans(license_scan.UPPER, license_scan.LOWER)
TEMPLATES = {"mit": "Released under the MIT License", "long": "a b c d e f g h i j k", "one": "solo", "none": "--", "same": "k j i h g f e d"}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOW))


def brute_force(text, share):
    found, places = words(text), {}
    for phrase in license_scan.PHRASES:
        size = len(phrase.split())
        at = [k for k in range(len(found)) if found[k : k + size] == phrase.split()]
        places[phrase] = (len(at), at[0], at[-1]) if at else None
    blocks = set()
    for k, line in enumerate((text or "").split("\n")):
        for label, template in TEMPLATES.items():
            wanted = set(words(template))
            shared = len(wanted & set(words(line)))
            if wanted and 100 * shared >= share * len(wanted):
                blocks.add((k, label, shared / len(wanted)))
    base = {license_scan.PHRASES[p] for p, at in places.items() if at}
    score = 1.0 if base else max([b[2] for b in blocks], default=0.0)
    return len(found), list(places.values()), blocks, sorted(base), sorted(base | {b[1] for b in blocks}), score


def made_up():
    rng = random.Random(4)
    rows = [None, "", " \n", "CC BY cc by\ncc-by", "all rights reserved all rights  Reserved.", "cc byte", "é cc bÿ solo",
            "released under MIT license", "Released under the\nMIT License", "general public license" + "\n" * 3 + "ALL RIGHTS RESERVED"]
    pool = [*"abcdefghijklmnop", "cc", "by", "the", "mit", "license", "under", "released", "\n", "\n", ". "]
    rows += [" ".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(150)]
    return list(enumerate(rows))


@pytest.mark.parametrize("share", [50, 80, 100])
def test_scan_equals_word_sets(documents, share):
    rows = made_up()
    found = license_scan.scan_licenses(documents(rows), TEMPLATES, share=share).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        blocks = {tuple(b) for b in r["blocks"]}
        places = [p and tuple(p) for p in r["phrases"]]
        assert (r["n_words"], places, blocks, r["base_labels"], r["labels"], r["score"]) == brute_force(texts[r["doc_id"]], share)


def test_repeated_rows_stay_and_nothing_gives_nothing(documents):
    assert license_scan.scan_licenses(documents([(1, "solo"), (1, "solo")]), TEMPLATES).count() == 2
    assert license_scan.scan_licenses(documents([]), TEMPLATES).collect() == []
    assert license_scan.scan_licenses(documents([(1, "cc by")]), {}).first()["labels"] == ["cc-by"]
