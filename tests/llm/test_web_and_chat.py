"""URL verdicts, conversations read back, and secrets. Urls, turns and credentials are made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from tunereach.llm import chat_format, secret_scan, url_filter


def test_rules_and_host_reputation(spark):
    outcomes = [("bad.shop.org", 1)] * 40 + [("good.shop.org", 0)] * 40 + [(f"h{k}.site{k}.net", 0) for k in range(60)]
    outcomes += [("once.new.net", 1), (None, 1), ("", 1), ("good.shop.org", None)]
    urls = ["http://BAD.shop.org/a", "http://once.new.net/", "http://good.shop.org/x?y", "x://sub.ads.com/en/1#a", "ads.com/en/", None,
            "http://badads.com/en/", "http://ads.com", "http://bad.shop.org/ok/1", "http://10.0.0.1:80/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "ads.com/en/"), ("allow", "org/ok/"), ("allow", "com/")]
    found = url_filter.judge_urls(pages, rules, spark.createDataFrame(outcomes, "host string, bad int"))
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert rows == {
        0: ("bad.shop.org", "/a", None, "block"), 1: ("once.new.net", "/", None, "allow"),
        2: ("good.shop.org", "/x", None, "allow"), 3: ("sub.ads.com", "/en/1", "ads.com/en/", "block"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("badads.com", "/en/", "com/", "allow"),
        7: ("ads.com", "", None, "allow"), 8: ("bad.shop.org", "/ok/1", "org/ok/", "allow"), 9: ("10.0.0.1:80", "/", None, "allow")}
    assert url_filter.judge_urls(pages, [], spark.createDataFrame([], "host string, bad int")).count() == len(urls)


@pytest.mark.parametrize(("bad_hosts", "blocked"), [
    ([], set()), (["a.one.net"], {"a.one.net"}), ([f"h{k}.one.net" for k in range(20)], {"a.one.net", "new.one.net"}),
    ([f"h{k}.d{k}.net" for k in range(200)], {"a.one.net", "new.one.net", "b.two.net"})])
def test_a_host_a_domain_or_a_suffix_shifts_a_verdict(spark, bad_hosts, blocked):
    """Made-up outcomes: pages of these hosts are bad, those of many hosts elsewhere are good."""
    outcomes = [(h, 1) for h in bad_hosts for _ in range(30)] + [(f"h{k}.d{k}.org", 0) for k in range(200) for _ in range(30)]
    hosts = ["a.one.net", "new.one.net", "b.two.net", "c.three.org"]
    pages = spark.createDataFrame([(k, f"http://{h}/") for k, h in enumerate(hosts)], "page_id long, url string")
    table = spark.createDataFrame(outcomes + [(h, None) for h in hosts], "host string, bad int")
    assert {r["host"] for r in url_filter.judge_urls(pages, [], table).collect() if r["verdict"] == "block"} == blocked


def test_conversations_round_trip(spark):
    rng = random.Random(8)
    marks = ["<|im_end|>\n", "<|im_start|>", "</s>", r"<\|im_end|>", "[INST]", r"[\\/INST]", "word ", "é🙂", "\n", "<", "\\"]
    rows = [(c, t, "system" if t == 0 and c % 2 else ["user", "assistant"][t % 2], "".join(rng.choices(marks, k=rng.randrange(60))))
            for c in range(12) for t in range(rng.randrange(1, 25))]
    rows += [(50, 0, None, None), (50, None, "assistant", "first"), (50, 3, "assistant", ""), (50, 4, "us\ner<|line_break|>\n", "x")]
    windows = chat_format.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3), budget=200, history=60)
    read = {r["conv_id"]: r for r in chat_format.read_conversations(windows).collect()}
    for c in {r[0] for r in rows}:
        turns = sorted((-1 if t is None else t, role or "", text or "") for k, t, role, text in rows if k == c)
        assert [(t["role"], t["text"]) for t in read[c]["turns"]] == [(role, text) for _, role, text in turns]
        assert read[c]["learned"] == "".join(text for _, role, text in turns if role == "assistant")
    later = windows.filter("window > 0").collect()
    assert later and all(w["text"].startswith("<|im_start|>system") for w in later if w["conv_id"] % 2)
    single = max(len(r[3] or "") for r in rows) * 2 / 4 + 12
    assert all(len(w["text"]) / 4 <= 200 + 2 * single for w in windows.collect())


def test_windows_keep_the_budget_in_any_script(spark):
    rows = [(1, t, ["user", "assistant"][t % 2], "漢字かな" * 8) for t in range(30)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_conversations(turns, budget=600, history=150).collect()
    assert len(windows) > 1 and all(len(w["text"].encode()) <= 600 for w in windows)
    assert chat_format.format_conversations(turns, budget=600, history=150, tokens=F.lit(10)).count() == 1


def test_secrets(documents):
    key = "q7ZpL2vXr9TbN4wKs8YdH3mGf6JcR1aE"
    text = f"é password = 'hunter22' AKIA{'A1' * 8} {'0af' * 8} token: abc, secret: token: abcdefg {key} Donaudampfschifffahrtsgesellschaft2 ok"
    (row,) = secret_scan.scan_secrets(documents([(1, text)])).collect()
    found = [(s["kind"], text[s["start"] : s["end"]]) for s in row["secrets"]]
    assert found == [("assign", "password = 'hunter22"), ("access", "AKIA" + "A1" * 8), ("hex", "0af" * 8), ("random", key)]
    assert [r["secrets"] for r in secret_scan.scan_secrets(documents([(1, None), (2, ""), (3, "plain words")])).collect()] == [[]] * 3


def test_most_random_keys_pass():
    rng = random.Random(6)
    letters = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    keys = ["".join(rng.choices(letters, k=40)) for _ in range(300)]
    assert sum(bool(secret_scan.random_strings(k, [])) for k in keys) >= 285
