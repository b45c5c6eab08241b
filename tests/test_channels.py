"""Channels over time, on made-up answers whose results can be read off."""

import datetime as dt
import json
import random
import time
from collections import Counter

from pyspark.sql import functions as F

from tunereach.operators import channels as cn

START = dt.datetime(2026, 3, 1)


def _hour(n):
    return START + dt.timedelta(hours=n)


def _iso(n):
    return _hour(n).isoformat() + "Z"


def test_gains_need_observations_on_both_sides(spark):
    """Views at hours 0, 20, 50 and 51; the unknown count between them is passed over."""
    seen = spark.createDataFrame([("a", _hour(h), v) for h, v in [(0, 100), (20, 130), (30, None), (50, 190), (51, 170)]],
                                 "channel_id string, observed_at timestamp, total_views long")
    uploads = spark.createDataFrame(
        [(f"v{h}", c, _hour(h), 0) for c, h in [("a", 10), ("a", 20), ("a", 41), ("a", 42), ("b", 21), (None, 22)]],
        "video_id string, channel_id string, published_at timestamp, music_track int")
    found = {r["video_id"]: (r["gain_before"], r["gain_after"]) for r in cn.gain_around_uploads(uploads, seen, 10).collect()}
    # at hour 41 the later look-up meets the last observation exactly, at hour 42 it lies beyond it
    assert found == {"v10": (0, 30), "v20": (30, 0), "v41": (0, 40), "v42": (0, None), "v21": (None, None), "v22": (None, None)}


def test_only_lists_that_reach_back_prove_a_removal(spark):
    def poll(hour, *videos, asked=2, channel="a"):
        items = [{"id": {"videoId": v}, "snippet": {"publishedAt": _iso(p) if p is not None else "soon"}} for v, p in videos]
        return channel, _hour(hour), json.dumps({"items": items, "pageInfo": {"resultsPerPage": asked}})

    old, gone, back, new, last = ("old", 1), ("gone", 2), ("back", 3), ("new", 30), ("last", 31)
    polls = [
        poll(4, back, gone), poll(5, gone, old),  # "back" is missing here, but listed again
        poll(6, back, gone), poll(28, back, old),  # the next day's list reaches beyond "gone"
        ("a", _hour(29), None), ("a", _hour(29), '{"error": {}}'),  # failed calls prove nothing
        poll(32, last, new),  # full, and too short to tell about older videos
        poll(60, last, ("undated", None), asked=None), poll(61, last, asked=2),  # fewer than asked for: the rest is gone
        poll(5, ("other", 1), asked=1, channel="b"), poll(9, asked=1, channel="b"),
    ]
    searches = spark.createDataFrame(polls + polls[:4], "channel_id string, observed_at timestamp, payload string")
    rows = cn.removed_videos(cn.listed_videos(searches)).collect()
    hours = {r["video_id"]: tuple((r[c] - START) // dt.timedelta(hours=1) for c in ("published_at", "last_seen", "missed_at"))
             for r in rows}
    assert hours == {"gone": (2, 6, 28), "back": (3, 28, 61), "old": (1, 28, 61), "new": (30, 32, 61), "other": (1, 5, 9)}
    assert len(rows) == 5
    assert cn.removed_videos(cn.listed_videos(searches.limit(0))).count() == 0


def test_songs_of_channels_with_similar_taste(spark):
    taste = {"a": ["x", "y"], "b": ["x", "y", "hit1"], "c": ["y", "hit2", "hit3"], "d": ["z", "hit4"], "e": ["hit1"]}
    uses = spark.createDataFrame([(c, t) for c, titles in taste.items() for t in titles], "channel_id string, title_nfc string")
    charting = spark.createDataFrame([(f"hit{k}",) for k in range(1, 6)], "title_nfc string")
    rows = cn.song_suggestions(uses, charting, 2).collect()
    # "d" shares nothing; "e" shares its only title with "b", which uses no other hit
    assert sorted(tuple(r) for r in rows) == [
        ("a", 1, "hit1", 2), ("a", 2, "hit2", 1), ("b", 1, "hit2", 1), ("b", 2, "hit3", 1), ("c", 1, "hit1", 1)]


def test_suggestions_equal_a_full_comparison_of_channels(spark):
    """Made-up tastes, with so few columns that most channels must be compared with all others, in many blocks."""
    draw = random.Random(5)
    taste = {f"c{k}": {f"t{int(40 * draw.random() ** 2)}" for _ in range(draw.randint(1, 12))} for k in range(60)}
    charting = {f"t{k}" for k in range(0, 45, 2)}
    expected = []
    for channel, own in taste.items():
        scores = Counter()
        for other in taste.values():
            scores.update({t: len(own & other) for t in other & charting - own})
        best = sorted((-score, t) for t, score in scores.items() if score)[:4]
        expected += [(channel, k, t, -score) for k, (score, t) in enumerate(best, 1)]
    uses = spark.createDataFrame([(c, t) for c, titles in taste.items() for t in titles], "channel_id string, title_nfc string")
    rows = cn.song_suggestions(uses, spark.createDataFrame([(t,) for t in charting], "title_nfc string"), 4, width=3).collect()
    assert sorted(tuple(r) for r in rows) == sorted(expected)


def test_suggestions_never_pair_all_titles_of_a_channel(spark):
    """Two made-up channels use 30,000 titles, 10,000 of them charting: 600 million pairs, which take minutes."""
    titles = spark.range(30_000).select(F.format_string("t%05d", "id").alias("title_nfc"))
    uses = (titles.withColumn("channel_id", F.explode(F.array(F.lit("a"), F.lit("b"))))
            .unionByName(spark.createDataFrame([("c", "t00000"), ("c", "t29999")], "channel_id string, title_nfc string")))
    start = time.monotonic()
    rows = cn.song_suggestions(uses, titles.filter("title_nfc < 't10000'"), 10).collect()
    assert sorted(tuple(r) for r in rows) == [("c", k, f"t{k:05d}", 4) for k in range(1, 11)]
    assert time.monotonic() - start < 90
