"""Stored answers turned into channels, uploads, durations and recognitions, on rows built by the test."""

import datetime as dt
import json

from tunereach.operators import ingest as ig

START = "2026-03-01T00:00:00Z"


def _t(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def _search(video, published="2026-03-02T00:00:00Z"):
    return json.dumps({"items": [{"id": {"videoId": video}, "snippet": {"publishedAt": published, "title": video}}]})


def test_new_uploads_emit_changes_only(spark):
    # Made-up search answers of one channel, including a failed poll and an old video.
    rows = [("c", _t(2), _search("A")), ("c", _t(3), _search("A")), ("c", _t(3, 5), None),
            ("c", _t(4), _search("B")), ("c", _t(4, 1), _search("old", "2026-02-01T00:00:00Z")),
            ("c", _t(6), _search("A")), ("c", _t(6), _search("A")), ("d", _t(5), '{"items": []}')]
    searches = spark.createDataFrame(rows, "channel_id string, observed_at timestamp, payload string")
    got = [(r["observed_at"], r["video_id"]) for r in ig.new_uploads(ig.counted_polls(searches, START)).orderBy("observed_at").collect()]
    assert got == [(_t(2), "A"), (_t(4), "B"), (_t(6), "A")]


def test_channel_counts_missing_is_zero_and_junk_is_null(spark):
    # Made-up channel answers: hidden subscribers, a junk count, no items, no body, a broken body.
    payloads = [
        json.dumps({"items": [{"snippet": {"title": "n"}, "statistics": {"viewCount": "10"}}]}),
        json.dumps({"items": [{"snippet": {"title": "n"}, "statistics": {"viewCount": "x", "subscriberCount": "7"}}]}),
        json.dumps({"items": []}), None, "{oops",
    ]
    rows = [("c", _t(i + 1), p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "channel_id string, observed_at timestamp, payload string")
    got = [(r["total_subscribers"], r["total_views"]) for r in ig.channel_counters(df).orderBy("observed_at").collect()]
    assert got == [(0, 10), (7, None)]


def test_latest_channel_counters_break_ties(spark):
    rows = [("c", _t(1), "b", 5, 1), ("c", _t(2), "b", 5, 1), ("c", _t(2), "a", 5, 1), ("c", _t(2), "z", 4, 9)]
    df = spark.createDataFrame(rows, "channel_id string, observed_at timestamp, channel_name string, "
                                     "total_subscribers long, total_views long")
    (row,) = ig.latest_channel_counters(df).collect()
    assert (row["observed_at"], row["channel_name"]) == (_t(2), "a")


def test_recognition_outcomes(spark):
    # Made-up recognition answers.
    rows = [("v1", _t(1), json.dumps({"status": "success", "result": {"title": "T", "artist": "A"}})),
            ("v2", _t(1), json.dumps({"status": "success", "result": None})),
            ("v3", _t(1), None),
            ("v4", _t(1), json.dumps({"status": "error", "error": {"error_code": 1}})),
            ("v5", _t(1), None), ("v5", _t(2), json.dumps({"status": "success", "result": {"title": "x"}})),
            ("v6", _t(1), "{oops")]
    df = spark.createDataFrame(rows, "video_id string, requested_at timestamp, payload string")
    got = {r["video_id"]: (r["music_status"], r["title"])
           for r in ig.recognitions(ig.recognition_outcomes_per_call(df)).collect()}
    assert got == {"v1": ("matched", "T"), "v2": ("no_match", None), "v3": ("error", None),
                   "v4": ("no_match", None), "v5": ("matched", "x"), "v6": ("error", None)}


def test_events_carry_false_or_null_music(spark):
    # Made-up enriched uploads, one per music outcome.
    rows = [("v1", "c", "n", 1, 3000000000, "t", "", _t(2), 30, "matched", "T", "A", None, None),
            ("v2", "c", "n", 1, 2, "t", "", _t(2), 30, "no_match", None, None, None, None),
            ("v3", "c", "n", 1, 2, "t", "", _t(2), 30, "error", None, None, None, None)]
    ddl = ("video_id string, channel_id string, channel_name string, total_subscribers long, total_views long, "
           "title string, description string, published_at timestamp, seconds long, music_status string, "
           "music_title string, music_artist string, music_album string, music_release_date string")
    events = {r["video_id"]: json.loads(r["event"]) for r in ig.assemble_events(spark.createDataFrame(rows, ddl)).collect()}
    assert events["v1"]["music_track"] == {"title": "T", "artist": "A", "album": None, "release_date": None}
    assert events["v1"]["channel_info"]["total_views"] == 3000000000
    assert events["v1"]["published_at"] == "2026-03-02T00:00:00+00:00"
    assert events["v2"]["music_track"] is False and events["v3"]["music_track"] is None


def test_relay_fields_are_dropped(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([('{"a":1,"host":"h","@version":"1","b":{"c":[1,2]}}',), ("[1]",)], "t string")
    got = [r[0] for r in df.select(ig.drop_relay_fields(F.col("t"))).collect()]
    assert json.loads(got[0]) == {"a": 1, "b": {"c": [1, 2]}} and got[1] is None
