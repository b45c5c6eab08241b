"""Decoding, cleaning and classifying topic records built by the test."""

import datetime as dt

import pytest

from tunereach.operators import events as ev
from tunereach.operators import music as mu

TOPIC = "kafka_partition int, kafka_offset long, kafka_ts timestamp, topic string, msg_key binary, value binary"
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)

# Made-up upload events: a composed and a decomposed title, a no-match, a failed lookup,
# junk values and a record captured twice.
VALUES = [
    '{"video_id":"v1","title":"Morning","description":"","published_at":"2026-03-01T10:00:00+00:00",'
    '"channel_info":{"channel_id":"ch1","channel_name":"Demo","total_subscribers":1200,"total_views":3000000000},'
    '"music_track":{"title":"Café 7","artist":"Artist 7"},"@version":"1"}',
    '{"video_id":"v2","published_at":"2026-03-01T11:00:00Z","channel_info":{"channel_id":"ch1",'
    '"total_subscribers":"n/a","total_views":"5"},"music_track":false}',
    '{"video_id":"v3","published_at":"2026-03-01T12:00:00Z","channel_info":{"channel_id":"ch1"},"music_track":null}',
    '{"video_id":"v4","published_at":"2026-03-01T12:00:00Z","music_track":{"title":"Café 7","artist":""}}',
    '{"video_id":"v5","published_at":"2026-03-01T12:00:00Z","music_track":{"title":"café 7","artist":"x"}}',
    '{oops', '', 'ping', '{"title":"no id","published_at":"2026-03-01T12:00:00Z"}',
    '{"video_id":"v6","published_at":"not a date"}',
    '{"video_id":"v1","published_at":"2026-03-01T10:00:00+00:00","channel_info":{"total_subscribers":1300},'
    '"music_track":{"title":"Other","artist":"A"}}',
]


@pytest.fixture()
def topic(spark):
    rows = [(0, i, T0 + dt.timedelta(minutes=i), "t", None, bytearray(v.encode())) for i, v in enumerate(VALUES)]
    rows.append(rows[0])
    return spark.createDataFrame(rows, TOPIC)


def test_decode_marks_only_non_objects_corrupt(topic):
    rows = {r["kafka_offset"]: r for r in ev.decode_messages(topic).collect()}
    assert len(rows) == len(VALUES)
    assert rows[0]["total_views"] == "3000000000" and rows[0]["music_title"] == "Café 7"
    assert rows[1]["music_title"] is None and rows[1]["corrupt"] is False
    assert [rows[i]["corrupt"] for i in (5, 6, 7)] == [True, True, True]


def test_clean_and_rejects_partition_positions(topic):
    decoded = ev.decode_topic(topic)
    clean = {r["kafka_offset"]: r for r in ev.clean_events(decoded).collect()}
    rejects = {r["kafka_offset"]: r["reason"] for r in ev.message_rejects(decoded).collect()}
    assert set(clean) | set(rejects) == set(range(len(VALUES))) and not set(clean) & set(rejects)
    assert rejects == {5: "not_json", 6: "not_json", 7: "not_json", 8: "missing_video_id", 9: "bad_published_at"}
    assert clean[0]["total_subscribers"] == 1200 and clean[0]["total_views"] == 3000000000
    assert clean[1]["total_subscribers"] is None and clean[1]["total_views"] == 5
    assert clean[0]["day_of_week"] == 1 and clean[0]["hour"] == 10


def test_categories_follow_nfc_title_and_artist_presence(spark, topic):
    clean = ev.clean_events(ev.decode_topic(topic))
    titles = spark.createDataFrame([("Café 7",), ("Café 7",), (None,)], "title_nfc string")
    cats = {r["kafka_offset"]: r["music_track"] for r in mu.music_categories(mu.classify_events(clean, titles)).collect()}
    assert cats[0] == 2
    assert cats[1] == 0 and cats[2] == 0
    assert cats[3] == 2
    assert cats[4] == 1
    assert len(cats) == 6


def test_empty_chart_has_no_charting_rows(spark, topic):
    clean = ev.clean_events(ev.decode_topic(topic))
    titles = spark.createDataFrame([], "title_nfc string")
    assert all(r["music_track"] != 2 for r in mu.classify_events(clean, titles).collect())


def test_winner_is_latest_delivery(spark, topic):
    clean = ev.clean_events(ev.decode_topic(topic))
    titles = spark.createDataFrame([("Café 7",)], "title_nfc string")
    counts = {r["music_track"]: r["videos"] for r in mu.category_counts(mu.classify_events(clean, titles)).collect()}
    # v1's later delivery carries "Other", so v1 counts as ordinary music.
    assert counts == {0: 2, 1: 2, 2: 1}
    dedupe = {r["video_id"]: r for r in ev.dedupe_events(ev.decode_topic(topic)).collect()}
    assert dedupe["v1"]["kafka_offset"] == 10 and dedupe["v1"]["deliveries"] == 2
    assert dedupe["v1"]["identical"] is False and dedupe["v2"]["identical"] is True


def test_late_events(spark):
    rows = [(0, 0, dt.datetime(2026, 3, 1, 11, 0, 1), "t", None,
             bytearray(b'{"video_id":"a","published_at":"2026-03-01T10:00:00Z"}')),
            (0, 1, dt.datetime(2026, 3, 1, 11, 0, 0), "t", None,
             bytearray(b'{"video_id":"b","published_at":"2026-03-01T10:00:00Z"}')),
            (0, 2, dt.datetime(2026, 3, 1, 9, 0, 0), "t", None,
             bytearray(b'{"video_id":"c","published_at":"2026-03-01T10:00:00Z"}'))]
    clean = ev.clean_events(ev.decode_topic(spark.createDataFrame(rows, TOPIC)))
    late = ev.late_events(clean, 3600).collect()
    assert [(r["video_id"], r["delay_seconds"]) for r in late] == [("a", 3601)]
