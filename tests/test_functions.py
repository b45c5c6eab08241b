"""Column helpers on edge cases: durations, instants, counters, Unicode forms."""

import datetime as dt

from tunereach.functions.counts import integer_text, to_count
from tunereach.functions.instants import calendar_features, format_instant, parse_date, parse_instant
from tunereach.functions.jsontext import json_artist
from tunereach.functions.text import fold, nfc


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_instants_and_calendar(spark):
    values = ["2025-01-19T10:00:00Z", "2024-12-31T23:30:15-02:00", "2026-03-01T00:00:00.5+00:00",
              "2026-02-30T00:00:00Z", "2026-03-01 00:00:00", "not a date", ""]
    df = spark.createDataFrame([(v,) for v in values], "s string").withColumn("ts", parse_instant("s"))
    rows = calendar_features(df, "ts").collect()
    assert rows[0]["day_of_week"] == 1 and rows[0]["year"] == 2025
    assert (rows[1]["year"], rows[1]["hour"], rows[1]["day_of_week"]) == (2025, 1, 4)
    assert rows[2]["ts"] == dt.datetime(2026, 3, 1, 0, 0, 0, 500000)
    assert [r["ts"] for r in rows[3:]] == [None] * 4


def test_format_instant_writes_utc_offset(spark):
    got = _one(spark, ["2025-01-19T10:00:00Z"], "s string", format_instant(parse_instant("s")))
    assert got == ["2025-01-19T10:00:00+00:00"]


def test_dates(spark):
    got = _one(spark, ["2026-05-31", "2026/05/30", "2026-02-30", "", None], "s string", parse_date("s"))
    assert got == [dt.date(2026, 5, 31), None, None, None, None]


def test_counters(spark):
    got = _one(spark, ["3000000000", "x", "n/a", None, "12345", "1.5", "99999999999999999999"], "s string",
               integer_text("s"))
    assert got == [3000000000, None, None, None, 12345, None, None]


def test_counts_are_rounded_and_floored(spark):
    import math

    got = _one(spark, [0.0, -1.0, None, math.log(2.5), math.log(1.4)], "p double", to_count("p"))
    assert got == [0, 0, None, 2, 0]


def test_nfc_keeps_case_and_spaces(spark):
    # Made-up titles: a decomposed e-acute, a trailing space and an upper-case copy.
    values = ["Café 7", "Café 7", "CAFÉ 7 ", "", None]
    got = _one(spark, values, "s string", nfc("s"))
    assert got == ["Café 7", "Café 7", "CAFÉ 7 ", "", None]
    folded = _one(spark, values, "s string", fold("s"))
    assert folded == ["café 7", "café 7", "café 7", "", None]


def test_json_artist(spark):
    # Made-up event texts, one of them deliberately broken.
    values = ['{"music_track": {"artist": "A"}}', '{"music_track": false}', '{oops', None,
              '{"music_track": {"artist": null}}']
    assert _one(spark, values, "s string", json_artist("s")) == ["A", None, None, None, None]
