"""Chart preparation and validation rules on lines built by the test."""

import datetime as dt

from tunereach.operators import charts as ch
from tunereach.schemas import CHART_LINE_COLUMNS

AS_OF = dt.date(2026, 5, 31)


def _lines(spark, rows):
    full = []
    for r in rows:
        values = dict.fromkeys(CHART_LINE_COLUMNS)
        values.update(r)
        full.append(tuple(values[c] for c in CHART_LINE_COLUMNS))
    ddl = ("spotify_id string, name string, artists string, daily_rank int, daily_movement int, weekly_movement int, "
           "country string, snapshot_date string, popularity int, is_explicit boolean, duration_ms int, "
           "album_name string, album_release_date string, danceability float, energy float, key int, loudness float, "
           "mode int, speechiness float, acousticness float, instrumentalness float, liveness float, valence float, "
           "tempo float, time_signature int, source_file string, line_no long")
    return spark.createDataFrame(full, ddl)


def test_filters_run_before_first_line_per_track(spark):
    lines = _lines(spark, [
        dict(spotify_id="s1", name="A", country="JP", snapshot_date="2026-05-31", source_file="f", line_no=2),
        dict(spotify_id="s1", name="A", country="US", snapshot_date="2026-05-31", source_file="f", line_no=3),
        dict(spotify_id="s2", name="B", country="us", snapshot_date="2026-05-31", source_file="f", line_no=4),
        dict(spotify_id="s3", name="C", country=None, snapshot_date="2026-05-31", source_file="f", line_no=5),
        dict(spotify_id="s4", name="D", country="IT", snapshot_date="2026-06-01", source_file="f", line_no=6),
        dict(spotify_id="s5", name="E", country="IT", snapshot_date="2026-05-30", source_file="f", line_no=7),
        dict(spotify_id="s6", name="F", country="IT", snapshot_date="2026-05-29", source_file="f", line_no=8),
        dict(spotify_id="s7", name="G", country="IT", snapshot_date="2026/05/30", source_file="f", line_no=9),
        dict(spotify_id="s5", name="E2", country="IT", snapshot_date="2026-05-31", source_file="e", line_no=90),
    ])
    got = {r["spotify_id"]: (r["country"], r["line_no"], r["name"])
           for r in ch.prepare_chart(lines, AS_OF, 2).collect()}
    assert got == {"s1": ("US", 3, "A"), "s5": ("IT", 90, "E2")}


def test_rejects_report_first_failed_check(spark):
    lines = _lines(spark, [
        dict(spotify_id="", country="xx", snapshot_date="bad", source_file="f", line_no=2),
        dict(spotify_id="s", country="us", snapshot_date="2026-02-30", source_file="f", line_no=3),
        dict(spotify_id="s", country="us", snapshot_date="2026-02-28", source_file="f", line_no=4),
        dict(spotify_id="s", country="ZZ", snapshot_date="2026-02-28", source_file="f", line_no=5),
    ])
    got = {r["line_no"]: r["reason"] for r in ch.chart_rejects(lines).collect()}
    assert got == {2: "missing_id", 3: "bad_date", 4: "bad_country"}


def test_viral_titles_join_spellings(spark):
    # Made-up titles: composed and decomposed spellings of one title.
    prepared = _lines(spark, [dict(spotify_id="a", name="Café"), dict(spotify_id="b", name="Café"),
                              dict(spotify_id="c", name=None), dict(spotify_id="d", name="")])
    got = {r["title_nfc"]: r["tracks"] for r in ch.viral_titles(prepared).collect()}
    assert got == {"Café": 2, "": 1}
