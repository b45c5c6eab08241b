"""File scans: CSV exports and JSON lines written by the test."""

import os

import pytest

from tunereach.schemas import CHART_COLUMNS
from tunereach.sources.files import read_chart_csv, read_chart_json

HEADER = ",".join(CHART_COLUMNS)


def _line(spotify_id, name, country='"US"', date='"2026-05-31"', rank="1", explicit="false", dance="0.5"):
    rest = [rank, "0", "0", country, date, "50", explicit, "1000", '"album"', '""', dance, "0.7", "1", "-5.5",
            "1", "0.1", "0.2", "0.3", "0.4", "0.5", "120.0", "4"]
    return ",".join([spotify_id, name, '"artist"'] + rest)


def test_csv_quotes_missing_values_and_line_numbers(spark, scratch):
    # Made-up exports: quoted names with commas and doubled quotes, NA and None as text, an unquoted null.
    os.makedirs(f"{scratch}/a/b")
    with open(f"{scratch}/a/b/export1.csv", "w") as f:
        f.write("\n".join([HEADER, _line('"s1"', '"say ""hi"", ok"'), _line('"s2"', '"NA"'),
                           _line('"s3"', '"None"'), _line('"s4"', ""), _line('"s5"', '""')]) + "\n")
    with open(f"{scratch}/a/export2.csv", "w") as f:
        f.write("\n".join([HEADER, _line('"t1"', '"x"', rank="", explicit="", dance="")]) + "\n")
    with open(f"{scratch}/a/notes.txt", "w") as f:
        f.write("not an export\n")
    rows = {(r["source_file"], r["line_no"]): r for r in read_chart_csv(spark, scratch).collect()}
    assert sorted(rows) == [("export1.csv", 2), ("export1.csv", 3), ("export1.csv", 4), ("export1.csv", 5),
                            ("export1.csv", 6), ("export2.csv", 2)]
    assert rows[("export1.csv", 2)]["name"] == 'say "hi", ok'
    assert rows[("export1.csv", 3)]["name"] == "NA" and rows[("export1.csv", 4)]["name"] == "None"
    assert rows[("export1.csv", 5)]["name"] is None and rows[("export1.csv", 6)]["name"] == ""
    t1 = rows[("export2.csv", 2)]
    assert t1["daily_rank"] is None and t1["is_explicit"] is None and t1["danceability"] is None
    assert rows[("export1.csv", 2)]["album_release_date"] == "" and rows[("export1.csv", 2)]["loudness"] == -5.5


def test_csv_scan_fails_without_exports(spark, scratch):
    with open(f"{scratch}/notes.txt", "w") as f:
        f.write("nothing\n")
    with pytest.raises(FileNotFoundError):
        read_chart_csv(spark, scratch)


def test_prepared_chart_json_broken_lines_become_nulls(spark, scratch):
    # Made-up chart lines, one deliberately broken and one with an extra key.
    with open(f"{scratch}/chart.ndjson", "w") as f:
        f.write('{"spotify_id": "a", "name": "x", "daily_rank": 3, "extra": 1}\n{oops\n{"spotify_id": "b"}\n')
    rows = {r["line"]: r for r in read_chart_json(spark, scratch).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1]["spotify_id"] == "a" and rows[1]["daily_rank"] == 3
    assert all(rows[2][c] is None for c in CHART_COLUMNS)
    assert rows[3]["spotify_id"] == "b"
