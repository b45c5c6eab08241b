"""Reports over a small scored table with results worked out by hand."""

import datetime as dt
import os

import pytest
from tunereach.plans import reports, scoring

TARGETS = ["views", "likes", "comments"]


@pytest.fixture(scope="module")
def scored(spark):
    """Four made-up videos: (id, channel, publish hour, category, title, views under no, ordinary, charting music)."""
    rows = []
    for video, channel, day, category, title, views in [
            ("v1", "a", 1, 0, None, (10, 20, 40)), ("v2", "a", 1, 2, "Hit", (100, 150, 400)),
            ("v3", "a", 2, 1, "Tune", (0, 5, 6)), ("v4", None, 2, 2, "Hit", (0, 0, 8))]:
        predictions = [v // k for k in (1, 10, 100) for v in views]
        chosen = [predictions[3 * k + category] for k in range(3)]
        rows.append((video, channel, dt.datetime(2026, 3, day, 12), 1000 + day, 5000, title, category, *predictions, *chosen))
    names = [f"predicted_{t}_{s}" for t in TARGETS for s in ("no_music", "music_base", "music_top")]
    names += [f"predicted_{t}_chosen" for t in TARGETS]
    return spark.createDataFrame(rows, "video_id string, channel_id string, published_at timestamp, total_subscribers long, "
                                       "total_views long, music_track_title_normalized string, music_track int, "
                                       + ", ".join(f"{n} long" for n in names))


def _views(rows):
    return {r[0]: tuple(r[2:]) for r in rows if r["target"] == "views"}


@pytest.mark.parametrize("job", [
    reports.charting_share_daily, reports.channel_music_mix, reports.uploads_by_weekday_hour, reports.top_ordinary_titles,
    reports.viral_track_usage, scoring.score_rejects])
def test_long_texts_are_not_shuffled(spark, job):
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    plan = job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    packed = [line for line in plan.splitlines() if "max(struct(" in line]
    assert packed and not any("description" in line for line in packed)
