"""Models: settings, fit quality against the mean, save/load round trip, what-if scoring laws."""

import glob

import pytest
from pyspark.sql import functions as F
from tunereach.ml import scoring as sc
from tunereach.plans import events, scoring, training
from tunereach.schemas import TARGETS


@pytest.fixture(scope="module")
def fitted(spark, small):
    return training.models_for(spark, small)


def test_chosen_equals_direct_scoring(spark, small, fitted):
    events_df = sc.scorable(events.classified_events(spark, small))
    scored = sc.score_direct(sc.score_actual(sc.score_scenarios(events_df, fitted)), fitted)
    bad = scored.filter(
        (F.col("predicted_views_chosen") != F.col("direct_views"))
        | (F.col("predicted_likes_chosen") != F.col("direct_likes"))
        | (F.col("predicted_comments_chosen") != F.col("direct_comments")))
    assert bad.count() == 0
    negative = scored.filter(F.least(*[F.col(c) for c in sc.SCENARIO_COLUMNS]) < 0)
    assert negative.count() == 0


def test_scored_table_has_one_row_per_video(spark, small, fitted):
    table = scoring.score_uploads(spark, small)
    assert table.columns == sc.SCORED_COLUMNS
    assert table.count() == table.select("video_id").distinct().count()


def test_holdout_error_beats_the_mean(spark, small):
    rows = training.model_holdout_error(spark, small).collect()
    assert sorted(r["target"] for r in rows) == sorted(TARGETS)
    total = training.training_features(spark, small).count()
    assert all(r["train_rows"] + r["test_rows"] == total and r["test_rows"] > 0 for r in rows)
    assert all(r["rmse"] < r["baseline_rmse"] for r in rows)


def _made_up_videos(spark, subscribers):
    """Made-up training rows: every mix of few feature values, five videos each."""
    rows = spark.range(3000).selectExpr(
        "cast(id as string) video_id", f"cast({subscribers} as long) total_subscribers", "cast(2024 + id % 2 as int) year",
        "cast(1 + id % 3 as int) month", "cast(1 + id % 5 as int) day_of_week", "cast(id % 3 as int) music_track")
    return rows.selectExpr("*", *[f"ln(1 + total_subscribers * (1 + music_track) + hash(id_{t}) % 7 + 7) label_{t}".replace(
        f"id_{t}", f"video_id, '{t}'") for t in ("views", "likes", "comments")])
