"""Scoring jobs: what-if predictions for every upload event and the scored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunereach.ml import scoring as sc
from tunereach.operators.events import POSITION
from tunereach.operators.music import winning_categories
from tunereach.plans.events import classified_events, clean_topic
from tunereach.plans.training import models_for
from tunereach.session import scratch_path


def score_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Every clean delivery with known subscribers scored under no, ordinary and charting music."""
    scored = sc.score_scenarios(sc.scorable(clean_topic(spark, root)), models_for(spark, root))
    return scored.select(*POSITION, "video_id", *sc.SCENARIO_COLUMNS)


def chosen_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The predictions of the scenario matching each delivery's real music category."""
    events = sc.scorable(classified_events(spark, root))
    scored = sc.score_actual(sc.score_scenarios(events, models_for(spark, root)))
    return scored.select(*POSITION, "video_id", "music_track", *sc.CHOSEN_COLUMNS)


#: Long texts that no report reads.
TEXTS = ("title", "description")


def scored_table(spark: SparkSession, root: str, without: tuple[str, ...] = ()) -> DataFrame:
    """One scored row per video, from its winning delivery, with the delivery's position."""
    winners = winning_categories(classified_events(spark, root, distinct=False), without)
    return sc.scored_uploads(winners, models_for(spark, root))


def held_back(winners: DataFrame) -> DataFrame:
    """Winning deliveries that lack a model feature, with the reason."""
    return sc.unscorable(winners).select("video_id", *POSITION, F.lit("missing_feature").alias("reason"))


def write_scored_uploads(spark: SparkSession, root: str, out: str, rejects: str) -> None:
    """Score each video's winning delivery into ``out``, one row per video; those lacking a feature go to ``rejects``."""
    winners = winning_categories(classified_events(spark, root, distinct=False)).persist()
    try:
        sc.scored_uploads(winners, models_for(spark, root)).select(*sc.SCORED_COLUMNS).write.parquet(out)
        held_back(winners).write.parquet(rejects)
    finally:
        winners.unpersist()


def score_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The scored table: per video, 9 scenario and 3 chosen predictions of views, likes and comments."""
    out = scratch_path(spark, "scored-uploads")
    write_scored_uploads(spark, root, out, scratch_path(spark, "score-rejects"))
    return spark.read.parquet(out)


def score_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Videos whose winning delivery lacks a model feature, held back from scoring."""
    return held_back(winning_categories(classified_events(spark, root, distinct=False), TEXTS))

