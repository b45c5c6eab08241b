"""Report jobs: music mix over winning deliveries, reach over the scored table, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunereach.functions.instants import utc_date
from tunereach.ml.features import feature_drift_monthly as feature_drift
from tunereach.ml.scoring import scorable
from tunereach.operators import charts as ch
from tunereach.operators import music as mu
from tunereach.operators import reports as rp
from tunereach.operators.music import winning_categories
from tunereach.plans.charts import chart_lines
from tunereach.plans.charts import viral_titles as viral_title_set
from tunereach.plans.events import classified_events, clean_topic
from tunereach.plans.scoring import TEXTS, scored_table
from tunereach.plans.settings import CHART_DAYS, TOP_CHANNELS, TOP_TITLES
from tunereach.plans.training import training_features


def winners(spark: SparkSession, root: str) -> DataFrame:
    """One classified row per video: its winning delivery, without long texts."""
    return winning_categories(classified_events(spark, root, distinct=False), TEXTS)


def charting_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of uploaded videos using a charting song, ordinary music or none."""
    return rp.charting_share_daily(winners(spark, root))


def channel_music_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: uploads by music category and the charting share."""
    return rp.channel_music_mix(winners(spark, root))


def uploads_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Uploads and charting share by weekday and hour of publishing."""
    return rp.uploads_by_weekday_hour(winners(spark, root))


def top_ordinary_titles(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most used recognised titles that are not on the chart."""
    return rp.top_ordinary_titles(winners(spark, root), TOP_TITLES)


def viral_track_usage(spark: SparkSession, root: str) -> DataFrame:
    """Videos and channels using each charting title."""
    return rp.viral_track_usage(viral_title_set(spark, root), winners(spark, root))


def scenario_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and target: predicted reach under each scenario and the gains over none."""
    return rp.scenario_uplift(scored_table(spark, root, TEXTS), ["channel_id"])


def scenario_uplift_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per publish day and target: predicted reach under each scenario and the gains over none."""
    scored = scored_table(spark, root, TEXTS).withColumn("day", utc_date("published_at"))
    return rp.scenario_uplift(scored, ["day"])


def music_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per category: videos, mean chosen prediction and mean gain over no music."""
    return rp.music_impact(scored_table(spark, root, TEXTS))


def music_impact_by_track(spark: SparkSession, root: str) -> DataFrame:
    """Per recognised title: videos, whether it charts, mean predicted views and gain."""
    return rp.music_impact_by_track(scored_table(spark, root, TEXTS))


def channel_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and publish day: uploads, predicted reach and latest counters."""
    return rp.channel_timeline(scored_table(spark, root, TEXTS))


def top_channels_by_reach(spark: SparkSession, root: str) -> DataFrame:
    """The ten channels with the most predicted views."""
    return rp.top_channels_by_reach(scored_table(spark, root, TEXTS), TOP_CHANNELS)


def prediction_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of chosen predicted views per category."""
    return rp.prediction_quantiles(scored_table(spark, root, TEXTS))


def distinct_tracks_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct recognised titles per publish day."""
    return rp.distinct_titles_per_day(classified_events(spark, root))


def heavy_hitter_tracks_approx(spark: SparkSession, root: str) -> DataFrame:
    """Titles used by at least 1% of deliveries with a title, with their counts."""
    return rp.heavy_hitter_titles(classified_events(spark, root))


def delivery_lag_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery delay per day of append."""
    return rp.delivery_lag_quantiles(clean_topic(spark, root))


def feature_drift_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Model features of each month's scored uploads against those of the training rows."""
    return feature_drift(scorable(winners(spark, root)), training_features(spark, root))


def category_at_publish(spark: SparkSession, root: str) -> DataFrame:
    """Each video's music category by the chart of its own publish day."""
    return mu.category_at_publish(clean_topic(spark, root, distinct=False), ch.daily_titles(chart_lines(spark, root), CHART_DAYS))


def track_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Per charted title, whether videos used it before it charted or followed the chart."""
    return mu.track_adoption(clean_topic(spark, root, distinct=False), ch.first_charted(chart_lines(spark, root)))
