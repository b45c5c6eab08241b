"""Jobs over the upload topic (and, for categories, the prepared chart)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunereach.operators import charts as ch
from tunereach.operators import events as ev
from tunereach.operators import music as mu
from tunereach.plans.charts import prepared_chart
from tunereach.plans.settings import LATE_AFTER_SECONDS
from tunereach.session import scratch_path
from tunereach.sources.tables import TOPIC, read_table


def topic(spark: SparkSession, root: str) -> DataFrame:
    """The stored topic records."""
    return read_table(spark, root, TOPIC)


def decoded_topic(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    return ev.decode_topic(topic(spark, root), distinct)


def clean_topic(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    return ev.clean_events(decoded_topic(spark, root, distinct))


def classified_events(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Clean events with their normalised title, artist and music category.

    Jobs that keep one row per video pass ``distinct=False``: records captured
    twice are then collapsed by the per-video aggregation itself.
    """
    titles = ch.chart_titles(prepared_chart(spark, root))
    return mu.classify_events(clean_topic(spark, root, distinct), titles)


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record's event fields as text, with undecodable records marked corrupt."""
    return ev.decode_messages(topic(spark, root))


def write_clean_events(spark: SparkSession, root: str, out: str, rejects: str) -> None:
    """Decode the topic once; write clean events to ``out`` and unusable records, with the reason, to ``rejects``."""
    decoded = decoded_topic(spark, root).persist()
    try:
        ev.clean_events(decoded).write.parquet(out)
        ev.message_rejects(decoded).write.parquet(rejects)
    finally:
        decoded.unpersist()


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed, flat upload events with calendar fields, written as a table beside one of unusable records."""
    out = scratch_path(spark, "clean-events")
    write_clean_events(spark, root, out, scratch_path(spark, "clean-rejects"))
    return spark.read.parquet(out)


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot become clean events, with reason and raw text."""
    return ev.message_rejects(decoded_topic(spark, root))


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Winning delivery per video and how often, and how identically, it was delivered."""
    return ev.dedupe_events(decoded_topic(spark, root, distinct=False))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that reached the topic more than an hour after publishing."""
    return ev.late_events(clean_topic(spark, root), LATE_AFTER_SECONDS)


def track_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artist read directly from each record's JSON text."""
    return ev.track_artists(topic(spark, root))


def music_categories(spark: SparkSession, root: str) -> DataFrame:
    """No music (0), ordinary music (1) or charting song (2) for every clean event."""
    return mu.music_categories(classified_events(spark, root))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Videos per music category, each video counted once by its winning delivery."""
    return mu.category_counts(classified_events(spark, root, distinct=False))


def title_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Track titles arriving in several Unicode spellings of one NFC form."""
    return mu.title_spellings(classified_events(spark, root))


def near_miss_titles(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary-music titles that differ from a chart title only by case or outer spaces."""
    titles = ch.chart_titles(prepared_chart(spark, root))
    return mu.near_miss_titles(classified_events(spark, root), titles)
