"""Jobs over stored channel, search, detail and recognition answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunereach.operators import ingest as ig
from tunereach.plans.settings import DAILY_QUOTA, MONITOR_START, NEWEST_PER_CHANNEL, SEARCH_UNITS
from tunereach.sources.tables import CHANNELS, DETAILS, POLLS, RECOGNITIONS, SEARCHES, read_table


def channel_counters(spark: SparkSession, root: str) -> DataFrame:
    """Name, subscriber and view counts from every stored channel answer."""
    return ig.channel_counters(read_table(spark, root, CHANNELS))


def latest_channel_counters(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's most recent counters."""
    return ig.latest_channel_counters(channel_counters(spark, root))


def subscriber_growth(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers at each channel's first and last observation, and the gain."""
    return ig.subscriber_growth(channel_counters(spark, root))


def search_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every video seen in channel searches, with snippet, publish time and first sighting."""
    return ig.search_uploads(read_table(spark, root, SEARCHES))


def latest_per_channel(spark: SparkSession, root: str) -> DataFrame:
    """The three newest videos of each channel."""
    return ig.latest_per_channel(search_uploads(spark, root), NEWEST_PER_CHANNEL)


def detection_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long after publishing each channel's videos were first seen by a poll."""
    return ig.detection_latency(search_uploads(spark, root))


def new_uploads(spark: SparkSession, root: str) -> DataFrame:
    """A channel's newest video each time it changes between polls after monitoring began."""
    return ig.new_uploads(ig.counted_polls(read_table(spark, root, SEARCHES), MONITOR_START))


def video_durations(spark: SparkSession, root: str) -> DataFrame:
    """Seconds of every stored details answer and whether it makes a Short."""
    return ig.video_durations(read_table(spark, root, DETAILS))


def short_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos whose latest known duration makes them Shorts."""
    return ig.short_videos(video_durations(spark, root))


def shorts_share_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: videos, those with known duration, Shorts and their share."""
    return ig.shorts_share_by_channel(search_uploads(spark, root), video_durations(spark, root))


def recognition_calls(spark: SparkSession, root: str) -> DataFrame:
    return ig.recognition_outcomes_per_call(read_table(spark, root, RECOGNITIONS))


def recognitions(spark: SparkSession, root: str) -> DataFrame:
    """One music outcome per video: matched track, no match, or error."""
    return ig.recognitions(recognition_calls(spark, root)).drop("requested_at")


def recognition_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of recognition outcomes and the match rate."""
    return ig.recognition_outcomes(ig.recognitions(recognition_calls(spark, root)))


def enrich_uploads(spark: SparkSession, root: str) -> DataFrame:
    """New Shorts of known channels with counters, duration and recognised music."""
    return ig.enrich_uploads(search_uploads(spark, root), latest_channel_counters(spark, root),
                             short_videos(spark, root), recognitions(spark, root), MONITOR_START)


def upload_gate_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per publish day, uploads seen and how many pass each ingest gate in turn."""
    return ig.upload_gate_funnel(search_uploads(spark, root), latest_channel_counters(spark, root),
                                 short_videos(spark, root), recognitions(spark, root), MONITOR_START)


def upload_events(spark: SparkSession, root: str) -> DataFrame:
    """The wire event (JSON text) of every new Short, keyed by video id."""
    return ig.assemble_events(enrich_uploads(spark, root))


def api_quota_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how much of the video platform's API quota the stored calls used, and how many failed."""
    return ig.api_quota_daily(read_table(spark, root, SEARCHES), read_table(spark, root, DETAILS),
                              [read_table(spark, root, CHANNELS), read_table(spark, root, POLLS)], SEARCH_UNITS, DAILY_QUOTA)
