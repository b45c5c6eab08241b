"""Jobs that look at channels over time: views around uploads, removed videos, songs and days to try."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunereach.ml import scoring as sc
from tunereach.operators import channels as cn
from tunereach.operators import ingest as ig
from tunereach.plans.charts import viral_titles
from tunereach.plans.ingest import latest_channel_counters
from tunereach.plans.reports import winners
from tunereach.plans.settings import GAIN_HOURS, PLAN_MONTH, PLAN_YEAR, SUGGESTIONS
from tunereach.plans.training import models_for
from tunereach.session import scratch_path
from tunereach.sources.tables import POLLS, SEARCHES, read_table


def _stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, so that they are derived once."""
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def channel_gain_after_upload(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the views its channel gained in the week before and the week after, by observed counters.

    Two answers for one channel and instant count as the one with more
    subscribers, then more views. An association, not an effect.
    """
    uploads = winners(spark, root).select("video_id", "channel_id", "published_at", "music_track")
    counts = F.max(F.struct("total_subscribers", "total_views"))
    observations = (ig.channel_counters(read_table(spark, root, POLLS)).groupBy("channel_id", "observed_at")
                    .agg(counts.alias("counts")).select("channel_id", "observed_at", "counts.total_views"))
    return cn.gain_around_uploads(_stored(spark, uploads, "uploads"), _stored(spark, observations, "observations"), GAIN_HOURS)


def removed_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos that were taken down after a search had found them, with when they were last seen and first missed."""
    return cn.removed_videos(_stored(spark, cn.listed_videos(read_table(spark, root, SEARCHES)), "listed-videos"))


def song_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Ten charting songs for each channel that channels with similar taste use and it does not."""
    uses = winners(spark, root).filter("music_track in (1, 2) and channel_id is not null").select("channel_id", "title_nfc").distinct()
    return cn.song_suggestions(_stored(spark, uses, "used-titles"), viral_titles(spark, root).select("title_nfc"), SUGGESTIONS)


def publishing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's weekdays and kinds of music for the next month, ranked by predicted views."""
    return sc.publishing_plan(latest_channel_counters(spark, root), models_for(spark, root), PLAN_YEAR, PLAN_MONTH)
