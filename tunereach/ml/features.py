"""Training rows: quarantine, features and log labels.

Features, in the order the models read them: channel subscribers, year, month
and weekday (1 = Sunday) of the publish time in UTC, and the music category,
all as ordered numbers (no indexer, as the category is an ordinal 0 < 1 < 2).
Labels are ln(1 + count) of views, likes and comments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunereach.functions.counts import log_count
from tunereach.functions.instants import calendar_features, parse_instant, utc_date

FEATURE_COLUMNS = ["video_id", "total_subscribers", "year", "month", "day_of_week", "music_track",
                   "label_views", "label_likes", "label_comments"]
COUNT_COLUMNS = {"views": "video_nviews", "likes": "video_nlikes", "comments": "video_ncomments"}


def _bad_count(column: str):
    return F.col(column).isNull() | (F.col(column) < 0)


def with_reject_reason(videos: DataFrame) -> DataFrame:
    """Adds ``published_ts`` and ``reason``, the first failed check (null when the row can train)."""
    published = parse_instant("published_at")
    reason = (F.when(published.isNull(), F.lit("bad_published_at"))
              .when(F.col("channel_info").isNull() | F.col("channel_info.total_subscribers").isNull(),
                    F.lit("missing_subscribers"))
              .when(F.col("music_track").isNull(), F.lit("missing_music_track"))
              .when(_bad_count("video_nviews"), F.lit("bad_views"))
              .when(_bad_count("video_nlikes"), F.lit("bad_likes"))
              .when(_bad_count("video_ncomments"), F.lit("bad_comments")))
    return videos.withColumns({"published_ts": published, "reason": reason})


def training_rejects(videos: DataFrame) -> DataFrame:
    """Labelled videos that cannot train, with the reason; repeated rows stay repeated."""
    return (with_reject_reason(videos).filter(F.col("reason").isNotNull())
            .select("video_id", "collected_at", "reason"))


def training_rows(videos: DataFrame) -> DataFrame:
    """Rows that can train, with features, labels, channel, collection time and the parsed publish time ``published_ts``."""
    ok = with_reject_reason(videos).filter(F.col("reason").isNull())
    feats = calendar_features(ok.withColumn("total_subscribers", F.col("channel_info.total_subscribers")),
                              "published_ts", with_time=False)
    labels = {f"label_{t}": log_count(c) for t, c in COUNT_COLUMNS.items()}
    return feats.withColumns(labels).select(
        *FEATURE_COLUMNS, F.col("channel_info.channel_id").alias("channel_id"), "collected_at", "published_ts")


def training_features(videos: DataFrame) -> DataFrame:
    """Model features and log labels of every row that can train."""
    return training_rows(videos).select(*FEATURE_COLUMNS)


def observed_reach_by_category(features: DataFrame) -> DataFrame:
    """Mean observed log views, likes and comments per music category (an association only)."""
    return (features.groupBy("music_track")
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.avg("label_views").alias("mean_log_views"),
                 F.avg("label_likes").alias("mean_log_likes"),
                 F.avg("label_comments").alias("mean_log_comments")))


def music_lift_within_channels(rows: DataFrame) -> DataFrame:
    """How much better a channel's videos with music did than its own without, on the log scale.

    Always six rows: ordinary (1) and charting music (2) by target. Each channel
    with videos of both kinds gives one difference of means, and all channels
    weigh the same. An association, not an effect.
    """
    means = (rows.filter("channel_id is not null and music_track in (0, 1, 2)").groupBy("channel_id", "music_track")
             .agg(*[F.avg(f"label_{t}").alias(t) for t in COUNT_COLUMNS]))
    channels = means.groupBy("channel_id").agg(*[
        F.max(F.when(F.col("music_track") == k, F.col(t))).alias(f"{t}_{k}") for t in COUNT_COLUMNS for k in (0, 1, 2)])

    def pairs(difference: Callable[[str, int], Column]) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(k).cast("long").alias("music_track"), F.lit(t).alias("target"),
                                           difference(t, k).alias("difference")) for k in (1, 2) for t in COUNT_COLUMNS]))

    every = rows.sparkSession.range(1).select(pairs(lambda t, k: F.lit(None).cast("double")))
    found = every.unionByName(channels.select(pairs(lambda t, k: F.col(f"{t}_{k}") - F.col(f"{t}_0"))))
    n = F.count("difference")
    return found.groupBy("music_track", "target").agg(
        n.alias("channels"), F.avg("difference").alias("lift"),
        F.when(n > 1, F.stddev_samp("difference") / F.sqrt(n)).alias("std_error"))


def _value_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """How often each value of the compared features occurs; subscribers count by powers of ten."""
    size = F.when(F.col("total_subscribers") < 10, 0).otherwise(F.length(F.col("total_subscribers").cast("string")) - 1)
    values = {"day_of_week": F.col("day_of_week"), "music_track": F.col("music_track"), "total_subscribers": size}
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), v.cast("long").alias("value")) for f, v in values.items()])
    return rows.select(*keys, F.inline(pairs)).groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def feature_drift_monthly(uploads: DataFrame, training: DataFrame) -> DataFrame:
    """Per publish month and feature, the share of each value among the uploads and among the training rows."""
    seen = _value_counts(uploads.withColumn("month", F.trunc(utc_date("published_at"), "month")), ["month"])
    taught = _value_counts(training, []).withColumnRenamed("n", "taught")
    months = seen.groupBy("month", "feature").agg(F.sum("n").alias("month_rows"))
    known = taught.groupBy("feature").agg(F.sum("taught").alias("taught_rows"))
    expected = months.join(taught, "feature").select("month", "feature", "value", F.lit(0).cast("long").alias("n"))
    values = seen.unionByName(expected).groupBy("month", "feature", "value").agg(F.sum("n").alias("uploads"))
    return (values.join(months, ["month", "feature"]).join(known, "feature", "left").join(taught, ["feature", "value"], "left")
            .select("month", "feature", "value", "uploads", (F.col("uploads") / F.col("month_rows")).alias("upload_share"),
                    F.when(F.col("taught_rows").isNotNull(), F.coalesce("taught", F.lit(0)) / F.col("taught_rows"))
                    .alias("training_share")))
