"""Music categories of upload events and the title audits built on them.

Category of an event: 0 when its track title or artist is missing (no
recognised music), 2 when the NFC title equals an NFC title of the prepared
chart, otherwise 1. The artist's value never matters beyond being present, and
a song with a charting title by another artist still counts as charting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunereach.functions.instants import utc_date
from tunereach.functions.text import fold, nfc
from tunereach.operators.events import DELIVERY_ORDER, winning_deliveries

CATEGORY_COLUMNS = ["kafka_partition", "kafka_offset", "video_id", "title_nfc", "artist_nfc", "music_track"]


def music_category(title_nfc: str = "title_nfc", artist_nfc: str = "artist_nfc",
                   charting: str = "charting"):
    """0 if title or artist is null, else 2 when the title charts, else 1 (an empty string is present)."""
    return (F.when(F.col(title_nfc).isNull() | F.col(artist_nfc).isNull(), F.lit(0))
            .when(F.coalesce(F.col(charting), F.lit(False)), F.lit(2))
            .otherwise(F.lit(1)))


def classify_events(clean: DataFrame, titles: DataFrame) -> DataFrame:
    """Clean events with ``title_nfc``, ``artist_nfc`` and ``music_track`` added.

    ``titles`` holds distinct ``title_nfc`` values of the chart; it is joined
    as a dimension, so duplicates in the chart never change the row count.
    """
    flags = titles.select("title_nfc").distinct().withColumn("charting", F.lit(True))
    events = clean.withColumns({"title_nfc": nfc("music_title"), "artist_nfc": nfc("music_artist")})
    joined = events.join(flags, "title_nfc", "left")
    return (joined.withColumn("music_track", music_category().cast("int")).drop("charting"))


def music_categories(classified: DataFrame) -> DataFrame:
    """The category of each clean event, keyed by position."""
    return classified.select(*CATEGORY_COLUMNS)


def winning_categories(classified: DataFrame, without: tuple[str, ...] = ()) -> DataFrame:
    """One row per video: the classified winning delivery.

    Columns named in ``without`` are left out before the shuffle; Spark can't
    prune what the aggregation packs together.
    """
    return winning_deliveries(classified, [c for c in classified.columns if c not in without])


def category_counts(classified: DataFrame) -> DataFrame:
    """Videos per category 0, 1, 2 (every category present), by each video's winning delivery."""
    winners = winning_deliveries(classified.select("video_id", *DELIVERY_ORDER, "music_track"))
    counts = winners.groupBy("music_track").agg(F.count(F.lit(1)).alias("videos"))
    spark = classified.sparkSession
    categories = spark.createDataFrame([(0,), (1,), (2,)], "music_track int")
    return (categories.join(F.broadcast(counts), "music_track", "left")
            .select("music_track", F.coalesce("videos", F.lit(0)).cast("long").alias("videos")))


def category_changes(latest: DataFrame, known: DataFrame | None) -> DataFrame:
    """By how many videos each category grows when ``latest`` winners replace the ``known`` ones of their videos."""
    order = F.struct(*DELIVERY_ORDER)
    gained = latest.select("video_id", order.alias("order"), "music_track")
    if known is None:
        changes = gained.select("music_track", F.lit(1).alias("change"))
    else:
        before = known.select("video_id", order.alias("old_order"), F.col("music_track").alias("old"))
        won = gained.join(before, "video_id", "left").filter("old_order is null or order > old_order")
        changes = won.select("music_track", F.lit(1).alias("change")).unionByName(
            won.filter("old is not null").select(F.col("old").alias("music_track"), F.lit(-1).alias("change")))
    return changes.groupBy("music_track").agg(F.sum("change").alias("change"))


def title_spellings(classified: DataFrame) -> DataFrame:
    """NFC titles that arrive in several raw spellings, with how many are not already NFC."""
    rows = classified.filter(F.col("title_nfc").isNotNull())
    return (rows.groupBy("title_nfc")
            .agg(F.countDistinct("music_title").alias("spellings"),
                 F.countDistinct(F.when(F.col("music_title") != F.col("title_nfc"), F.col("music_title")))
                 .alias("decomposed"),
                 F.countDistinct("video_id").alias("videos")))


def near_miss_titles(classified: DataFrame, titles: DataFrame) -> DataFrame:
    """Ordinary-music titles equal to a chart title once case and outer spaces are ignored."""
    chart_folds = (titles.select("title_nfc").distinct()
                   .groupBy(fold("title_nfc").alias("folded"))
                   .agg(F.count(F.lit(1)).alias("chart_titles")))
    ordinary = (classified.filter(F.col("music_track") == 1)
                .groupBy("title_nfc").agg(F.countDistinct("video_id").alias("videos")))
    with_fold = ordinary.withColumn("folded", fold("title_nfc"))
    return (with_fold.join(chart_folds, "folded")
            .select("title_nfc", "videos", "chart_titles"))


def _used_tracks(clean: DataFrame) -> DataFrame:
    """Per video, from its winning delivery: UTC publish day, ``title_nfc`` and the artist as delivered."""
    winners = winning_deliveries(clean.select("video_id", *DELIVERY_ORDER, "published_at", "music_title", "music_artist"))
    return winners.select("video_id", utc_date("published_at").alias("day"), nfc("music_title").alias("title_nfc"),
                          "music_artist")


def category_at_publish(clean: DataFrame, daily_titles: DataFrame) -> DataFrame:
    """Each video's category by the chart of its own publish day; ``daily_titles`` holds (day, title_nfc)."""
    charting = daily_titles.select("day", "title_nfc").distinct().withColumn("charting", F.lit(True))
    return (_used_tracks(clean).join(charting, ["day", "title_nfc"], "left")
            .select("video_id", "day", "title_nfc", music_category(artist_nfc="music_artist").cast("int").alias("music_track")))


def track_adoption(clean: DataFrame, first_charted: DataFrame) -> DataFrame:
    """Per charted title that videos use: whether they used it before it charted or followed the chart.

    Videos are counted per title and day before the join, so a hit is a few rows there.
    """
    used = (_used_tracks(clean).filter(F.col("title_nfc").isNotNull() & F.col("music_artist").isNotNull())
            .groupBy("title_nfc", "day").agg(F.count(F.lit(1)).alias("videos")))
    before = F.when(F.col("day") < F.col("first_charted"), F.col("videos")).otherwise(0)
    return (used.join(first_charted, "title_nfc").groupBy("title_nfc", "first_charted")
            .agg(F.min("day").alias("first_used"), F.sum(before).alias("videos_before"),
                 F.sum(F.col("videos") - before).alias("videos_since"))
            .select("title_nfc", "first_charted", "first_used",
                    F.datediff("first_charted", "first_used").alias("lead_days"), "videos_before", "videos_since"))
