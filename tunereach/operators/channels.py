"""What becomes of a channel's views and videos, and which songs it could try next.

The jobs read their inputs several times, so callers pass stored tables rather
than plans that parse JSON anew each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunereach.functions.instants import parse_instant, utc_date
from tunereach.functions.jsontext import parse_object, with_parsed
from tunereach.session import shared_dir

LISTING = ("struct<items: array<struct<id: struct<videoId: string>, snippet: struct<publishedAt: string>>>, "
           "pageInfo: struct<resultsPerPage: string>>")
LONG_MIN = -2 ** 63
HOUR_MICROS = 3_600_000_000
COLUMNS = 90  # Spark compiles steps over rows of up to 100 columns


# -- views around uploads -------------------------------------------------------

def gain_around_uploads(uploads: DataFrame, observations: DataFrame, hours: int) -> DataFrame:
    """Views that a channel gained in the ``hours`` before and after each upload.

    ``uploads`` has one row per video with ``video_id``, ``channel_id``,
    ``published_at`` and ``music_track``; ``observations`` has ``channel_id``,
    ``observed_at`` and ``total_views``. The views at an instant are those of
    the latest observation up to it. They are unknown (null) before the first
    observation and after the last one, and so are gains that need them.

    Uploads and observations share one timeline, looked up within a channel's
    day; a day's first look-ups take what earlier days left behind. So a hot
    channel spreads over its days.
    """
    step = F.lit(hours * HOUR_MICROS)  # interval arithmetic would follow the session's summer time
    at = F.unix_micros("published_at")
    asked = uploads.select("video_id", "channel_id", "published_at", "music_track",
                           F.posexplode(F.array(at - step, at, at + step)).alias("part", "at"))
    known = (observations.filter(F.col("total_views").isNotNull())
             .select("channel_id", F.unix_micros("observed_at").alias("at"), "total_views"))
    line = known.unionByName(asked, allowMissingColumns=True).withColumn("day", utc_date(F.timestamp_micros("at")))
    in_day = Window.partitionBy("channel_id", "day").orderBy("at", F.col("part").isNotNull())
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked_up = (line.withColumn("views", F.last("total_views", ignorenulls=True).over(so_far))
                 .filter(F.col("part").isNotNull()).drop("total_views"))
    observed = F.when(F.col("total_views").isNotNull(), F.col("at"))
    days = line.groupBy("channel_id", "day").agg(F.max_by("total_views", observed).alias("left_behind"),
                                                 F.max(observed).alias("last_at"))
    by_day = Window.partitionBy("channel_id").orderBy("day")
    days = days.select("channel_id", "day", F.max("last_at").over(Window.partitionBy("channel_id")).alias("end"),
                       F.last("left_behind", ignorenulls=True)
                       .over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    values = looked_up.join(days, ["channel_id", "day"], "left").withColumn(
        "views", F.when(F.col("at") <= F.col("end"), F.coalesce("views", "carried")))
    before, then, after = (F.max(F.when(F.col("part") == k, F.col("views"))) for k in range(3))
    return (values.groupBy("video_id", "channel_id", "published_at", "music_track")
            .agg((then - before).alias("gain_before"), (after - then).alias("gain_after")))


# -- videos taken down ------------------------------------------------------------

def listed_videos(searches: DataFrame) -> DataFrame:
    """What each answered search of a channel's newest videos says: the videos listed, and how far back the list reaches.

    ``reaches`` is the publish time (microseconds) of the oldest video in the
    list. A list shorter than asked for holds all of the channel's videos, so
    it reaches back without end. Failed calls are left out.
    """
    answers = with_parsed(searches, "b", parse_object("payload", LISTING)).filter(F.col("b.items").isNotNull())
    videos = F.transform("b.items", lambda i: F.struct(
        i["id"]["videoId"].alias("video_id"), F.unix_micros(parse_instant(i["snippet"]["publishedAt"])).alias("published")))
    short = F.size("b.items") < F.col("b.pageInfo.resultsPerPage").try_cast("long")
    return (answers.select("channel_id", "observed_at", videos.alias("videos"), short.alias("short"))
            .withColumn("reaches", F.when(F.col("short"), F.lit(LONG_MIN)).otherwise(F.array_min("videos.published")))
            .drop("short"))


def removed_videos(listed: DataFrame) -> DataFrame:
    """Videos missing from a later list of their channel that reaches back beyond them.

    ``listed`` comes from :func:`listed_videos`. A video that is listed again
    counts only if it is missed after that. The first list that misses a video
    is searched for in two steps: by day, over one small array of days per
    channel, then among the lists of at most two days. So a video never meets
    all lists of its channel.
    """
    items = listed.select("channel_id", "observed_at", F.inline("videos")).filter(F.col("video_id").isNotNull())
    videos = (items.groupBy("channel_id", "video_id")
              .agg(F.min("published").alias("published"), F.max("observed_at").alias("last_seen"))
              .filter(F.col("published").isNotNull()))
    lists = (listed.filter(F.col("reaches").isNotNull()).groupBy("channel_id", "observed_at").agg(F.min("reaches").alias("reaches"))
             .withColumn("day", utc_date("observed_at")))
    days = lists.groupBy("channel_id", "day").agg(F.min("reaches").alias("reaches"))
    days = days.groupBy("channel_id").agg(F.sort_array(F.collect_list(F.struct("day", "reaches"))).alias("days"))
    # the day of the last sighting may have missed the video only before it, hence two days
    missed = F.filter("days", lambda d: (d["day"] >= utc_date("last_seen")) & (d["reaches"] < F.col("published")))
    suspects = videos.join(days, "channel_id").select(
        "channel_id", "video_id", "published", "last_seen", F.explode(F.slice(missed, 1, 2)["day"]).alias("day"))
    return (suspects.join(lists, ["channel_id", "day"])
            .filter((F.col("observed_at") > F.col("last_seen")) & (F.col("reaches") < F.col("published")))
            .groupBy("channel_id", "video_id", F.timestamp_micros("published").alias("published_at"), "last_seen")
            .agg(F.min("observed_at").alias("missed_at")))


# -- songs to try --------------------------------------------------------------------

def _flags(rows: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Per ``keys``, a column for each ``place`` below ``width``: how many rows hold it."""
    return rows.groupBy(*keys).agg(*[F.count_if(F.col("place") == k).alias(f"at_{k}") for k in range(width)])


def _sums(width: int) -> list[Column]:
    return [F.coalesce(F.sum(f"at_{k}"), F.lit(0)).alias(f"at_{k}") for k in range(width)]


def _scores(width: int) -> Column:
    """The columns of :func:`_flags` as rows of ``place`` and ``score``."""
    return F.inline(F.array(*[F.struct(F.lit(k).alias("place"), F.col(f"at_{k}").alias("score")) for k in range(width)]))


def song_suggestions(uses: DataFrame, charting: DataFrame, n: int, width: int = COLUMNS) -> DataFrame:
    """The ``n`` charting titles that channels with similar taste use and a channel does not, best first.

    ``uses`` has distinct ``channel_id`` and ``title_nfc``, ``charting`` distinct
    ``title_nfc``. A title's score adds up, over the channels that use it, how many
    titles they share with the channel. Ties go to the title that comes first by
    code points.

    Every channel gets scores for the ``width`` most used charting titles, a column
    for each, so that work grows with ``uses``. Two titles never share more channels
    than the rarer one has, which bounds the scores of all other titles. Only
    channels where one of those could be among the best are compared with all others.
    """
    spark = uses.sparkSession
    users = uses.groupBy("title_nfc").agg(F.count(F.lit(1)).alias("users"))
    taste = uses.join(users.filter("users > 1"), "title_nfc")
    top = users.join(charting, "title_nfc").orderBy(F.desc("users"), "title_nfc").limit(width + 1).collect()
    most_left = top[width]["users"] if len(top) > width else 0
    popular = F.broadcast(spark.createDataFrame([(k, r["title_nfc"]) for k, r in enumerate(top[:width])], "place int, title_nfc string"))

    together = taste.join(_flags(uses.join(popular, "title_nfc"), ["channel_id"], width), "channel_id").groupBy("title_nfc").agg(*_sums(width))
    shared_dir(spark)
    scored = (taste.join(together, "title_nfc", "left").groupBy("channel_id")
              .agg(F.sum(F.least("users", F.lit(most_left))).alias("bound"), *_sums(width)).checkpoint())
    found = (scored.select("channel_id", _scores(width)).filter("score > 0").join(popular, "place")
             .select("channel_id", "title_nfc", "score").join(uses, ["channel_id", "title_nfc"], "left_anti"))
    rank = F.row_number().over(Window.partitionBy("channel_id").orderBy(F.desc("score"), "title_nfc"))
    if most_left:
        last = found.withColumn("rank", rank).filter(F.col("rank") == n).select("channel_id", F.col("score").alias("least"))
        unsure = (scored.select("channel_id", "bound").join(last, "channel_id", "left")
                  .select("channel_id", "bound", F.coalesce("least", F.lit(1)).alias("least")).filter("bound >= least"))
        rest = uses.join(charting, "title_nfc").join(popular, "title_nfc", "left_anti")
        found = found.unionByName(_compared(unsure.drop("bound").checkpoint(), taste, rest, width)
                                  .join(uses, ["channel_id", "title_nfc"], "left_anti"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= n).select("channel_id", "rank", "title_nfc", "score")


def _compared(wanted: DataFrame, taste: DataFrame, hits: DataFrame, width: int) -> DataFrame:
    """Scores, from ``least`` up, of the titles in ``hits`` for the ``wanted`` channels, compared with all others.

    ``width`` channels at a time share a block, with a column for each.
    """
    group = F.pmod(F.xxhash64("channel_id"), F.lit(wanted.count() // (8 * width) + 1))
    number = F.row_number().over(Window.partitionBy("group").orderBy("channel_id")) - 1
    wanted = (wanted.withColumn("group", group).withColumn("number", number)
              .select("channel_id", "least", F.struct("group", F.floor(F.col("number") / width).alias("part")).alias("block"),
                      (F.col("number") % width).alias("place")))
    own = _flags(wanted.join(taste, "channel_id"), ["block", "title_nfc"], width)
    alike = own.join(taste, "title_nfc").groupBy("block", "channel_id").agg(*_sums(width))
    scored = alike.join(hits, "channel_id").groupBy("block", "title_nfc").agg(*_sums(width))
    return (scored.select("block", "title_nfc", _scores(width)).filter("score > 0").join(wanted, ["block", "place"])
            .filter("score >= least").select("channel_id", "title_nfc", "score"))
