"""Stored video-platform and recognition answers turned into upload events.

Each stored answer is a row holding its request key and the JSON body. The
jobs here parse the bodies with fixed schemas, pick the newest observation per
key, detect new uploads per channel, gate them (monitoring start, known channel,
Short duration), attach the recognised music and assemble the wire event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunereach.functions.counts import integer_text
from tunereach.functions.durations import duration_seconds, is_short
from tunereach.functions.instants import format_instant, parse_instant, utc_date, whole_seconds_between
from tunereach.functions.jsontext import parse_object, with_parsed, without_keys
from tunereach.operators.events import latest_by
from tunereach.schemas import (
    DETAIL_PAYLOAD_SCHEMA, RECOGNITION_PAYLOAD_SCHEMA, RELAY_FIELDS, SEARCH_PAYLOAD_SCHEMA,
)

STATS_SCHEMA = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("snippet", T.StructType([T.StructField("title", T.StringType())])),
        T.StructField("statistics", T.MapType(T.StringType(), T.StringType())),
    ]))),
])


def _body(payload: str, schema: T.StructType) -> Column:
    """Parsed body when the payload is a JSON object, else null."""
    return parse_object(payload, schema.simpleString())


def _first_item(body: Column) -> Column:
    return F.get(body["items"], 0)


def _nonempty_items(body: Column) -> Column:
    return F.coalesce(F.size(body["items"]) > 0, F.lit(False))


# -- channels ---------------------------------------------------------------

def _channel_count(stats: Column, key: str) -> Column:
    """A missing count reads as 0; a present one must be a decimal integer, else null."""
    return F.when(F.coalesce(F.map_contains_key(stats, key), F.lit(False)),
                  integer_text(F.element_at(stats, F.lit(key)))).otherwise(F.lit(0).cast("long"))


def channel_counters(channels: DataFrame) -> DataFrame:
    """Channel name, subscribers and total views from every channel answer with items."""
    parsed = with_parsed(channels, "b", _body("payload", STATS_SCHEMA)).filter(_nonempty_items(F.col("b")))
    item = _first_item(F.col("b"))
    stats = item["statistics"]
    return parsed.select(
        "channel_id", "observed_at",
        item["snippet"]["title"].alias("channel_name"),
        _channel_count(stats, "subscriberCount").alias("total_subscribers"),
        _channel_count(stats, "viewCount").alias("total_views"),
    )


CHANNEL_COLUMNS = ["channel_id", "observed_at", "channel_name", "total_subscribers", "total_views"]
LONG_MAX = 2 ** 63 - 1


def latest_channel_counters(counters: DataFrame) -> DataFrame:
    """Per channel, its most recent observation.

    Ties on ``observed_at`` go to more subscribers, then more views, then the
    smaller name. The order is total, so the result does not depend on how
    observations were batched.
    """
    return smallest_by(counters.withColumn("k", channel_order_key()), ["channel_id"], "k", CHANNEL_COLUMNS)


def channel_order_key() -> Column:
    """Sort key whose smallest value is the observation to keep for a channel.

    Later observation first, then more subscribers, then more views, then the
    smaller name (a null count or name loses).
    """
    return F.struct(
        (-F.unix_micros("observed_at")).alias("a"),
        F.coalesce(-F.col("total_subscribers"), F.lit(LONG_MAX)).alias("s"),
        F.coalesce(-F.col("total_views"), F.lit(LONG_MAX)).alias("v"),
        F.col("channel_name").isNull().alias("n0"),
        F.col("channel_name").alias("n"),
    )


def smallest_by(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Per key, the row with the smallest ``order`` value (a struct sorts field by field)."""
    payload = [c for c in columns if c not in keys]
    best = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def subscriber_growth(counters: DataFrame) -> DataFrame:
    """Per channel, subscribers at the first and last observation and the gain between them."""
    rows = counters.filter(F.col("total_subscribers").isNotNull())
    first = F.min(F.struct("observed_at", "total_subscribers"))
    last = F.max(F.struct("observed_at", "total_subscribers"))
    return (rows.groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("observations"), first.alias("f"), last.alias("l"))
            .select("channel_id", "observations",
                    F.col("f.observed_at").alias("first_at"), F.col("l.observed_at").alias("last_at"),
                    F.col("f.total_subscribers").alias("first_subscribers"),
                    F.col("l.total_subscribers").alias("last_subscribers"),
                    (F.col("l.total_subscribers") - F.col("f.total_subscribers")).alias("gain")))


# -- searches ---------------------------------------------------------------

def search_items(searches: DataFrame) -> DataFrame:
    """Every item of every search answer, one row per (poll, item).

    A poll stored twice yields its items twice; the per-video aggregation
    counts distinct polls and takes minima, so repeats change nothing and no
    shuffle of the payload text is needed to remove them.
    """
    body = _body("payload", SEARCH_PAYLOAD_SCHEMA)
    items = searches.select("channel_id", "observed_at", F.explode(body["items"]).alias("it"))
    return (items.select(
        "channel_id", "observed_at",
        F.col("it.id.videoId").alias("video_id"),
        F.col("it.snippet.title").alias("title"),
        F.col("it.snippet.description").alias("description"),
        F.col("it.snippet.publishedAt").alias("published_text"))
        .filter(F.col("video_id").isNotNull()))


def search_uploads(searches: DataFrame) -> DataFrame:
    """Every video seen in the searches, with the snippet of its earliest poll and first sighting."""
    items = search_items(searches)
    # Earliest poll wins; ties on the smaller title, then description.
    first = F.min(F.struct("observed_at", "title", "description", "channel_id", "published_text"))
    polls = F.countDistinct("channel_id", "observed_at")
    agg = (items.groupBy("video_id")
           .agg(first.alias("f"), polls.alias("polls")))
    return agg.select(
        "video_id", F.col("f.channel_id").alias("channel_id"),
        F.col("f.title").alias("title"), F.col("f.description").alias("description"),
        parse_instant(F.col("f.published_text")).alias("published_at"),
        F.col("f.observed_at").alias("first_seen"), "polls")


def latest_per_channel(uploads: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` newest videos of each channel by publish time (ties: smaller id), ranked 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a channel with many videos ships only k rows per task.
    """
    w = Window.partitionBy("channel_id").orderBy(F.col("published_at").desc(), F.col("video_id").asc())
    return (uploads.filter(F.col("published_at").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("channel_id", F.col("rank").cast("int").alias("rank"), "video_id", "published_at"))


def detection_latency(uploads: DataFrame) -> DataFrame:
    """Per channel: videos, lower-median and largest lag from publishing to first sighting.

    The lower median is exact: videos are first counted per (channel, lag),
    combined in each task before the shuffle, and a running count over each
    channel's distinct lags finds the first lag reaching position
    ceil(videos / 2). A hot channel therefore sorts its distinct lags, not its
    videos.
    """
    lagged = (uploads.filter(F.col("published_at").isNotNull())
              .select("channel_id", whole_seconds_between("published_at", "first_seen").alias("lag")))
    per_lag = lagged.groupBy("channel_id", "lag").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("channel_id").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("channel_id")
    ranked = (per_lag.withColumn("upto", F.sum("n").over(running))
              .withColumn("videos", F.sum("n").over(whole)))
    return (ranked.groupBy("channel_id")
            .agg(F.max("videos").cast("long").alias("videos"),
                 F.min(F.when(F.col("upto") >= F.ceil(F.col("videos") / 2), F.col("lag"))).alias("median_lag"),
                 F.max("lag").alias("max_lag")))


def poll_heads(searches: DataFrame) -> DataFrame:
    """Per distinct poll with items: the newest video (items[0]) and its publish time.

    The order among polls of a channel is (observed_at, payload text). A poll
    stored twice sits next to its copy in that order and names the same
    video, so it never emits twice; no deduplication is needed.
    """
    heads = (with_parsed(searches, "b", _body("payload", SEARCH_PAYLOAD_SCHEMA))
             .filter(_nonempty_items(F.col("b"))))
    head = _first_item(F.col("b"))
    return heads.select(
        "channel_id", "observed_at", "payload",
        head["id"]["videoId"].alias("video_id"),
        parse_instant(head["snippet"]["publishedAt"]).alias("published_at"))


def with_previous(rows: DataFrame, order: list[str], value: Column, backwards: bool = False) -> DataFrame:
    """Add ``previous``: ``value`` (a struct) of the row before in its channel by ``order``; null for the first.

    ``rows`` has ``channel_id`` and ``day``, and days follow ``order``. Rows are
    compared within a channel's day, and each day's first row takes its
    predecessor from a small table of the days' last values, so a hot channel
    spreads over its days. Both come from the same shuffle.
    """
    def sort(columns: list[str]) -> list[Column]:
        return [F.desc(c) if backwards else F.asc(c) for c in columns]

    in_day = Window.partitionBy("channel_id", "day").orderBy(*sort(order))
    rows = rows.withColumn("_value", value).withColumns({
        "_before": F.lag("_value").over(in_day), "_last": F.lead(F.lit(True)).over(in_day).isNull()})
    by_day = Window.partitionBy("channel_id").orderBy(*sort(["day"]))
    carried = rows.filter("_last").select("channel_id", "day", F.lag("_value").over(by_day).alias("_carried"))
    return (rows.join(carried, ["channel_id", "day"], "left").withColumn("previous", F.coalesce("_before", "_carried"))
            .drop("_value", "_before", "_last", "_carried"))


def counter_history(observations: DataFrame) -> DataFrame:
    """Per channel, a row for each change of its counters, with the period in which they held.

    ``observations`` has one row per ``channel_id`` and ``observed_at``. A null
    count equals a null one.
    """
    counts = F.struct("total_subscribers", "total_views")
    rows = with_previous(observations.withColumn("day", utc_date("observed_at")), ["observed_at"], counts)
    changes = rows.filter(F.col("previous").isNull() | ~F.col("previous").eqNullSafe(counts)).drop("previous")
    return with_previous(changes, ["observed_at"], F.struct("observed_at"), backwards=True).select(
        "channel_id", F.col("observed_at").alias("valid_from"), F.col("previous.observed_at").alias("valid_to"),
        "total_subscribers", "total_views")


def _calls(answers: DataFrame, kind: str) -> DataFrame:
    """One row per API call; a call stored twice counts once, compared by a digest of its answer."""
    answered = parse_object("payload", "struct<items: array<string>>")["items"].isNotNull()
    keys = [c for c in answers.columns if c not in ("payload", "stored_at")]
    return (answers.select(*keys, F.sha2("payload", 256).alias("digest"), (~answered).alias("failed")).distinct()
            .select(utc_date("observed_at").alias("day"), F.lit(kind).alias("kind"), "failed"))


def api_quota_daily(searches: DataFrame, details: DataFrame, channels: list[DataFrame], search_units: int,
                    quota: int) -> DataFrame:
    """Per UTC day: API calls by kind, failed calls, units used and whether they exceed the daily quota.

    A search costs ``search_units``, any other call one unit, failed or not. A
    call has failed when its answer is not a JSON object with an array of items.
    """
    calls = _calls(searches, "searches").unionByName(_calls(details, "details"))
    for answers in channels:
        calls = calls.unionByName(_calls(answers, "channels"))
    counts = [F.count_if(F.col("kind") == k).alias(k) for k in ("searches", "details", "channels")]
    units = F.col("searches") * search_units + F.col("details") + F.col("channels")
    return (calls.groupBy("day").agg(*counts, F.count_if("failed").alias("failed"))
            .withColumn("units", units).withColumn("over_quota", F.col("units") > quota))


def counted_polls(searches: DataFrame, start: str) -> DataFrame:
    """Polls whose newest video was published after ``start``; the others change nothing."""
    return poll_heads(searches).filter(F.col("published_at") > F.lit(start).try_cast("timestamp"))


def new_uploads(counted: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Emit a channel's newest video whenever it differs from the previous counted poll's.

    So ``A,A,B,A`` gives ``A,B,A``. ``last`` has the ``video_id`` of each
    channel's last poll before these, if there was any.
    """
    rows = with_previous(counted.withColumn("day", utc_date("observed_at")), ["observed_at", "payload"], F.struct("video_id"))
    before = F.col("previous.video_id")
    if last is not None:
        rows = rows.join(last.select("channel_id", F.col("video_id").alias("_last")), "channel_id", "left")
        before = F.when(F.col("previous").isNull(), F.col("_last")).otherwise(before)
    return (rows.filter(before.isNull() | (before != F.col("video_id")))
            .select("channel_id", "observed_at", "video_id", "published_at"))


# -- details ------------------------------------------------------------------

def video_durations(details: DataFrame) -> DataFrame:
    """Seconds of each details answer's first item and whether that makes a Short."""
    parsed = with_parsed(details, "b", _body("payload", DETAIL_PAYLOAD_SCHEMA)).filter(_nonempty_items(F.col("b")))
    duration = _first_item(F.col("b"))["contentDetails"]["duration"]
    seconds = duration_seconds(duration)
    return parsed.select("video_id", "observed_at", duration.alias("duration"),
                         seconds.alias("seconds"), is_short(seconds).alias("is_short"))


def latest_durations(durations: DataFrame) -> DataFrame:
    """Per video, its latest details row (ties: smaller seconds, nulls last)."""
    key = F.struct((-F.unix_micros("observed_at")).alias("a"),
                   F.col("seconds").isNull().alias("null_last"), F.col("seconds").alias("s"))
    return smallest_by(durations.withColumn("k", key), ["video_id"], "k", ["video_id", "seconds", "is_short"])


def short_videos(durations: DataFrame) -> DataFrame:
    """Videos whose latest known duration makes them Shorts, with that duration."""
    return latest_durations(durations).filter(F.col("is_short")).select("video_id", "seconds")


def shorts_share_by_channel(uploads: DataFrame, durations: DataFrame) -> DataFrame:
    """Per channel: its videos, those with a known duration, its Shorts and their share."""
    latest = latest_durations(durations)
    joined = uploads.select("channel_id", "video_id").join(latest, "video_id", "left")
    with_duration = F.sum(F.when(F.col("seconds").isNotNull(), 1).otherwise(0))
    shorts = F.sum(F.when(F.coalesce(F.col("is_short"), F.lit(False)), 1).otherwise(0))
    return (joined.groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("videos"), with_duration.cast("long").alias("with_duration"),
                 shorts.cast("long").alias("shorts"))
            .withColumn("short_share", F.try_divide(F.col("shorts").cast("double"), F.col("with_duration"))))


# -- recognitions -------------------------------------------------------------

def recognition_outcomes_per_call(recognitions: DataFrame) -> DataFrame:
    """Each recognition call's outcome: matched, no_match or error, with the track when matched."""
    body = _body("payload", RECOGNITION_PAYLOAD_SCHEMA)
    valid = body.isNotNull()
    result_obj = F.when(valid, F.json_object_keys(F.get_json_object("payload", "$.result")))
    matched = valid & (body["status"] == "success") & F.coalesce(F.size(result_obj) > 0, F.lit(False))
    status = (F.when(matched, F.lit("matched"))
              .when(valid, F.lit("no_match"))
              .otherwise(F.lit("error")))
    return recognitions.select(
        "video_id", "requested_at", status.alias("music_status"),
        *[F.when(matched, body["result"][f]).alias(f) for f in ("title", "artist", "album", "release_date")])


def recognitions(calls: DataFrame) -> DataFrame:
    """One music outcome per video: its latest call (ties: matched, then no_match, then error)."""
    rank = F.when(F.col("music_status") == "matched", 2).when(F.col("music_status") == "no_match", 1).otherwise(0)
    ranked = calls.withColumn("k", F.struct(F.col("requested_at").alias("a"), rank.alias("r")))
    cols = ["k", "requested_at", "music_status", "title", "artist", "album", "release_date"]
    return latest_by(ranked, ["video_id"], ["k"], cols).drop("k")


def recognition_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per UTC day of the deciding call: videos matched, not matched and failed, and the match rate."""
    day = utc_date("requested_at")
    counts = {s: F.sum(F.when(F.col("music_status") == s, 1).otherwise(0)).cast("long")
              for s in ("matched", "no_match", "error")}
    return (outcomes.groupBy(day.alias("day"))
            .agg(*[c.alias(s) for s, c in counts.items()])
            .withColumn("match_rate", F.col("matched") / (F.col("matched") + F.col("no_match") + F.col("error"))))


# -- uploads ------------------------------------------------------------------

ENRICHED_COLUMNS = [
    "video_id", "channel_id", "channel_name", "total_subscribers", "total_views", "title", "description",
    "published_at", "seconds", "music_status", "music_title", "music_artist", "music_album", "music_release_date",
]


def published_after(df: DataFrame, start: str, column: str = "published_at") -> DataFrame:
    """Rows published strictly after ``start``."""
    return df.filter(F.col(column) > F.lit(start).try_cast("timestamp"))


def enrich_uploads(uploads: DataFrame, channels: DataFrame, shorts: DataFrame, music: DataFrame,
                   start: str) -> DataFrame:
    """New uploads of known channels that are Shorts, with counters, duration and recognised music.

    Every right side is unique on its key, so the joins never multiply rows;
    a missing recognition is an error outcome.
    """
    new = published_after(uploads, start).select("video_id", "channel_id", "title", "description", "published_at")
    chan = channels.select("channel_id", "channel_name", "total_subscribers", "total_views")
    rec = music.select("video_id", "music_status",
                       F.col("title").alias("music_title"), F.col("artist").alias("music_artist"),
                       F.col("album").alias("music_album"), F.col("release_date").alias("music_release_date"))
    joined = (new.join(chan, "channel_id")
              .join(shorts.select("video_id", "seconds"), "video_id", "inner")
              .join(rec, "video_id", "left")
              .withColumn("music_status", F.coalesce(F.col("music_status"), F.lit("error"))))
    return joined.select(*ENRICHED_COLUMNS)


def upload_gate_funnel(uploads: DataFrame, channels: DataFrame, shorts: DataFrame, music: DataFrame,
                       start: str) -> DataFrame:
    """Per UTC publish day, how many seen uploads pass each ingest gate in turn.

    Gates, in order: published after ``start``, from a channel with known
    counters, a Short by its latest duration, and recognised music. Each count
    includes only videos that passed every earlier gate. One pass: the
    dimensions are joined as flags and summed per day.
    """
    known = channels.select("channel_id").distinct().withColumn("_known", F.lit(True))
    short = shorts.select("video_id").withColumn("_short", F.lit(True))
    matched = music.filter(F.col("music_status") == "matched").select("video_id").withColumn("_matched", F.lit(True))
    flags = (uploads.select("video_id", "channel_id", "published_at").join(known, "channel_id", "left")
             .join(short, "video_id", "left").join(matched, "video_id", "left"))
    after = F.coalesce(F.col("published_at") > F.lit(start).try_cast("timestamp"), F.lit(False))
    gates = [after, F.coalesce(F.col("_known"), F.lit(False)), F.coalesce(F.col("_short"), F.lit(False)),
             F.coalesce(F.col("_matched"), F.lit(False))]
    names = ["after_start", "known_channel", "shorts", "recognised"]
    passed, sums = None, []
    for name, gate in zip(names, gates):
        passed = gate if passed is None else passed & gate
        sums.append(F.sum(F.when(passed, 1).otherwise(0)).cast("long").alias(name))
    return (flags.groupBy(utc_date("published_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("seen"), *sums))


def assemble_events(enriched: DataFrame) -> DataFrame:
    """The wire event of each upload as JSON text.

    ``music_track`` is the track object when matched, ``false`` for no match
    and ``null`` when recognition failed; counters are JSON integers and the
    publish time is written with a ``+00:00`` offset.
    """
    channel = F.to_variant_object(F.struct("channel_id", "channel_name", "total_subscribers", "total_views"))
    track = F.to_variant_object(F.struct(
        F.col("music_title").alias("title"), F.col("music_artist").alias("artist"),
        F.col("music_album").alias("album"), F.col("music_release_date").alias("release_date")))
    music = (F.when(F.col("music_status") == "matched", track)
             .when(F.col("music_status") == "no_match", F.parse_json(F.lit("false")))
             .otherwise(F.parse_json(F.lit("null"))))
    event = F.to_json(F.struct(
        "video_id", "title", "description", format_instant("published_at").alias("published_at"),
        channel.alias("channel_info"), music.alias("music_track")))
    return enriched.select("video_id", event.alias("event"))


def drop_relay_fields(text: Column) -> Column:
    """JSON text of an event without the bookkeeping keys a log relay adds; null if it is not a JSON object."""
    return without_keys(text, RELAY_FIELDS)
