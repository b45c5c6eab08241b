"""Upload events from the topic: decoding, cleaning, rejects and deliveries.

A topic record is identified by its position ``(kafka_partition, kafka_offset)``;
a record captured twice is the same record. One video may be delivered several
times at different positions; the *winning* delivery of a video is the one with
the largest ``(kafka_ts, kafka_partition, kafka_offset)``.

All steps are column expressions over ``from_json`` with a fixed schema, so they
run inside whole-stage code generation, and unknown JSON keys cost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunereach.functions.counts import integer_text
from tunereach.functions.instants import calendar_features, parse_instant, whole_seconds_between
from tunereach.functions.jsontext import json_artist, numbers_as_text, parse_object
from tunereach.schemas import EVENT_SCHEMA

POSITION = ["kafka_partition", "kafka_offset"]
DELIVERY_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]

CLEAN_COLUMNS = [
    "kafka_partition", "kafka_offset", "kafka_ts", "video_id", "title", "description", "published_at",
    "channel_id", "channel_name", "total_subscribers", "total_views", "music_title", "music_artist",
    "year", "month", "day_of_week", "hour", "minute", "second",
]


def message_text(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def distinct_positions(topic: DataFrame) -> DataFrame:
    """One row per topic position; a record captured twice is kept once."""
    return topic.dropDuplicates(POSITION)


def parse_messages(topic: DataFrame) -> DataFrame:
    """Parse each topic record against the event schema, keeping what later steps need.

    Adds ``is_object`` (the bytes are UTF-8 text of a JSON object),
    ``value_hash`` (to compare deliveries cheaply) and the parsed struct ``e``.
    Rows are not deduplicated here.
    """
    raw = F.col("value").cast("string")
    valid_utf8 = F.coalesce(F.is_valid_utf8(raw), F.lit(False))
    return (topic
            .withColumn("value_hash", F.struct(F.xxhash64("value").alias("h"),
                                               F.coalesce(F.length("value"), F.lit(-1)).alias("n")))
            .select("*", F.inline(F.array(F.struct(F.when(valid_utf8, parse_object(
                numbers_as_text(raw), EVENT_SCHEMA.simpleString())).alias("e")))))
            .withColumn("is_object", F.col("e").isNotNull()))


def decode_messages(topic: DataFrame) -> DataFrame:
    """Every leaf of each distinct record as text; ``corrupt`` marks values that are not JSON objects."""
    parsed = parse_messages(distinct_positions(topic))
    return parsed.select(
        "kafka_partition", "kafka_offset",
        F.col("e.video_id").alias("video_id"), F.col("e.title").alias("title"),
        F.col("e.description").alias("description"), F.col("e.published_at").alias("published_at"),
        F.col("e.channel_info.channel_id").alias("channel_id"),
        F.col("e.channel_info.channel_name").alias("channel_name"),
        F.col("e.channel_info.total_subscribers").alias("total_subscribers"),
        F.col("e.channel_info.total_views").alias("total_views"),
        F.col("e.music_track.title").alias("music_title"), F.col("e.music_track.artist").alias("music_artist"),
        F.col("e.music_track.album").alias("music_album"),
        F.col("e.music_track.release_date").alias("music_release_date"),
        (~F.col("is_object")).alias("corrupt"),
    )


def decode_topic(topic: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed events plus a reject reason for each record.

    ``reason`` is null for a usable event, else ``not_json``,
    ``missing_video_id`` or ``bad_published_at`` (the first that applies).
    Extra columns: ``text`` (the raw text, kept for rejects only) and
    ``value_hash`` (to compare deliveries cheaply).

    The JSON text is parsed once per record. The typed row is produced by a
    one-element ``inline``: a generator's output cannot be substituted into
    later filters, so the validity filter of clean events stays above it
    instead of being pushed down and re-parsing the text once per predicate.

    With ``distinct`` (the default) a record captured twice is kept once; a
    job that only needs one row per video can skip that shuffle, because
    copies share their delivery order and never change a winner.
    """
    parsed = parse_messages(topic)
    published = parse_instant(F.col("e.published_at"))
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
              .when(F.col("e.video_id").isNull(), F.lit("missing_video_id"))
              .when(published.isNull(), F.lit("bad_published_at")))
    row = F.struct(
        F.col("kafka_partition").alias("kafka_partition"), F.col("kafka_offset").alias("kafka_offset"),
        F.col("kafka_ts").alias("kafka_ts"), F.col("value_hash").alias("value_hash"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.coalesce(message_text(F.col("value")), F.lit(""))).alias("text"),
        F.col("e.video_id").alias("video_id"), F.col("e.title").alias("title"),
        F.col("e.description").alias("description"), published.alias("published_at"),
        F.col("e.channel_info.channel_id").alias("channel_id"),
        F.col("e.channel_info.channel_name").alias("channel_name"),
        integer_text(F.col("e.channel_info.total_subscribers")).alias("total_subscribers"),
        integer_text(F.col("e.channel_info.total_views")).alias("total_views"),
        F.col("e.music_track.title").alias("music_title"), F.col("e.music_track.artist").alias("music_artist"),
    )
    typed = parsed.select(F.inline(F.array(row)))
    if distinct:
        typed = typed.dropDuplicates(POSITION)
    return calendar_features(typed, "published_at")


def clean_events(decoded: DataFrame) -> DataFrame:
    """Usable events: a JSON object with a video id and a parsable publish time."""
    return decoded.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def message_rejects(decoded: DataFrame) -> DataFrame:
    """Records that cannot become clean events, with the reason and the raw text."""
    return (decoded.filter(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset", "kafka_ts", "reason", F.col("text").alias("raw")))


def latest_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Per key, the whole row with the largest ``order`` tuple.

    A grouped ``max`` over a struct whose leading fields are the order keys:
    it aggregates partially on the map side, so a hot key never gathers its
    rows in one task, and no per-key sort is needed.
    """
    payload = [c for c in columns if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def winning_deliveries(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per video: its delivery with the largest (kafka_ts, kafka_partition, kafka_offset)."""
    columns = columns or events.columns
    keep = list(dict.fromkeys(["video_id", *DELIVERY_ORDER, *columns]))
    return latest_by(events, ["video_id"], DELIVERY_ORDER, keep)


def dedupe_events(decoded: DataFrame) -> DataFrame:
    """Winning position per video, number of deliveries and whether they are byte-identical.

    Deliveries are counted as distinct positions, so ``decoded`` may keep
    records captured twice.
    """
    clean = decoded.filter(F.col("reason").isNull())
    winner = F.max(F.struct(*DELIVERY_ORDER)).alias("w")
    return (clean.groupBy("video_id")
            .agg(winner, F.countDistinct("kafka_partition", "kafka_offset").alias("deliveries"),
                 (F.min("value_hash") == F.max("value_hash")).alias("identical"))
            .select("video_id", F.col("w.kafka_partition").alias("kafka_partition"),
                    F.col("w.kafka_offset").alias("kafka_offset"), "deliveries", "identical"))


def late_events(clean: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Deliveries appended more than ``max_delay_seconds`` after their publish time."""
    delay_micros = F.unix_micros("kafka_ts") - F.unix_micros("published_at")
    return (clean.filter(delay_micros > F.lit(max_delay_seconds * 1_000_000))
            .select("kafka_partition", "kafka_offset", "video_id", "channel_id", "published_at", "kafka_ts",
                    whole_seconds_between("published_at", "kafka_ts").alias("delay_seconds")))


def track_artists(topic: DataFrame) -> DataFrame:
    """The recognised artist read straight from each record's JSON text."""
    parsed = parse_messages(distinct_positions(topic))
    artist = F.when(F.col("is_object"), json_artist(F.col("value").cast("string")))
    return parsed.select("kafka_partition", "kafka_offset", artist.alias("artist"))
