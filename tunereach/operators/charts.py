"""Daily song charts: validation, the prepared chart, viral titles and chart reports.

A chart line is identified by ``(source_file, line_no)``; file order is that
pair. The prepared chart keeps lines of the default countries from the last
``days`` snapshot days and then the first line of each track in file order:
filtering happens before deduplication.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunereach.functions.instants import parse_date
from tunereach.functions.text import nfc
from tunereach.schemas import CHART_COLUMNS, CHART_LINE_COLUMNS, DEFAULT_COUNTRIES

LINE_KEY = ["source_file", "line_no"]
COUNTRY_CODE = r"^[A-Z]{2}\z"


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def valid_country(column: str = "country") -> Column:
    """Exactly two ASCII upper-case letters."""
    return F.coalesce(F.col(column).rlike(COUNTRY_CODE), F.lit(False))


def filter_countries(df: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Lines whose country equals a listed code exactly; null and other codes drop out."""
    return df.filter(F.col("country").isin(list(codes or DEFAULT_COUNTRIES)))


def filter_recent(df: DataFrame, as_of: str | dt.date, days: int = 2) -> DataFrame:
    """Lines whose snapshot date is a real calendar day within the ``days`` days ending at ``as_of``."""
    end = _as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    day = parse_date("snapshot_date")
    return df.filter(day.between(F.lit(start), F.lit(end)))


def first_per_track(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """First line of each ``spotify_id`` in file order (smallest source_file, then line_no).

    A grouped minimum over (source_file, line_no, rest...), partially
    aggregated before the shuffle; a null id is one group.
    """
    columns = columns or CHART_LINE_COLUMNS
    order = [F.col(c) for c in LINE_KEY]
    payload = [c for c in columns if c not in ("spotify_id", *LINE_KEY)]
    first = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload]))
    picked = df.groupBy("spotify_id").agg(first.alias("_f"))
    cols = {c: F.col(f"_f.{c}") for c in payload}
    cols.update({"source_file": F.col("_f._o0"), "line_no": F.col("_f._o1")})
    return picked.select("spotify_id", *[cols[c].alias(c) for c in columns if c != "spotify_id"])


def prepare_chart(lines: DataFrame, as_of: str | dt.date, days: int = 2,
                  codes: list[str] | None = None) -> DataFrame:
    """The chart dimension: in-scope lines, first line per track, columns unchanged."""
    kept = filter_recent(filter_countries(lines, codes), as_of, days)
    return first_per_track(kept, CHART_LINE_COLUMNS)


def chart_titles(prepared: DataFrame) -> DataFrame:
    """Distinct NFC titles of the prepared chart (one column ``title_nfc``)."""
    return (prepared.filter(F.col("name").isNotNull())
            .select(nfc("name").alias("title_nfc")).distinct())


def viral_titles(prepared: DataFrame) -> DataFrame:
    """Per NFC chart title, the number of distinct tracks holding it."""
    return (prepared.filter(F.col("name").isNotNull())
            .select(nfc("name").alias("title_nfc"), "spotify_id")
            .groupBy("title_nfc").agg(F.countDistinct("spotify_id").alias("tracks")))


def chart_rejects(lines: DataFrame) -> DataFrame:
    """Lines with a missing id, a malformed date or a malformed country code, with the first failed check."""
    reason = (F.when(F.col("spotify_id").isNull() | (F.col("spotify_id") == ""), F.lit("missing_id"))
              .when(parse_date("snapshot_date").isNull(), F.lit("bad_date"))
              .when(~valid_country(), F.lit("bad_country")))
    return (lines.select(*LINE_KEY, reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .dropDuplicates(LINE_KEY))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines with a real snapshot date and a well-formed country; adds ``snapshot_day``."""
    return (lines.withColumn("snapshot_day", parse_date("snapshot_date"))
            .filter(F.col("snapshot_day").isNotNull() & valid_country()))


def chart_title_collisions(lines: DataFrame) -> DataFrame:
    """NFC titles held by at least two track ids, with the number of ids and of artist strings."""
    return (lines.filter(F.col("spotify_id").isNotNull() & F.col("name").isNotNull())
            .select(nfc("name").alias("title_nfc"), "spotify_id", "artists")
            .groupBy("title_nfc")
            .agg(F.countDistinct("spotify_id").alias("tracks"), F.countDistinct("artists").alias("artists"))
            .filter(F.col("tracks") >= 2))


def track_chart_stats(lines: DataFrame) -> DataFrame:
    """Per track: distinct days and countries, best rank, distinct lists and the last day.

    Pre-aggregated per (track, country, day) first, so repeated lines and the
    many lines of a hit track shrink before the per-track distinct counts.
    """
    per_list = (valid_lines(lines).filter(F.col("spotify_id").isNotNull())
                .groupBy("spotify_id", "country", "snapshot_day")
                .agg(F.min("daily_rank").alias("best_rank")))
    return (per_list.groupBy("spotify_id")
            .agg(F.countDistinct("snapshot_day").alias("days"),
                 F.countDistinct("country").alias("countries"),
                 F.min("best_rank").alias("best_rank"),
                 F.count(F.lit(1)).alias("lists"),
                 F.max("snapshot_day").alias("last_day")))


def chart_country_coverage(lines: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Per country code: distinct days, distinct lines, distinct tracks and whether it is a default code."""
    distinct_lines = valid_lines(lines).select(*CHART_COLUMNS, "snapshot_day").dropDuplicates(CHART_COLUMNS)
    return (distinct_lines.groupBy("country")
            .agg(F.countDistinct("snapshot_day").alias("days"),
                 F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("spotify_id").alias("tracks"))
            .withColumn("default", F.col("country").isin(list(codes or DEFAULT_COUNTRIES))))


def history_rows(lines: DataFrame) -> DataFrame:
    """Lines that belong in the chart history: a real snapshot date, one row per line id."""
    return (lines.withColumn("snapshot_day", parse_date("snapshot_date"))
            .filter(F.col("snapshot_day").isNotNull())
            .dropDuplicates(LINE_KEY)
            .select(*CHART_LINE_COLUMNS, "snapshot_day"))


def daily_titles(lines: DataFrame, days: int = 2, codes: list[str] | None = None) -> DataFrame:
    """Distinct (``day``, ``title_nfc``): the titles of the chart as :func:`prepare_chart` gives it for each day.

    The first line of each track is found per snapshot day first, so only that
    one is carried over to the later days that still see it.
    """
    kept = (filter_countries(lines, codes).withColumn("snapshot_day", parse_date("snapshot_date"))
            .filter(F.col("snapshot_day").isNotNull()))
    first = kept.groupBy("snapshot_day", "spotify_id").agg(F.min(F.struct(*LINE_KEY, "name")).alias("line"))
    seen = first.select(F.explode(F.expr(f"sequence(snapshot_day, date_add(snapshot_day, {days - 1}))")).alias("day"),
                        "spotify_id", "line")
    return (seen.groupBy("day", "spotify_id").agg(F.min("line").getField("name").alias("name"))
            .filter(F.col("name").isNotNull()).select("day", nfc("name").alias("title_nfc")).distinct())


def first_charted(lines: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Per NFC title, the first day it charted in any default country."""
    return (filter_countries(lines, codes).withColumn("day", parse_date("snapshot_date"))
            .filter(F.col("name").isNotNull() & F.col("day").isNotNull())
            .groupBy("name").agg(F.min("day").alias("day"))
            .groupBy(nfc("name").alias("title_nfc")).agg(F.min("day").alias("first_charted")))
