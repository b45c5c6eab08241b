"""ISO-8601 instants and the calendar fields the models read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date-time with seconds, an optional fraction and Z or a signed HH:MM offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
# A calendar date written YYYY-MM-DD.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def parse_instant(column: Column | str) -> Column:
    """Timestamp of ISO text such as ``2026-03-01T10:00:00Z``; anything else is null."""
    c = _col(column)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def parse_date(column: Column | str) -> Column:
    """Date of ``YYYY-MM-DD`` text naming a real calendar day; anything else is null."""
    c = _col(column)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


MICROS_PER_DAY = 86_400_000_000


def utc_date(column: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(column))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def _utc_second_of_day(column: Column | str) -> Column:
    micros = F.unix_micros(_col(column))
    return F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")


def format_instant(column: Column | str) -> Column:
    """Instant as ``yyyy-MM-ddTHH:mm:ss+00:00`` in UTC, whatever the session time zone."""
    sod = _utc_second_of_day(column)
    parts = [F.lpad((sod / 3600).cast("int").cast("string"), 2, "0"),
             F.lpad(((sod % 3600) / 60).cast("int").cast("string"), 2, "0"),
             F.lpad((sod % 60).cast("string"), 2, "0")]
    return F.concat(F.date_format(utc_date(column), "yyyy-MM-dd"), F.lit("T"), parts[0], F.lit(":"), parts[1],
                    F.lit(":"), parts[2], F.lit("+00:00"))


def calendar_features(df: DataFrame, ts: str, with_time: bool = True) -> DataFrame:
    """Add year, month, day_of_week (1 = Sunday) and, optionally, hour, minute, second, all in UTC.

    Computed from the instant's UTC epoch, so the session time zone never
    shifts them.
    """
    day = utc_date(ts)
    cols = {"year": F.year(day), "month": F.month(day), "day_of_week": F.dayofweek(day)}
    if with_time:
        sod = _utc_second_of_day(ts)
        cols.update({"hour": (sod / 3600).cast("int"), "minute": ((sod % 3600) / 60).cast("int"),
                     "second": (sod % 60).cast("int")})
    return df.withColumns(cols)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (may be negative)."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("long")
