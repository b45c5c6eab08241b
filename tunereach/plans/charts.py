"""Chart jobs over stored chart exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunereach.operators import charts as ch
from tunereach.plans.settings import CHART_AS_OF, CHART_DAYS
from tunereach.sources.tables import CHART, read_table


def chart_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHART)


def prepared_chart(spark: SparkSession, root: str) -> DataFrame:
    """The chart dimension: default countries, last two days, first line per track."""
    return ch.prepare_chart(chart_lines(spark, root), CHART_AS_OF, CHART_DAYS)


def viral_titles(spark: SparkSession, root: str) -> DataFrame:
    """Normalised titles of the prepared chart that mark a song as charting."""
    return ch.viral_titles(prepared_chart(spark, root))


def chart_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Export lines with a missing id, malformed date or malformed country code."""
    return ch.chart_rejects(chart_lines(spark, root))


def chart_title_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Titles shared by several track ids (ambiguous for title matching)."""
    return ch.chart_title_collisions(chart_lines(spark, root))


def track_chart_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each track's chart run: days, countries, best rank, lists and last day."""
    return ch.track_chart_stats(chart_lines(spark, root))


def chart_country_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per country code: chart days, distinct lines and tracks held by the exports."""
    return ch.chart_country_coverage(chart_lines(spark, root))
