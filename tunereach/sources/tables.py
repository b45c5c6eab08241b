"""Stored source tables, one Parquet dataset per name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC = "topic_messages"
SEARCHES = "search_payloads"
DETAILS = "detail_payloads"
RECOGNITIONS = "recognition_payloads"
CHANNELS = "channel_payloads"
POLLS = "channel_polls"
CHART = "chart_entries"
TRAINING = "training_videos"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` below ``root``; filters and projections reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
