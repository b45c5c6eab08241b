"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunereach.session import shared_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node around it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(least, "high")
    return (joined.select("high", F.col("least").alias("low"))
            .unionByName(joined.filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct())


def _print(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link to a smaller one.

    ``links`` has columns ``high`` and ``low`` with ``high > low``; repeats are
    allowed. Each step keeps the components and brings every node nearer to its
    smallest one; when nothing changes, each component is a star. Every step's
    links are checkpointed to the shared folder, so lineage stays short and a
    lost executor costs one step. A node of very high degree is only ever
    aggregated (combined before the shuffle) or joined, never gathered. An
    empty table gives no rows.
    """
    shared_dir(links.sparkSession)
    links = links.select("high", "low").distinct().checkpoint()
    before = _print(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = _print(links)
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
