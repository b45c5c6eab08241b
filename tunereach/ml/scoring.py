"""What-if scoring of upload events under the three music scenarios.

Every event gets the predictions of the three models with the category forced to
0 (no music), 1 (ordinary music) and 2 (a charting song). The trees can tell only
some thousands of events apart, so they are applied to those, and an event looks
its nine predictions up without a shuffle. The prediction for the event's real
category is then picked from them rather than computed again.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunereach.functions.counts import to_count
from tunereach.ml.models import assembler, predict, tree_model
from tunereach.schemas import FEATURES, SCENARIOS, TARGETS

BASE_FEATURES = FEATURES[:-1]
SCENARIO_COLUMNS = [f"predicted_{t}_{s}" for s, _ in SCENARIOS for t in TARGETS]
CHOSEN_COLUMNS = [f"predicted_{t}_chosen" for t in TARGETS]

SCORED_COLUMNS = [
    "video_id", "channel_id", "title", "description", "published_at", "total_subscribers", "total_views",
    "music_track_title", "music_track_artist", "year", "month", "day_of_week", "hour", "minute", "second",
    "music_track_title_normalized", "music_track_artist_normalized", "music_track",
    *SCENARIO_COLUMNS, *CHOSEN_COLUMNS,
]


def has_features() -> Column:
    """Whether an event has every model feature (the category is supplied per scenario)."""
    return reduce(and_, [F.col(c).isNotNull() for c in BASE_FEATURES])


def scorable(events: DataFrame) -> DataFrame:
    """Events with every model feature present."""
    return events.filter(has_features())


def unscorable(events: DataFrame) -> DataFrame:
    """Events lacking a model feature; they are quarantined instead of failing the job."""
    return events.filter(~has_features())


def _thresholds(models: dict[str, PipelineModel]) -> dict[str, list[float]]:
    """For each base feature the values at which some tree parts events, ascending."""
    trees = "".join(tree_model(models[t]).toDebugString for t in TARGETS)
    splits = set(re.findall(r"feature (\d+) <= ([^\s)]+)", trees))
    return {c: sorted({float(value) for k, value in splits if int(k) == n}) for n, c in enumerate(BASE_FEATURES)}


def _cell(feature: str, thresholds: list[float]) -> Column:
    """How many ``thresholds`` lie below a feature; null where it is null."""
    place = F.when(F.col(feature).isNull(), F.lit(None).cast("int"))
    for k, threshold in enumerate(thresholds):
        place = place.when(F.col(feature) <= threshold, F.lit(k))
    return place.otherwise(F.lit(len(thresholds)))


def _predicted_cells(spark: SparkSession, thresholds: dict[str, list[float]], models: dict[str, PipelineModel]) -> DataFrame:
    """Predictions of every scenario for each combination of cells, taken at the upper end of each cell."""
    out = spark.range(1)
    for c, values in thresholds.items():
        ends = F.array(*[F.lit(v) for v in [*values, math.inf]])
        out = out.select("*", F.posexplode(ends).alias(f"_cell_{c}", c))
    out = out.repartition(spark.sparkContext.defaultParallelism)
    for name, value in SCENARIOS:
        out = out.withColumn(f"_s_{name}", F.lit(float(value)))
        out = assembler(f"_f_{name}", BASE_FEATURES + [f"_s_{name}"]).transform(out)
    for target in TARGETS:
        trees = tree_model(models[target])
        for name, _ in SCENARIOS:
            raw = f"_p_{target}_{name}"
            out = trees.copy().setFeaturesCol(f"_f_{name}").setPredictionCol(raw).transform(out)
            out = out.withColumn(f"predicted_{target}_{name}", to_count(raw))
    return out.select(*[f"_cell_{c}" for c in thresholds], *SCENARIO_COLUMNS)


def score_scenarios(events: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Add ``predicted_<target>_<scenario>`` (rounded, floored at 0) for 3 targets x 3 scenarios.

    Trees only see between which of their thresholds a feature lies. So they are
    applied once to each combination of these cells, some thousands, and every
    event looks its own up. One that lacks a feature has null predictions.
    """
    thresholds = _thresholds(models)
    cells = [f"_cell_{c}" for c in thresholds]
    placed = events.withColumns({f"_cell_{c}": _cell(c, values) for c, values in thresholds.items()})
    predicted = F.broadcast(_predicted_cells(events.sparkSession, thresholds, models))
    return placed.join(predicted, cells, "left").drop(*cells)


def score_actual(scored: DataFrame, category: str = "music_track") -> DataFrame:
    """Add ``predicted_<target>_chosen``: the scenario column matching the real category."""
    chosen = {}
    for target in TARGETS:
        pick = None
        for name, value in SCENARIOS:
            col = F.col(f"predicted_{target}_{name}")
            pick = F.when(F.col(category) == value, col) if pick is None else pick.when(F.col(category) == value, col)
        chosen[f"predicted_{target}_chosen"] = pick
    return scored.withColumns(chosen)


def score_direct(events: DataFrame, models: dict[str, PipelineModel], category: str = "music_track") -> DataFrame:
    """Predictions for the real category computed by applying each model directly (a cross-check)."""
    out = events.withColumn("_cat", F.col(category).cast("double"))
    out = assembler("_f", BASE_FEATURES + ["_cat"]).transform(out)
    for target in TARGETS:
        out = (tree_model(models[target]).copy().setFeaturesCol("_f").setPredictionCol(f"_p_{target}")
               .transform(out).withColumn(f"direct_{target}", to_count(f"_p_{target}")))
    return out.drop("_cat", "_f", *[f"_p_{t}" for t in TARGETS])


def scored_uploads(winners: DataFrame, models: dict[str, PipelineModel], partial: bool = False) -> DataFrame:
    """The scored table: one row per video from its winning classified delivery.

    ``winners`` carries the clean-event columns plus ``title_nfc``,
    ``artist_nfc`` and ``music_track``; videos lacking a feature are left to
    :func:`unscorable` or, with ``partial``, stay without predictions.
    ``title`` and ``description`` may be left out.
    """
    texts = [c for c in ("title", "description") if c in winners.columns]
    renamed = winners.select(
        "video_id", "channel_id", *texts, "published_at", "total_subscribers", "total_views",
        F.col("music_title").alias("music_track_title"), F.col("music_artist").alias("music_track_artist"),
        "year", "month", "day_of_week", "hour", "minute", "second",
        F.col("title_nfc").alias("music_track_title_normalized"),
        F.col("artist_nfc").alias("music_track_artist_normalized"), "music_track",
        *[c for c in ("kafka_ts", "kafka_partition", "kafka_offset") if c in winners.columns])
    scored = score_actual(score_scenarios(renamed if partial else scorable(renamed), models))
    extra = [c for c in ("kafka_ts", "kafka_partition", "kafka_offset") if c in winners.columns]
    return scored.select(*[c for c in SCORED_COLUMNS if c in scored.columns], *extra)


def publishing_plan(channels: DataFrame, models: dict[str, PipelineModel], year: int, month: int) -> DataFrame:
    """Per channel, each weekday and music category of a month with its predictions, ranked by predicted views.

    Predictions depend on a channel's subscribers alone, which the platform
    rounds to three digits. So each distinct number is scored once, however many
    channels share it. Ties go to the smaller category, then the earlier
    weekday. Channels with unknown subscribers are left out.
    """
    known = channels.filter(F.col("total_subscribers").isNotNull()).select("channel_id", "total_subscribers")
    choices = (known.select("total_subscribers").distinct()
               .withColumns({"year": F.lit(year), "month": F.lit(month), "day_of_week": F.explode(F.sequence(F.lit(1), F.lit(7)))})
               .withColumn("music_track", F.explode(F.array(*[F.lit(value) for _, value in SCENARIOS]))))
    best = Window.partitionBy("total_subscribers").orderBy(F.desc("predicted_views"), "music_track", "day_of_week")
    ranked = predict(choices, models, rounded=True).withColumn("rank", F.row_number().over(best))
    return known.join(ranked, "total_subscribers").select(
        "channel_id", "day_of_week", "music_track", "total_subscribers", *[f"predicted_{t}" for t in TARGETS], "rank")


def document() -> Column:
    """The JSON document of a scored row: a key for each of its columns, nulls left out, the publish time in UTC."""
    return F.to_json(F.struct(*SCORED_COLUMNS), {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
