"""Training jobs over stored labelled videos, and the model store they feed."""

from __future__ import annotations

import threading

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunereach.functions.instants import utc_date
from tunereach.ml import features as fe
from tunereach.ml import models as md
from tunereach.plans.settings import HOLDOUT_FROM, IN_SERVICE_UNTIL, REFRESH_UNTIL
from tunereach.schemas import TARGETS
from tunereach.session import scratch_path
from tunereach.sources.tables import TRAINING, read_table

_models: dict[tuple[str, str], dict[str, PipelineModel]] = {}
_lock = threading.Lock()


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRAINING)


def training_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Labelled videos that lack a feature or carry a missing or negative count."""
    return fe.training_rejects(labelled(spark, root))


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """Features and log labels of every labelled video that can train."""
    return fe.training_features(labelled(spark, root))


def observed_reach_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Observed mean log reach per music category."""
    return fe.observed_reach_by_category(training_features(spark, root))


def models_for(spark: SparkSession, root: str, label: str = "all") -> dict[str, PipelineModel]:
    """The three models trained on ``root``'s labelled videos, fitted once per session and saved.

    ``label`` ``all`` trains on every usable row; ``holdout`` trains on rows
    published before the hold-out date only.
    """
    key = (root.rstrip("/"), label)
    with _lock:
        if key in _models:
            return _models[key]
        rows = fe.training_rows(labelled(spark, root))
        if label == "holdout":
            rows = rows.filter(utc_date("published_ts") < F.lit(HOLDOUT_FROM).cast("date"))
        fitted = md.train_models(rows.select(*fe.FEATURE_COLUMNS))
        folder = scratch_path(spark, f"models-{label}")
        md.save_models(fitted, folder)
        # Scoring jobs use the saved models, loaded once per session.
        models = md.load_models(folder)
        _models[key] = models
        return models


def train_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit the three models, save them to a new folder, and report rows and in-sample log RMSE.

    Rows that cannot train are written beside the models as ``training_rejects``
    (video, collection time and reason), so every labelled row is accounted for.
    """
    feats = training_features(spark, root)
    folder = scratch_path(spark, "models")
    fe.training_rejects(labelled(spark, root)).write.parquet(f"{folder}/training_rejects")
    models = md.train_models(feats)
    md.save_models(models, folder, overwrite=False)
    with _lock:
        _models[(root.rstrip("/"), "all")] = models
    reports = [md.log_rmse(feats, models[t], t)
               .select(F.lit(t).alias("target"), F.col("rows").alias("train_rows"), F.col("rmse").alias("rmse_log"))
               for t in TARGETS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def predict_training(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded predicted views, likes and comments of every training row."""
    models = models_for(spark, root)
    return md.predict(training_features(spark, root), models).select(
        "video_id", *[f"predicted_{t}" for t in TARGETS])


def model_holdout_error(spark: SparkSession, root: str) -> DataFrame:
    """Log-scale error of models fitted before the hold-out date, on later videos, against the mean."""
    rows = fe.training_rows(labelled(spark, root))
    cutoff = F.lit(HOLDOUT_FROM).cast("date")
    train = rows.filter(utc_date("published_ts") < cutoff)
    test = rows.filter(utc_date("published_ts") >= cutoff)
    models = models_for(spark, root, "holdout")
    parts = []
    for t in TARGETS:
        label = F.col(f"label_{t}")
        # The baseline is one number per target: the mean training label.
        mean, train_rows = train.agg(F.avg(label), F.count(F.lit(1))).first()
        err, base = label - F.col("prediction"), label - F.lit(mean)
        parts.append(models[t].transform(test).agg(
            F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
            F.sqrt(F.avg(base * base)).alias("baseline_rmse"))
            .select(F.lit(t).alias("target"), F.lit(train_rows).cast("long").alias("train_rows"),
                    "test_rows", "rmse", "baseline_rmse"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_models_at(spark: SparkSession, rows: DataFrame, folder: str, **overrides) -> DataFrame:
    """Refresh the models saved below ``folder``, after fitting those in service where none are saved yet.

    ``rows`` comes from :func:`tunereach.ml.features.training_rows`. Videos
    collected before a refresh train, those published since then test.
    """
    def since(column: str, start: str) -> Column:
        return F.col(column) >= F.lit(start).try_cast("timestamp")

    current, candidate = rows.filter(~since("collected_at", IN_SERVICE_UNTIL)), rows.filter(~since("collected_at", REFRESH_UNTIL))
    test = rows.filter(since("collected_at", REFRESH_UNTIL) & since("published_ts", REFRESH_UNTIL))
    counts = [part.count() for part in (current, candidate, test)]
    if counts[0] and not md.saved_models(folder):
        md.save_models(md.train_models(current.select(*fe.FEATURE_COLUMNS), **overrides), folder)
    found = md.refresh_models(folder, candidate.select(*fe.FEATURE_COLUMNS), test.select(*fe.FEATURE_COLUMNS), **overrides)
    return spark.createDataFrame([(target, *counts, *rest) for target, *rest in found],
                                 "target string, current_rows long, candidate_rows long, test_rows long, current_rmse double, "
                                 "candidate_rmse double, promoted boolean")


def refresh_models(spark: SparkSession, root: str) -> DataFrame:
    """Retrain on newer videos; each model goes into service only if it predicts the latest videos better."""
    return refresh_models_at(spark, fe.training_rows(labelled(spark, root)), scratch_path(spark, "models-in-service"))


def virality_factors(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature drives the predicted views, likes and comments, ranked per target."""
    return spark.createDataFrame(md.factor_shares(models_for(spark, root)),
                                 "target string, feature string, importance double, rank int")


def music_lift_within_channels(spark: SparkSession, root: str) -> DataFrame:
    """How much better videos with music did than the same channel's videos without."""
    return fe.music_lift_within_channels(fe.training_rows(labelled(spark, root)))
