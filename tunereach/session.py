"""Spark session settings and shared storage locations.

Every job here is a plain DataFrame transformation, so the session is the only
place where engine settings live: UTC calendar fields, adaptive execution
(partition coalescing and skew-join splitting), Arrow for the one vectorised
Python UDF, and no web UI.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tunereach",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def sized_shuffles(*sessions: SparkSession) -> Iterator[None]:
    """Within it, every shuffle gets as many tasks as its bytes need, also below cached rows and in a micro-batch.

    Otherwise Spark keeps the full number of shuffle partitions there, so that
    a merge of a few rows runs thousands of tasks and writes hundreds of files.
    The sessions' own settings come back at the end.
    """
    names = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.coalescePartitions.enabled",
             "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
    before = [(session, name, session.conf.get(name, None)) for session in sessions for name in names]
    try:
        for session, name, _ in before:
            session.conf.set(name, "true")
        yield
    finally:
        for session, name, value in reversed(before):
            session.conf.unset(name) if value is None else session.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Models, merged tables and stream checkpoints are written below it, so that
    they survive the loss of any executor. On a cluster the setting (or a
    checkpoint folder set on the context) must be present; only a local-mode
    session, whose executors share the machine, gets a fresh folder of its own.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path and context.master.startswith("local"):
        # In local mode the machine's own disk is the shared folder.
        path = tempfile.mkdtemp(prefix="tunereach-")
        context.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
