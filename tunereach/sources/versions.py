"""Versioned folders: replace a dataset by adding a complete new version, never by deleting.

A dataset folder holds numbered versions ``table_version=000001``, ``table_version=000002``, ...; a
version counts once its writing job has committed (Spark writes ``_SUCCESS``
then). Readers take the highest committed version, so a crashed write is
simply ignored and a replace is atomic for readers. Old versions stay where
they are until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PREFIX = "table_version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return fs.exists(p)


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark job finished writing ``path`` (its ``_SUCCESS`` marker exists)."""
    jvm, p, fs = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def _numbers(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    jvm, p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
            found.append((int(name[len(PREFIX):]), status.getPath().toString()))
    return sorted(found)


def latest(spark: SparkSession, folder: str, marker: str = "") -> str | None:
    """The highest committed version below ``folder`` (``marker``: the subfolder holding ``_SUCCESS``)."""
    for _, path in reversed(_numbers(spark, folder)):
        if committed(spark, f"{path}/{marker}" if marker else path):
            return path
    return None


def next_version(spark: SparkSession, folder: str) -> str:
    """A new, unused version folder below ``folder``."""
    numbers = _numbers(spark, folder)
    n = (numbers[-1][0] + 1) if numbers else 1
    return f"{folder.rstrip('/')}/{PREFIX}{n:06d}"
