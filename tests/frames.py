"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["topic_messages", "search_payloads", "detail_payloads", "recognition_payloads", "channel_payloads", "channel_polls",
          "chart_entries", "training_videos"]


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every stored table registered as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    if hasattr(value, "item"):
        return _norm(value.item())
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    return cols, sorted(data, key=lambda r: tuple((x is None, str(x)) for x in r))


def differences(df, sql: str, root: str, limit: int = 5) -> list[str]:
    """Human-readable differences between a Spark result and the SQL (empty when equal)."""
    cols, left = spark_rows(df)
    right_cols, records = duck(sql, root)
    problems = []
    if right_cols != cols:
        problems.append(f"columns differ: {cols} vs {right_cols}")
        return problems
    right = rows_of(records)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    only_left = [r for r in _multiset_minus(left, right)][:limit]
    only_right = [r for r in _multiset_minus(right, left)][:limit]
    problems += [f"only in spark: {r}" for r in only_left] + [f"only in sql: {r}" for r in only_right]
    return problems


def _multiset_minus(a: list[tuple], b: list[tuple]) -> list[tuple]:
    from collections import Counter

    rest = Counter(map(repr, b))
    out = []
    for row in a:
        key = repr(row)
        if rest[key]:
            rest[key] -= 1
        else:
            out.append(row)
    return out
