"""Running totals within keys of any size, in DataFrame expressions.

A window over a key sorts all its rows in one task. Here rows are dealt by range
of key and order instead, so one large key covers several parts. Totals run
within each part, and what came before is added to the one key that a part may
continue from the part ahead of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunereach.session import shared_dir


def deal_by_range(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The rows, written to the shared folder, with the ``part`` that each lies in; parts follow ``key`` and ``order``."""
    shared_dir(rows.sparkSession)
    return rows.repartitionByRange(key, *order).withColumn("part", F.spark_partition_id()).checkpoint()


def add_running(dealt: DataFrame, key: str, order: list[str], sums: dict[str, Column] | None = None,
                xors: dict[str, Column] | None = None) -> DataFrame:
    """Add the running sum or running exclusive or, up to and with each row, of long columns.

    ``dealt`` comes from ``deal_by_range`` with the same ``key`` and ``order``.
    Rows equal in all of these may be taken in any order.
    """
    made = {n: (F.sum, lambda a, b: a + b, c) for n, c in (sums or {}).items()}
    made |= {n: (F.bit_xor, lambda a, b: a.bitwiseXOR(b), c) for n, c in (xors or {}).items()}
    here = Window.partitionBy("part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("part", key).agg(*[total(c).alias(f"{n}_before") for n, (total, _, c) in made.items()])
    parts = parts.select("part", key, F.lag("part").over(Window.partitionBy(key).orderBy("part")).alias("earlier"),
                         *[total(f"{n}_before").over(ahead).alias(f"{n}_before") for n, (total, _, _) in made.items()])
    # only the first key of a part can have begun earlier, so this table has at most one row for each part
    parts = F.broadcast(parts.filter("earlier is not null").drop("earlier"))
    found = dealt.select("*", *[total(c).over(here).alias(n) for n, (total, _, c) in made.items()]).join(parts, ["part", key], "left")
    for n, (_, combine, _) in made.items():
        found = found.withColumn(n, combine(F.col(n), F.coalesce(f"{n}_before", F.lit(0)))).drop(f"{n}_before")
    return found
