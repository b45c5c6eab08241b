"""Counters on the wire and counts on the model's log scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def integer_text(column: Column | str) -> Column:
    """BIGINT of integer text (a JSON integer read as text, or a digit string); else null."""
    c = _col(column)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("long"))


def log_count(column: Column | str) -> Column:
    """ln(1 + count), the label scale of the models."""
    return F.log1p(_col(column).cast("double"))


def to_count(column: Column | str, rounded: bool = True) -> Column:
    """exp(p) - 1 back on the count scale.

    Rounded half up and floored at 0 as BIGINT for scored videos; left as an
    unrounded double otherwise. Null stays null.
    """
    value = F.expm1(_col(column))
    if not rounded:
        return value
    # greatest() skips nulls, so keep a null prediction null explicitly.
    return F.when(value.isNotNull(), F.greatest(F.round(value, 0), F.lit(0.0))).try_cast("long")
