"""Unicode normalisation of titles and artists.

Spark has no built-in NFC function, so normalisation is one Arrow-batched pandas
UDF. Titles are compared by code points after NFC only: no trimming and no case
folding, so composed and decomposed spellings of one title meet while case and
spaces still matter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


@F.pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC").str.strip().str.lower()


def nfc(column: Column | str) -> Column:
    """Unicode NFC form of a string column; null and "" pass through."""
    return _nfc(F.col(column) if isinstance(column, str) else column)


def fold(column: Column | str) -> Column:
    """NFC, outer white space removed, then lower-cased by Unicode rules.

    Used only to find near misses: titles that differ from a chart title by
    case or surrounding spaces alone.
    """
    return _fold(F.col(column) if isinstance(column, str) else column)
