"""Reading single fields straight from JSON text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from json import JSONDecoder
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


_SPACE = re.compile(r"[ \t\n\r]*")


def json_artist(column: Column | str) -> Column:
    """``music_track.artist`` of a JSON event text; null when absent or unreadable."""
    c = F.col(column) if isinstance(column, str) else column
    return F.get_json_object(c, "$.music_track.artist")


#: A member whose number a parser would write differently: with a fraction or an exponent, or minus zero.
_ALTERED = r'"\s*:\s*(-0|-?\d+[.eE])'
#: From the end of the last number on, whole strings and other characters, then a number.
_NUMBER = r'\G((?:[^"\d-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)'


def numbers_as_text(column: Column | str) -> Column:
    """JSON text with its numbers as strings, so that ``1.10`` and ``1e3`` are read as they were written."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(F.regexp_like(c, F.lit(_ALTERED)), F.regexp_replace(c, _NUMBER, '$1"$2"')).otherwise(c)


def parse_object(column: Column | str, schema: str) -> Column:
    """The fields of ``schema`` when the whole text is one JSON object; null for arrays, scalars, junk, or an object and more.

    The parser alone would stop after the object. As the only element of an
    array, an object can't have text after it.
    """
    c = F.col(column) if isinstance(column, str) else column
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<{schema}>", strict)
    # a filter over the one result reads it twice without parsing twice
    return F.get(F.get(F.filter(F.array(found), lambda a: F.size(a) == 1), 0), 0)


def is_json_object(column: Column | str) -> Column:
    """True when the whole text is one JSON object, false otherwise and for null."""
    return parse_object(column, "struct<any: string>").isNotNull()


def _members(text: str, scan: Callable) -> Iterator[tuple[str, str]]:
    """Key and source text of each member of a JSON object; ValueError for anything else."""
    def after_space(at: int, wanted: str) -> int:
        at = _SPACE.match(text, at).end()
        if text[at : at + 1] not in wanted or at >= len(text):
            raise ValueError(f"expected one of {wanted} at {at}")
        return at

    at = after_space(0, "{")
    if text[_SPACE.match(text, at + 1).end() :][:1] == "}":
        at = after_space(at + 1, "}")
    while text[at] != "}":
        start = after_space(at + 1, '"')
        key, at = scanstring(text, start + 1, True)
        at = after_space(at, ":")
        try:
            end = scan(text, _SPACE.match(text, at + 1).end())[1]
        except StopIteration as missing:
            raise ValueError("no value") from missing
        yield key, text[start:end]
        at = after_space(end, ",}")
    if _SPACE.match(text, at + 1).end() != len(text):
        raise ValueError("text after the object")


def _without(text: str | None, names: frozenset[str], scan: Callable) -> str | None:
    try:
        return None if text is None else "{" + ",".join(v for k, v in _members(text, scan) if k not in names) + "}"
    except (ValueError, RecursionError):
        return None


def without_keys(column: Column | str, names: Iterable[str]) -> Column:
    """JSON text of an object without some of its keys; null when the text is not one JSON object.

    Everything that stays keeps its source text: long integers, ``1.10``, keys
    that repeat. Spark's own readers would convert such values, hence the
    vectorised Python function.
    """
    dropped = frozenset(names)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        scan = JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse).scan_once
        return texts.map(lambda t: _without(t, dropped, scan))

    return clean(column)


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` (typically a ``from_json``) as column ``name``, evaluated once per row.

    The value is produced by a one-element ``inline``: filters on it cannot be
    rewritten into the scan below the generator, so the JSON text is not
    parsed again for every predicate that reads the column.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))
