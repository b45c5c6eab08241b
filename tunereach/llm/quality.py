"""Document quality: gradient-boosted trees over statistics of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunereach.llm import textarrays
from tunereach.llm.boosted_trees import Trees, fit

SAMPLE_ROWS = 20_000
THRESHOLD = 0.7
_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "break": [10], "space": [9, 11, 12, 13, 32],
    "stop": [33, 46, 63], "comma": [44, 58, 59], "bar": [124], "quote": [34, 39, 40, 41, 91, 93], "symbol":
    [35, 36, 37, 38, 42, 43, 47, 60, 61, 62, 64, 92, 94, 95, 96, 123, 125, 126], "mark": [33], "wide": range(128, 256)}
STATISTICS = [*_CLASSES, "log_chars", "log_words", "word_length", "line_words", "distinct_words", "distinct_lines"]


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text: shares of character classes, lengths, and how much repeats."""
    n = np.diff(offsets)
    size = np.maximum(n, 1)
    columns = []
    for members in _CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(np.diff(np.concatenate(([0], np.cumsum(table[data])))[offsets]) / size)
    starts, ends, first = textarrays.words(data, offsets)
    words = np.diff(first)
    long = np.diff(np.concatenate(([0], np.cumsum(ends - starts)))[first])
    hashes = textarrays.span_hashes(textarrays.lower(data), starts, ends)
    breaks = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate((offsets, breaks + 1)))
    lines = textarrays.span_hashes(data, edges[:-1], edges[1:])
    at = np.searchsorted(edges, offsets)
    n_lines = np.maximum(np.diff(at), 1)
    kinds = [np.diff(textarrays.distinct(h, b)[1]) for h, b in ((hashes, first), (lines, at))]
    columns += [np.log1p(n), np.log1p(words), long / np.maximum(words, 1), words / n_lines,
                kinds[0] / np.maximum(words, 1), kinds[1] / n_lines]
    return np.stack(columns, axis=1).astype(np.float64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in textarrays.chunks(batch.column(0)):
            rows = _statistics(data, offsets)
            bounds = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(bounds), pa.array(rows.reshape(-1))),
                                              batch.column(1).slice(first, len(rows))], ["features", "label"])


def learn_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit trees to ``text`` and ``quality`` (0 or 1); other labels and nulls teach nothing, a null text is empty.

    About ``sample_rows`` rows at most are used, chosen by a hash of the text;
    only their statistics reach the driver.
    """
    labelled = labelled.select("text", F.col("quality").cast("int").alias("quality")).filter("quality in (0, 1)")
    share = sample_rows / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = sorted((tuple(r["features"]), r["label"])
                  for r in labelled.mapInArrow(_measure, "features array<double>, label int").collect())
    return fit(np.array([r[0] for r in rows]).reshape(len(rows), len(STATISTICS)), np.array([r[1] for r in rows], float))


def _score(trees: Trees, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in textarrays.chunks(batch.column(1)):
                score = trees.score(_statistics(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(score)), pa.array(score),
                                                  pa.array((score >= threshold).astype(np.int32))],
                                                 ["doc_id", "score", "predicted"])

    return run


def score_quality(documents: DataFrame, trees: Trees, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (chance of label 1) and ``predicted`` (1 from ``threshold`` on) of every whole text.

    Null and empty texts are scored by their statistics, all zero.
    """
    return documents.select("doc_id", "text").mapInArrow(_score(trees, threshold), "doc_id long, score double, predicted int")
