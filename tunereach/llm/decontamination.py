"""Benchmark items hidden in documents: MinHash containment search, confirmed on whole shingle sets.

A short item inside a long document has a tiny Jaccard similarity, so whole
documents are not compared. Instead each item is sketched by its smallest
shingle hashes: a document that holds a share ``c`` of the item's shingles
holds each of them with probability ``c``. Items are partitioned by size, and
each size class gets as many minima as it needs: in small classes one more than
an item may lack, which can't miss; in larger ones so many that a miss has a
probability below 1e-9.

Documents are read once. Of each, only the hashes that some item may hold go on,
told by a bit map of fixed size, which is all that every task receives. They meet
the items' minima in a join, and the pairs so found are confirmed on the item's
whole shingle set. Items stay a table throughout, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunereach.llm import textarrays
from tunereach.session import shared_dir

MISS = 1e-9
BITS = 26  # leading bits of a hash that the map looks at: 8 MB
FEW = 1_000_000  # rows of ids or hashes that are sent to every task; more are joined by a shuffle


def sketch_depth(size: int, percent: int) -> int:
    """Minima for an item of ``size`` shingles, the same for its whole size class (up to the next power of two)."""
    top = 1 << max(size - 1, 0).bit_length()
    may_lack = top * (100 - percent) // 100
    return min(may_lack + 1, math.ceil(math.log(MISS) / math.log(1 - percent / 100)) if percent < 100 else 1)


def _item_sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in textarrays.chunks(batch.column(1)):
                n_words = np.diff(textarrays.words(data, offsets)[2])
                sets, bounds = textarrays.distinct(*textarrays.shingles(data, offsets, shingle))
                out = pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(n_words)), pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))],
                    ["item_id", "n", "shingles"])
                yield out.filter(pa.array(n_words >= shingle))

    return run


def _possible(marks: np.ndarray, shingle: int):
    """Documents with at least one hash that the bit map knows, and all such hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in textarrays.chunks(batch.column(1)):
                found, bounds = textarrays.shingles(data, offsets, shingle)
                place = found >> np.uint64(64 - BITS)
                known = (marks[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                counts = np.concatenate(([0], np.cumsum(known)))[bounds]
                held, bounds = textarrays.distinct(found[known], counts)
                row = np.flatnonzero(np.diff(bounds))
                if len(row):
                    ends = np.concatenate((bounds[row], bounds[-1:])).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(first + row)), pa.ListArray.from_arrays(pa.array(ends), pa.array(held.view(np.int64)))],
                        ["doc_id", "held"])

    return run


def _sent(rows: DataFrame) -> DataFrame:
    """Written rows, marked to be sent to every task if they are few."""
    return F.broadcast(rows) if rows.count() <= FEW else rows


def contained_items(documents: DataFrame, items: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared``, ``n_shingles``: items found in documents.

    An item (``item_id``, ``text``) is found when the document holds at least
    ``percent`` of its distinct ``shingle``-word shingles (words without ASCII
    white space, A-Z lower-cased). Items with fewer words take no part, since
    so short a run is no evidence; null and empty texts hold nothing. Rows that
    repeat an ``item_id`` or ``doc_id`` are searched one by one, so their pairs
    repeat. Empty tables give no rows.
    """
    shared_dir(documents.sparkSession)
    sets = (items.select("item_id", "text").mapInArrow(_item_sets(shingle), "item_id long, n long, shingles array<long>")
            .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    place = F.shiftrightunsigned(F.col("hash"), 64 - BITS)
    words = (sets.select(F.explode("shingles").alias("hash")).groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITS}) & 63 as int))")).alias("bits")))
    marks = np.zeros(1 << (BITS - 6), np.int64)
    for batch in words.toArrow().to_batches():  # never more rows than the map has words
        marks[batch.column(0).to_numpy()] = batch.column(1).to_numpy()

    possible = (documents.select("doc_id", "text").mapInArrow(_possible(marks.view(np.uint64), shingle), "doc_id long, held array<long>")
                .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    sizes = sorted({r["n"] for r in sets.select("n").distinct().collect()})  # at most as many as an item has shingles
    depth = F.element_at(F.create_map(*[F.lit(v) for n in sizes for v in (n, min(sketch_depth(n, percent), n))]), F.col("n")) \
        if sizes else F.lit(0)
    minima = sets.select("item", F.explode(F.slice("shingles", 1, depth)).alias("hash")).checkpoint()
    pairs = possible.select("row", F.explode("held").alias("hash")).join(_sent(minima), "hash").select("row", "item").distinct().checkpoint()
    shared = F.size(F.array_intersect("held", "shingles")).cast("long")
    found = pairs.join(possible, "row").join(_sent(sets), "item").select("doc_id", "item_id", shared.alias("n_shared"), F.col("n").alias("n_shingles"))
    return found.filter(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)


def drop_contaminated(documents: DataFrame, items: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, without those that hold a benchmark item (see ``contained_items``).

    Of a repeated ``doc_id``, null included, all rows go if one of them holds an item.
    """
    found = contained_items(documents, items, shingle, percent).select(F.col("doc_id").alias("_found")).distinct().checkpoint()
    return documents.join(_sent(found), documents["doc_id"].eqNullSafe(found["_found"]), "left_anti")
