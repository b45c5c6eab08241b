"""Lines that many documents repeat, found by range-partitioned line hashes and dropped through keep bitmaps.

Only hashes travel: each long line becomes a 128-bit hash of its normalised
key, with its document and positions. The hashes are range-partitioned and
sorted by hash, then document (largest first) and position, so one streaming
pass meets the occurrence to keep first and drops the rest. A very common line
spreads over several ranges; what a range must know about the lines that cross
its borders is two small rows for each range. Documents get compressed bitmaps
of the lines to keep, and texts are only touched when these are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunereach.llm import textarrays
from tunereach.session import shared_dir

KEY = ["hash_a", "hash_b"]


def _spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line without outer white space, and how many lines precede each text."""
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    heads = np.zeros(first[-1], bool)
    heads[first[:-1]] = True
    starts[heads], starts[~heads] = offsets[:-1], breaks + 1
    tails = np.zeros(first[-1], bool)
    tails[first[1:] - 1] = True
    ends[tails], ends[~tails] = offsets[1:], breaks
    solid = np.flatnonzero((data != 32) & ((data < 9) | (data > 13)))
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = b > a
    starts[some], ends[some] = solid[a[some]], solid[b[some] - 1] + 1
    ends[~some] = starts[~some]
    return starts, ends, first


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first_row, data, offsets in textarrays.chunks(batch.column(1)):
                starts, ends, first = _spans(data, offsets)
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                line = np.arange(first[-1]) - first[row]
                n_lines = np.diff(first)
                long = chars[ends] - chars[starts] >= min_chars
                low = textarrays.lower(data)
                a = textarrays.span_hashes(low, starts[long], ends[long], 11)
                b = textarrays.span_hashes(low, starts[long], ends[long], 12)
                row, line = row[long], line[long]
                order = np.lexsort((line, b, a, row))
                a, b, row, line = a[order], b[order], row[order], line[order]
                fresh = np.ones(len(a), bool)
                fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (row[1:] != row[:-1])
                cuts = np.append(np.flatnonzero(fresh), len(a)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(a[fresh].view(np.int64)), pa.array(b[fresh].view(np.int64)),
                    pa.array(ids[first_row + row[fresh]]), pa.array(n_lines[row[fresh]].astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(line.astype(np.int32)))],
                    [*KEY, "doc_id", "n_lines", "lines"])

    return run


def _groups(a: np.ndarray, b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows: where each key starts, and which rows bring a new document of their key."""
    key = np.ones(len(a), bool)
    key[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    fresh = key.copy()
    fresh[1:] |= doc[1:] != doc[:-1]
    return np.flatnonzero(key), fresh


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last key of this range with their numbers of documents."""
    part = TaskContext.get().partitionId()
    ends: list[list] = []  # at most the first and the latest key: [key, documents, last document]
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, doc = (batch.column(k).to_numpy() for k in range(3))
        starts, fresh = _groups(a, b, doc)
        counts = np.add.reduceat(fresh.astype(np.int64), starts)
        for g in dict.fromkeys((0, len(starts) - 1)):
            at, last = starts[g], (starts[g + 1] if g + 1 < len(starts) else len(a)) - 1
            key, n = (int(a[at]), int(b[at])), int(counts[g])
            if ends and ends[-1][0] == key:
                ends[-1][1] += n - int(ends[-1][2] == doc[at])
                ends[-1][2] = doc[last]
            else:
                ends = [*ends[:1], [key, n, doc[last]]]
    if ends:
        yield pa.RecordBatch.from_arrays([
            pa.array([part] * len(ends), pa.int32()), pa.array([e[0][0] for e in ends], pa.int64()),
            pa.array([e[0][1] for e in ends], pa.int64()), pa.array([e[1] for e in ends], pa.int64())],
            ["part", *KEY, "docs"])


def _repeats(min_docs: int, crossing: dict[tuple[int, int], tuple[int, int]]):
    """Stream sorted hashes; pass on every occurrence outside the largest document of a repeated key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: list[pa.RecordBatch] = []  # rows of a key that has not yet met enough documents
        open_key, seen, top, latest = None, 0, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0] if held else batch
            if held:
                seen, top, latest = 0, None, None
            held = []
            a, b, doc = (rows.column(k).to_numpy() for k in range(3))
            starts, fresh = _groups(a, b, doc)
            stops = np.append(starts[1:], len(a))
            docs = np.add.reduceat(fresh.astype(np.int64), starts)
            keep = doc[starts].copy()  # the largest document comes first
            goes_on = (int(a[0]), int(b[0])) == open_key and top is not None
            if goes_on:
                docs[0] += seen - int(latest == doc[0])
                keep[0] = top
            last = (int(a[-1]), int(b[-1]))
            seen, top, latest, open_key = int(docs[-1]), keep[-1], doc[-1], last
            total = docs.copy()
            drop_all = np.zeros(len(starts), bool)
            for g in dict.fromkeys((0, len(starts) - 1)):
                if found := crossing.get((int(a[starts[g]]), int(b[starts[g]]))):
                    total[g], drop_all[g] = found[0], found[1] != part
            if total[-1] < min_docs and last not in crossing:  # undecided: more rows of this key may follow
                held = [rows.slice(int(starts[-1]))]
            size = stops - starts
            dropped = np.repeat(total >= min_docs, size) & (np.repeat(drop_all, size) | (doc != np.repeat(keep, size)))
            if dropped.any():
                yield rows.filter(pa.array(dropped)).select(["doc_id", "n_lines", "lines"])

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for n, lines in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
            keep = np.ones(n, bool)
            keep[lines.values.to_numpy()] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(maps, pa.binary())], ["doc_id", "keep"])


def line_bitmaps(documents: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id`` and ``keep`` for each document that loses lines: a zlib-packed bitmap, one bit a line.

    A line's key is the line without outer ASCII white space, A-Z lower-cased.
    Keys of at least ``min_chars`` characters found in at least ``min_docs``
    documents stay only in the largest ``doc_id`` that holds them, there at
    every place. ``doc_id`` must not be null; rows that repeat a ``doc_id``
    count as one document and should hold the same text. Null and empty texts
    have one empty line, which is never dropped.
    """
    shared_dir(documents.sparkSession)
    order = [*KEY, F.desc("doc_id")]
    # checkpointed, so that both passes see the same ranges, also after a lost executor
    ranges = (documents.select("doc_id", "text")
              .mapInArrow(_hash_lines(min_chars), "hash_a long, hash_b long, doc_id long, n_lines int, lines array<int>")
              .repartitionByRange(*order).sortWithinPartitions(*order).checkpoint())
    crossing: dict[tuple[int, int], tuple[int, int]] = {}
    parts: dict[tuple[int, int], int] = {}
    for row in sorted(ranges.mapInArrow(_borders, "part int, hash_a long, hash_b long, docs long").collect()):
        key = (row["hash_a"], row["hash_b"])
        total, first = crossing.get(key, (0, row["part"]))
        crossing[key] = (total + row["docs"], first)
        parts[key] = parts.get(key, 0) + 1
    crossing = {key: found for key, found in crossing.items() if parts[key] > 1}
    return (ranges.mapInArrow(_repeats(min_docs, crossing), "doc_id long, n_lines int, lines array<int>")
            .groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"), F.flatten(F.collect_list("lines")).alias("lines"))
            .mapInArrow(_pack, "doc_id long, keep binary"))


def kept_text(text: str, keep: bytes | None) -> tuple[str, int, int]:
    """The text without dropped lines, its number of lines, and how many were dropped."""
    n = text.count("\n") + 1
    if keep is None:
        return text, n, 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n)
    return "\n".join(line for line, stays in zip(text.split("\n"), bits, strict=True) if stays), n, n - int(bits.sum())


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(None, 1, 0) if text is None else kept_text(text, keep)
                 for text, keep in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        texts, lines, dropped = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(lines, pa.int64()),
                                          pa.array(dropped, pa.int64())], ["row", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(documents: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The documents, all columns, with ``text`` without repeated lines, plus ``n_lines`` and ``n_dropped``.

    See ``line_bitmaps`` for what is dropped. ``n_lines`` counts before
    dropping. A null text stays null. Own columns ``n_lines`` or ``n_dropped``
    of the input are replaced.
    """
    rest = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    marked = documents.join(line_bitmaps(documents, min_chars, min_docs).withColumnRenamed("keep", "__keep"),
                            "doc_id", "left")
    fields = documents.select(*rest).schema
    row = F.struct(*rest).alias("row")
    out = marked.select(row, "text", "__keep").mapInArrow(
        _apply, f"row {fields.simpleString()}, text string, n_lines long, n_dropped long")
    return out.select(*[F.col(f"row.`{c}`") if c != "text" else F.col("text") for c in documents.columns
                        if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
