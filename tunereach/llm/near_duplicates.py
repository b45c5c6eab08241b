"""Near-duplicate documents: MinHash banding, links confirmed on whole shingle sets, connected components.

1. Every document becomes the set of its distinct word shingles. Documents
   with equal sets are one class, and only the smallest document of a class
   goes on, so thousands of exact copies cost one.
2. ``BANDS * ROWS`` universal hash minima of the set, 16 bits of each, are its
   signature, and runs of ``ROWS`` of them its bands. Two sets of similarity 0.8
   share no band with a probability of 5e-8.
3. The members of each band bucket are gathered around its smallest document.
   Most buckets of one group of copies have the same one, so a document is sent
   about once or twice, not once for each band.
4. Gathered documents are verified by signature: one without a partner that
   agrees in enough minima can't be linked and stays behind.
5. Only then are the texts of the others sent. All shared shingles are counted on
   the full sets with one matrix product, and only a spanning set of confirmed
   links leaves the task. A large gathering is dealt in blocks, each with the
   smallest document: what is linked to it in any block belongs together, so near
   copies cost one comparison each. Documents not linked to it meet the members of
   other blocks that share a band with one of them, again by signature first.
6. Alternating large-star and small-star steps turn links into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunereach.llm import textarrays
from tunereach.llm.components import connected_components
from tunereach.session import shared_dir

BANDS, ROWS = 32, 4
MISS = 1e-7  # probability that the signatures of linked documents agree too little
FEW = 1_000_000  # ids that are sent to every task, 8 MB; more are joined by a shuffle
BLOCK = 1_000_000  # shingles in one block of a gathering; a document counts as at least 500


def _sign(size: int):
    rng = np.random.Generator(np.random.PCG64(21))
    factors = rng.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
    terms = rng.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in textarrays.chunks(batch.column(1)):
                sets, bounds = textarrays.distinct(*textarrays.shingles(data, offsets, size))
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                at = bounds[:-1][full]
                keys = np.zeros((2, len(sizes)), np.uint64)
                minima = np.zeros((len(sizes), BANDS * ROWS), np.uint16)
                if len(full):
                    # equal sets have equal sums and equal exclusive ors of their mixed hashes
                    keys[0, full] = np.add.reduceat(textarrays.mix(sets), at)
                    keys[1, full] = np.bitwise_xor.reduceat(textarrays.mix(sets + np.uint64(1)), at)
                    for k in range(BANDS * ROWS):
                        minima[full, k] = textarrays.mix(np.minimum.reduceat(sets * factors[k] + terms[k], at)) >> np.uint64(48)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sizes)), pa.array(sizes, pa.int64()),
                    pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(minima.shape[1] * 2), len(sizes), [None, pa.py_buffer(minima)])
                    .cast(pa.binary())], ["doc_id", "n_shingles", "set_sum", "set_xor", "minima"])

    return run


def signatures(documents: DataFrame, shingle: int) -> DataFrame:
    """Per document: its number of distinct shingles, a 128-bit key of the whole set, and 16 bits of each minimum."""
    return documents.select("doc_id", "text").mapInArrow(
        _sign(shingle), "doc_id long, n_shingles long, set_sum long, set_xor long, minima binary")


def least_agreement(percent: int) -> int:
    """Equal minima that linked documents have at least, but for a probability of ``MISS``."""
    n, p, below = BANDS * ROWS, percent / 100, 0.0
    for k in range(n + 1):
        below += math.comb(n, k) * p**k * (1 - p) ** (n - k)
        if below > MISS:
            return k
    return n


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows with equal first ``keys`` columns, across batch borders."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in range(keys)])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        bounds = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            key = tuple(values[:, a].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def shared_counts(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many elements each two of the sets share, counted exactly."""
    n = len(bounds) - 1
    rows = np.repeat(np.arange(n), np.diff(bounds))
    order = np.argsort(sets, kind="stable")
    ordered = sets[order]
    fresh = np.concatenate(([True], ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, bool)
    column = np.cumsum(fresh) - 1
    common = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    rows, column = rows[order][common], column[common]
    if len(column):
        column = np.cumsum(np.concatenate(([0], np.diff(column) > 0)))
    shared = np.zeros((n, n), np.float32)  # exact up to 2**24
    width = max(64, min(8192, (4 << 20) // max(n, 1)))
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [a, a + width])
        present = np.zeros((n, width), np.float32)
        present[rows[lo:hi], column[lo:hi] - a] = 1
        shared += present @ present.T
    return shared


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, 3):
            ids = group.column(3).to_numpy()
            if len(ids) < 2:
                continue
            parts = [textarrays.distinct(*textarrays.shingles(data, offsets, size))
                     for column in group.column(4).chunks for _, data, offsets in textarrays.chunks(column)]
            sets = np.concatenate([p[0] for p in parts])
            sizes = np.concatenate([np.diff(p[1]) for p in parts])
            shared = shared_counts(sets, np.concatenate(([0], np.cumsum(sizes)))).astype(np.int64)
            linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
            np.fill_diagonal(linked, True)
            order = np.argsort(ids, kind="stable")
            ids, linked = ids[order], linked[order][:, order]
            label = np.arange(len(ids))
            while True:  # each takes the smallest label that it is linked to
                now = np.where(linked, label[None, :], len(ids)).min(axis=1)
                now = now[now]
                if (now == label).all():
                    break
                label = now
            moved = ids > ids[label]
            if moved.any():
                centre = np.full(int(moved.sum()), group.column(0)[0].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(centre), pa.array(ids[moved]), pa.array(ids[label][moved])],
                                                 ["centre", "high", "low"])

    return run


def _partners(percent: int):
    """Drop documents without a partner in their group that agrees in enough minima."""
    least = least_agreement(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, 3):
            if group.num_rows < 2:
                continue
            group = group.combine_chunks()
            minima = np.frombuffer(b"".join(group.column(4).to_pylist()), np.uint16).reshape(group.num_rows, -1)
            found = np.zeros(group.num_rows, bool)
            for a in range(0, len(minima), 256):
                some = minima[a : a + 256]
                equal = np.zeros((len(some), len(minima)), np.uint8)
                for mine, all_of_them in zip(some.T, minima.T, strict=True):
                    equal += mine[:, None] == all_of_them[None, :]
                equal[np.arange(len(some)), a + np.arange(len(some))] = 0
                found[a : a + 256] = (equal >= least).any(axis=1)
            if found.any():
                yield from group.select(range(4)).filter(pa.array(found)).to_batches()

    return run


def _compare(documents: DataFrame, signed: DataFrame, dealt: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between the documents that ``dealt`` sends to the same ``centre``, ``one`` and ``two``."""
    key = ["centre", "one", "two"]
    near = (dealt.join(signed.select("doc_id", "minima"), "doc_id").select(*key, "doc_id", "minima")
            .repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(_partners(percent), "centre long, one int, two int, doc_id long").checkpoint())
    texts, needed = documents.select("doc_id", "text"), near.select("doc_id").distinct()
    if near.count() <= FEW:
        texts = texts.join(F.broadcast(needed), "doc_id", "left_semi")
    return (near.join(texts, "doc_id").select(*key, "doc_id", "text").repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(_confirm(shingle, percent), "centre long, high long, low long")).checkpoint()


def _blocks(members: DataFrame, name: str) -> DataFrame:
    return members.groupBy("centre").agg(F.ceil(F.sum("weight") / BLOCK).cast("int").alias(name))


def _own(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def _every(blocks: str) -> Column:
    return F.expr(f"sequence(0, {blocks} - 1)")


def near_links(documents: DataFrame, signed: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links (``high``, ``low``) that connect all documents of ``signed`` that belong together."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substring("minima", k * (2 * ROWS) + 1, F.lit(2 * ROWS))))
    buckets = signed.select("doc_id", (F.col("n_shingles") + 500).alias("weight"), F.explode(bands).alias("band"))
    centres = buckets.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).filter("n > 1")
    places = buckets.join(centres.drop("n"), "band").checkpoint()

    def members(rows: DataFrame) -> DataFrame:
        return rows.groupBy("centre", "doc_id").agg(F.first("weight").alias("weight"))

    gathered = members(places).checkpoint()
    # a written table of the few split gatherings lets Spark send it around or split the largest ones in the join
    split = _blocks(gathered, "blocks").filter("blocks > 1").checkpoint()
    sized = gathered.join(split, "centre", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    blocks = F.when(F.col("doc_id") == F.col("centre"), _every("blocks")).otherwise(F.array(_own("blocks")))
    dealt = sized.select("centre", F.explode(blocks).alias("one"), F.lit(0).alias("two"), "doc_id")
    links = _compare(documents, signed, dealt, shingle, percent)

    # those of a split gathering that their block does not connect to the centre have yet to meet the other blocks
    found = links.filter("low = centre").select("centre", F.col("high").alias("doc_id"))
    apart = (sized.filter("blocks > 1 and doc_id != centre").join(found, ["centre", "doc_id"], "left_anti")
             .select("centre", "doc_id", "weight").checkpoint())
    if apart.isEmpty():
        return links.select("high", "low")
    own = places.join(split.select("centre"), "centre", "left_semi")
    shared = own.join(apart, ["centre", "doc_id"], "left_semi").select("band").distinct()
    others = members(own.join(shared, "band", "left_semi")).checkpoint()
    sizes = _blocks(apart, "rows").join(_blocks(others, "columns"), "centre").checkpoint()
    dealt = (apart.join(sizes, "centre").select("centre", _own("rows").alias("one"), F.explode(_every("columns")).alias("two"), "doc_id")
             .unionByName(others.join(sizes, "centre").select(
                 "centre", F.explode(_every("rows")).alias("one"), _own("columns").alias("two"), "doc_id")).distinct())
    return links.unionByName(_compare(documents, signed, dealt, shingle, percent)).select("high", "low")


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, the smallest ``doc_id`` of its group as ``component_id``, and ``kept``.

    Words are runs without ASCII white space, A-Z lower-cased. Two documents
    are linked when they share at least ``percent`` of all their distinct
    ``shingle``-word shingles; a group is what links connect. A text of fewer
    words is one shingle. A null, empty or blank text has no shingles and is a
    group of its own. ``doc_id`` must be unique and not null. Columns other
    than ``doc_id`` and ``text`` are ignored; an empty table gives no rows.
    """
    shared_dir(documents.sparkSession)
    signed = signatures(documents, shingle).checkpoint()
    key = ["set_sum", "set_xor"]
    first = F.min_by(F.struct("doc_id", "n_shingles", "minima"), "doc_id").alias("first")
    classes = signed.filter("n_shingles > 0").groupBy(*key).agg(first).select(*key, "first.*").checkpoint()
    found = connected_components(near_links(documents, classes.drop(*key), shingle, percent))
    classes = (classes.select(*key, "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select(*key, F.coalesce("component", "doc_id").alias("group_id")))
    return (signed.select("doc_id", "n_shingles", *key).join(classes, key, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def drop_near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, without those that have a near duplicate of smaller ``doc_id`` in their group."""
    kept = near_duplicates(documents, shingle, percent).filter("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")
