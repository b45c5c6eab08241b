"""A prefix trie of conversations: which share their first turns, and what caching those turns would save.

Each distinct turn gets a 16-byte id from its role and text, so texts are never
shuffled. Conversations are cut into segments of ``SEGMENT`` turns, which start
at the trie node where the segment before them ends. Each task adds its segments
to an adaptive radix tree over their turn ids and passes on one row for each
node at a turn's end. A first turn that a third of all conversations share thus
costs a row for each batch, not for each conversation, before rows are merged.

Totals over subtrees need no walk up the trie. A node belongs to its smallest
conversation, and a conversation owns every node of its path from some depth on.
Turns above that depth are those that an earlier conversation holds already. A
second set of radix trees over these turns alone gives the rest: a node's other
children, the leaves below it, and the text saved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunereach.llm.radix_tree import RadixTree
from tunereach.llm.running import add_running, deal_by_range

SEGMENT = 64
WIDTH = 16
NODE = ("key_a long, key_b long, above_a long, above_b long, depth long, bytes long, total_bytes long, "
        "conv_id long, n_convs long, stops long, held long, leaves long")


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of the segments in each batch; ``bytes`` is the last turn's text, ``total_bytes`` that of all turns."""
    for batch in batches:
        if not batch.num_rows:
            continue
        member, before, above_a, above_b, stops, held, leaves = (batch.column(k).to_numpy() for k in range(7))
        turns = batch.column(7)
        starts = np.concatenate(([0], np.cumsum(turns.value_lengths().to_numpy())))
        flat = turns.flatten()
        ids = b"".join(flat.field("id").to_pylist())
        # a key begins with the node that its segment continues from; the root's parts are 0
        anchors = np.stack([above_a, above_b], axis=1).astype(">i8").tobytes()
        tree = RadixTree(WIDTH)
        for k, row in enumerate(zip(member.tolist(), stops.tolist(), held.tolist(), leaves.tolist(), strict=True)):
            tree.add(anchors[k * WIDTH : (k + 1) * WIDTH] + ids[starts[k] * WIDTH : starts[k + 1] * WIDTH], *row)
        row, depth, *sums = (np.array(c, np.int64) for c in zip(*tree.nodes(), strict=True))
        turn = depth - 1
        new = (turn > 0) | (before[row] == 0)  # other anchors are nodes of the segment before
        row, turn, at = row[new], turn[new], (starts[row] + turn - 1)[new]

        def along(name: str, at: np.ndarray, where: np.ndarray, other: np.ndarray) -> pa.Array:
            """A field of the turn ``at`` where there is one, else ``other``."""
            out = other.copy()
            out[where] = flat.field(name).to_numpy()[at[where]]
            return pa.array(out)

        nothing = np.zeros(len(row), np.int64)
        yield pa.RecordBatch.from_arrays([
            along("key_a", at, turn > 0, nothing), along("key_b", at, turn > 0, nothing),
            along("key_a", at - 1, turn > 1, above_a[row]), along("key_b", at - 1, turn > 1, above_b[row]),
            pa.array(before[row] + turn), along("bytes", at, turn > 0, nothing), along("total_bytes", at, turn > 0, nothing),
            *[pa.array(c[new]) for c in sums]], [f.split()[0] for f in NODE.split(", ")])


def _nodes(segments: DataFrame) -> DataFrame:
    """The trie nodes of all segments, merged over the tasks."""
    found = segments.select("conv_id", "before", "above_a", "above_b", "stops", "held", "leaves", "turns").mapInArrow(_grow, NODE)
    same = [F.any_value(c).alias(c) for c in ("above_a", "above_b", "depth", "bytes", "total_bytes")]
    return found.groupBy("key_a", "key_b").agg(
        *same, F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "stops", "held", "leaves")])


def _segments(turns: DataFrame, turnless: DataFrame | None) -> DataFrame:
    """Up to ``SEGMENT`` consecutive turns a row, each turn with the key of its node, and the node before the first."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = F.concat_ws(":", F.length(role).cast("string"), role, text)
    order = ["turn", "id"]
    dealt = deal_by_range(turns.filter("conv_id is not null").select("conv_id", "turn", F.unhex(F.md5(named.cast("binary"))).alias("id"),
                                       F.octet_length(text).cast("long").alias("bytes")), "conv_id", order)
    placed = add_running(dealt, "conv_id", order, sums={"at": F.lit(1).cast("long"), "total_bytes": F.col("bytes")})
    # a node's key is the exclusive or of a hash of each of its turns and their places, in two times 64 bits
    marked = placed.withColumn("mark_a", F.xxhash64("at", "id")).withColumn("mark_b", F.xxhash64("id", "at", F.lit(1)))
    keyed = add_running(marked, "conv_id", order, xors={"key_a": F.col("mark_a"), "key_b": F.col("mark_b")})
    fields = F.struct("at", "id", "key_a", "key_b", "bytes", "total_bytes")
    segments = (keyed.groupBy("conv_id", (F.expr(f"(at - 1) div {SEGMENT}") * SEGMENT).alias("before"))
                .agg(F.sort_array(F.collect_list(fields)).alias("turns"),
                     *[F.min_by(F.col(f"key_{k}").bitwiseXOR(F.col(f"mark_{k}")), "at").alias(f"above_{k}") for k in "ab"]))
    if turnless is not None:
        zero = F.lit(0).cast("long")
        segments = segments.unionByName(turnless.filter("conv_id is not null").select(
            "conv_id", zero.alias("before"), F.array().cast(segments.schema["turns"].dataType).alias("turns"),
            zero.alias("above_a"), zero.alias("above_b")))
    return segments


def prefix_trie(turns: DataFrame, turnless: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's
    rows are taken by turn, null first, and equal turns in an order fixed by
    role and text. Null roles and texts count as empty, and a repeated row is
    one more turn. ``turnless`` names conversations without turns, which end at
    the root. Rows without ``conv_id`` are left out.

    Nodes: ``key_a``, ``key_b``; ``conv_id``, the smallest conversation that
    starts with the node's turns; ``depth``; ``parent_conv_id``; ``n_convs``,
    the conversations that start so, and ``n_ends``, those that end there;
    ``n_children``; ``n_leaves`` in its subtree; and ``saved_bytes``, the text
    in its subtree that a conversation repeats after an earlier one. The root
    has depth 0 and no parent. Ends: ``conv_id``, ``key_a``, ``key_b``. Without
    conversations there are no rows.
    """
    zero = F.lit(0).cast("long")
    segments = _segments(turns, turnless).checkpoint()
    last = F.try_element_at("turns", F.lit(-1))
    end = F.struct("before", *[F.coalesce(last[c], zero).alias(c) for c in ("key_a", "key_b", "total_bytes")])
    ends = segments.groupBy("conv_id").agg(F.max(end).alias("end")).select("conv_id", "end.*").drop("before").checkpoint()
    nodes = _nodes(segments.select("*", *[zero.alias(c) for c in ("stops", "held", "leaves")])).drop("stops", "held", "leaves")
    ending = ends.groupBy("key_a", "key_b").agg(F.count("*").alias("n_ends"))
    nodes = nodes.join(ending, ["key_a", "key_b"], "left").withColumn("n_ends", F.coalesce("n_ends", zero)).checkpoint()

    first = F.struct("depth", (F.col("total_bytes") - F.col("bytes")).alias("held"), "above_a", "above_b")
    owners = nodes.groupBy("conv_id").agg(F.min(first).alias("first"), F.max("depth").alias("deepest"),
                                          F.max((F.col("n_convs") == F.col("n_ends")).cast("long")).alias("leaves"))
    above = nodes.select(F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"), F.col("conv_id").alias("above"))
    owners = (owners.select("conv_id", F.col("first.depth").alias("owns_from"), "first.held", "first.above_a", "first.above_b",
                            "deepest", "leaves")
              .join(above, ["above_a", "above_b"], "left").drop("above_a", "above_b").checkpoint())

    # a conversation's turns above the nodes that it owns; one that owns none repeats another as a whole
    upto = ends.select("conv_id", "total_bytes").join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce(F.col("owns_from") - 1, F.lit(1 << 62)).alias("upto"), F.col("owns_from").isNotNull().alias("owns"),
        F.coalesce("held", "total_bytes").alias("held"), F.coalesce("leaves", zero).alias("leaves"))
    repeated = (segments.join(upto, "conv_id").filter("upto > before or (upto = 0 and before = 0)")
                .withColumn("turns", F.expr("slice(turns, 1, cast(least(upto - before, size(turns)) as int))"))
                .withColumn("stops", (F.col("owns") & (F.col("upto") <= F.col("before") + SEGMENT)).cast("long")))
    repeated = _nodes(repeated).select("key_a", "key_b", F.col("n_convs").alias("again"), "stops", "held", F.col("leaves").alias("more"))

    def known(name: str) -> Column:
        return F.coalesce(name, zero)

    return nodes.join(owners.drop("held"), "conv_id").join(repeated, ["key_a", "key_b"], "left").select(
        "key_a", "key_b", "conv_id", "depth",
        F.when(F.col("depth") > F.col("owns_from"), F.col("conv_id")).when(F.col("depth") > 0, F.col("above")).alias("parent_conv_id"),
        "n_convs", "n_ends", ((F.col("depth") < F.col("deepest")).cast("long") + known("stops")).alias("n_children"),
        (F.col("leaves") + known("more")).alias("n_leaves"),
        (known("held") - known("again") * (F.col("total_bytes") - F.col("bytes"))).alias("saved_bytes"),
    ), ends.select("conv_id", "key_a", "key_b")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids, which arrive in order and are never held together."""
    key, digest = None, hashlib.sha256()

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, digest.hexdigest())], ["key_a", "key_b", "ends_sha256"])

    for batch in batches:
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        ids = batch.column(2).to_pylist()
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)], strict=True) if ids else ():
            now = tuple(keys[:, a].tolist())
            if now != key:
                if key:
                    yield closed()
                key, digest = now, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids[a:b])).encode())
    if key:
        yield closed()


def end_digests(ends: DataFrame) -> DataFrame:
    """``key_a``, ``key_b``, ``ends_sha256``: the digest of the ids, ascending and comma-joined, that end at each node.

    A digest has to read its ids one after another, so those of one node pass
    through one task; they are streamed from Spark's sort.
    """
    return (ends.select("key_a", "key_b", "conv_id").repartition("key_a", "key_b")
            .sortWithinPartitions("key_a", "key_b", "conv_id")
            .mapInArrow(_digest, "key_a long, key_b long, ends_sha256 string"))
