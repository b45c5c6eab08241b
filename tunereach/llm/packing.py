"""Token sequences of fixed length, packed from whole documents by bounded-space online best fit.

Every task tokenizes its documents and packs them as they come, a few thousand
at a time and the largest pieces first: a piece goes into the open sequence that
it fills best. The open sequences are found through
a bitset with a bit for every amount of free space, so placing a piece takes one
shift, however many are open. Their number is fixed; when one more is needed,
the fullest closes. Nothing is shuffled, and memory does not grow with the data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

OPEN = 16_384  # sequences open at a time in a task
AHEAD = 8_000_000  # tokens that a task gathers and then places, largest pieces first
#: How byte-level vocabularies split text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def encoder(tokenizer: str, control_strings: bool = False) -> Callable[[str], np.ndarray]:
    """A function from text to token ids for the JSON text of a tokenizer.

    Control strings in a text are plain text or, with ``control_strings``, get their own ids.

    A byte-level vocabulary whose ids follow the order of its merges gives the
    same ids in tiktoken, at several times the speed; any other is run as it is.
    """
    spec = json.loads(tokenizer)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    own = Tokenizer.from_str(tokenizer)
    own.encode_special_tokens = not control_strings
    added = {t["content"] for t in spec.get("added_tokens", [])}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
    order = [model["vocab"].get(m, -1) for m in merged]
    plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
             and split.get("use_regex", True) and not spec.get("normalizer") and order == sorted(order)
             and not model.get("ignore_merges"))
    if not plain:
        return lambda text: np.array(own.encode(text, add_special_tokens=False).ids, np.uint32)
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): k for token, k in model["vocab"].items() if token not in added}
    fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if control_strings and any(t in text for t in added):
            return np.array(own.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(fast.encode_ordinary(text), np.uint32)

    return encode


class Packer:
    """Places pieces into sequences of ``length`` tokens, at most ``most`` of them open at a time."""

    def __init__(self, length: int, most: int = OPEN, first: int = 0) -> None:
        self.length, self.most, self.next = length, most, first
        self.bits, self.open = 0, 0
        self.free: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, room: int) -> int:
        sequence = self.free[room].pop()
        if not self.free[room]:
            self.bits ^= 1 << room
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece of ``size`` tokens, and its offset there."""
        fitting = self.bits >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.length, self.next
            self.next += 1
        left = room - size
        if left:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            self.free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.length - room


def _pack(tokenizer: str, end_id: int, length: int, most: int, control_strings: bool):
    names = ["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, control_strings)
        packer = Packer(length, most, TaskContext.get().partitionId() << 40)

        def placed(rows: list[tuple]) -> pa.RecordBatch:
            spots = [(0, 0)] * len(rows)
            for k in sorted(range(len(rows)), key=lambda k: -rows[k][3]):
                spots[k] = packer.place(rows[k][3])
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
            columns = [*zip(*rows, strict=True), *zip(*spots, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start, piece = 0, 0
                while start < len(ids):
                    size = (len(ids) - 1) % length + 1 if start == 0 else length  # only the first may be shorter
                    rows.append((doc, piece, start, size, ids[start : start + size].tobytes()))
                    start, piece = start + size, piece + 1
                held += len(ids)
                if held >= AHEAD:
                    yield placed(rows)
                    rows, held = [], 0
        if rows:
            yield placed(rows)

    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 1024, most: int = OPEN,
                   control_strings: bool = False) -> DataFrame:
    """A row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``tokens``, ``sequence_id``, ``offset``.

    A document is its tokens and ``end_id``. Only documents longer than
    ``length`` are cut: into pieces of that length, the first maybe shorter.
    ``tokens`` are little-endian unsigned 32-bit ids; a sequence is its pieces
    in the order of ``offset``, without gaps. A null text counts as empty: one
    piece with ``end_id`` alone. Repeated rows are packed each. A control string of
    the tokenizer inside a text is plain text, so that no text can end a document
    early; with ``control_strings`` it gets its own id. The tokenizer's file is read once, where the
    job is started, and its text sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    return documents.select("doc_id", "text").mapInArrow(
        _pack(tokenizer, end_id, length, most, control_strings),
        "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long")


def count_tokens(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """All columns but ``text``, with its ``characters`` and ``tokens``; a null text has none."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    at = texts.columns.index("text")
    kept = [(n, t) for n, t in texts.dtypes if n != "text"]
    names = [*[n for n, _ in kept], "characters", "tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            found = [(len(t), len(encode(t))) for t in (t.as_py() or "" for t in batch.column(at))]
            counts = [pa.array([f[k] for f in found], pa.int64()) for k in range(2)]
            columns = [c for k, c in enumerate(batch.columns) if k != at]
            yield pa.RecordBatch.from_arrays([*columns, *counts], names)

    schema = ", ".join(f"`{n}` {t}" for n, t in kept)
    return texts.mapInArrow(run, f"{schema}, characters long, tokens long")
