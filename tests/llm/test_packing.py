"""Packed sequences: every document comes back exactly, and little room is lost."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tunereach.llm.packing import Packer, encoder, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip(documents):
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(["the", "Café", "x1", "\n", "  ", "don't", "漢字", "🙂", "<|endoftext|>"], k=rng.randrange(400))))
            for k in range(80)]
    rows += [(100, None), (101, ""), (102, "a" * 5000)]
    own = Tokenizer.from_file(VOCABULARY)
    own.encode_special_tokens = True
    found = pack_documents(documents(rows), VOCABULARY, 2, length=128).toPandas()
    for key, text in rows:
        pieces = found[found.doc_id == key].sort_values("piece")
        ids = np.frombuffer(b"".join(bytes(t) for t in pieces.tokens), "<u4").tolist()
        assert ids == [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert (pieces.length.iloc[1:] == 128).all() and pieces.length.max() <= 128
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
    for _, sequence in found.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 128
    assert pack_documents(documents([]), VOCABULARY, 2).collect() == []


def test_control_strings_get_their_own_ids_on_demand():
    """A made-up text that holds the mark of a text's end."""
    own, text = Tokenizer.from_file(VOCABULARY), "one<|endoftext|> two"
    with open(VOCABULARY, encoding="utf-8") as file:
        spec = file.read()
    assert encoder(spec, control_strings=True)(text).tolist() == own.encode(text, add_special_tokens=False).ids
    assert len(encoder(spec)(text)) > len(encoder(spec, control_strings=True)(text))


def test_fullest_sequence_closes_first():
    packer = Packer(10, most=2)
    assert [packer.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # the third closes the one with 3 free
    assert [packer.place(n) for n in (2, 3, 4)] == [(2, 8), (0, 6), (3, 0)]


def test_other_tokenizers_run_as_they_are():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        ids = encoder(file.read())("Some plain words")
    assert ids.tolist() == Tokenizer.from_file(path).encode("Some plain words", add_special_tokens=False).ids
