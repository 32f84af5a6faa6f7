"""Token counts, encodings and packing against the public libraries."""

from __future__ import annotations

import os
import random
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revmart.llm import packing, sentencepiece_codec, token_counts
from tests.llm.conftest import ODD_TEXTS

TEXTS = [t or "" for t in ODD_TEXTS]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(odd_docs, no_docs):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = {k: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for k, t in enumerate(TEXTS * 2)}
    got = {r.id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(odd_docs, path).collect()}
    assert got == want
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_encoding_and_decoding_equal_the_library(odd_docs, no_docs):
    path = vocabulary("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = sentencepiece_codec.encode_texts(odd_docs, path).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        ids = [*library.encode(TEXTS[row.id % len(TEXTS)]), library.eos_id()]
        assert row.ids == " ".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids) == sentencepiece_codec.PieceCodec.of(path).decode(ids)
        assert row.corrected == 0
    assert sentencepiece_codec.encode_texts(no_docs, path).count() == 0


def test_packed_sequences_hold_every_document_once(odd_docs, no_docs):
    path, length = vocabulary("word_bpe_49k.json"), 64
    library = Tokenizer.from_file(path)
    pieces = packing.token_pieces(odd_docs, path, end_id=0, length=length)
    placed = packing.pack(pieces, length, group_pieces=20)
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(placed).collect()}
    assert max(map(len, whole.values())) <= length
    found: dict[int, list[int]] = {}
    rows = sorted(placed.collect(), key=lambda r: (r.id, r.piece))
    for row in rows:
        assert row.start == length * row.piece == len(found.setdefault(row.id, []))
        found[row.id] += whole[row.sequence_id][row.offset : row.offset + row.length].tolist()
    assert found == {k: [*library.encode(t, add_special_tokens=False).ids, 0] for k, t in enumerate(TEXTS * 2)}
    assert sum(map(len, whole.values())) == sum(r.length for r in rows)
    assert packing.pack(packing.token_pieces(no_docs, path, end_id=0)).count() == 0


def test_best_fit_takes_the_tightest_open_sequence():
    assert packing.best_fit([7, 6, 3, 2, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 7, 6, 8])
    lengths = sorted(np.random.default_rng(1).integers(1, 100, 500).tolist(), reverse=True)
    room, bins = [], []
    for size in lengths:
        fits = [(r, -k) for k, r in enumerate(room) if r >= size]
        k = -min(fits)[1] if fits else len(room)
        room[k:k + 1] = [(room[k] if fits else 100) - size]
        bins.append(k)
    assert len(set(packing.best_fit(lengths, 100)[0])) == len(room)


def test_remembered_chunks_stay_under_their_limit(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 4000)
    chunks = packing.ChunkIds(vocabulary("word_bpe_49k.json"))
    for k in range(50):
        text = " ".join(f"w{j}x" for j in range(40 * k, 40 * k + 40))
        assert chunks.ids([text]) == chunks.by_library([text])
        assert sum(len(c) + len(ids) for c, ids in chunks.known.items()) == chunks.known_bytes < 6000


def test_chunks_are_split_into_words_like_the_library():
    # Made up: apostrophes, endings, numbers and white space of several scripts in any order.
    signs = ["'", "s", "t", "re", "ve", "ll", "m", "d", "r", "l", " ", "\n", "\t", "1", "½", "!", ".", "é", "日", "🙂", "\u3000", "\x1c", "\x85", "İ", "Σ", "e\u0301", "٣", "’", "\u200b"]
    draw = random.Random(7)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 25))) for _ in range(5000)]
    chunks = packing.ChunkIds(vocabulary("word_bpe_49k.json"))
    assert chunks.ids(texts) == chunks.by_library(texts)


def test_new_chunks_are_encoded_together_and_remembered_compactly():
    chunks = packing.ChunkIds(vocabulary("word_bpe_49k.json"))
    chunks.ids(["warm up"])
    text, calls = " ".join(f"chunk{k}." for k in range(50_000)), []
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        chunks.ids([text])
    finally:
        sys.setprofile(None)
    assert len(calls) < 10_000  # no call for each chunk

    chunks.forget()
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        chunks.ids([text])
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert chunks.known_bytes < held < 3 * chunks.known_bytes
