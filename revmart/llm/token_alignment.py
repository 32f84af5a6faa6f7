"""Alignment of two tokenizers on the same texts: which tokens of one overlap which of the other.

A byte-level BPE vocabulary (A) and a SentencePiece model (B) both encode a text with a space before it.
The tokens of each side are the rows of a token-by-byte incidence matrix in compressed sparse rows.  The
product of A with the transpose of B, row by row, has an entry for every pair of tokens that overlap, and
its value is the number of shared bytes: the links.  Bytes where tokens of both sides end cut a text
into groups; the product of the two token-by-group matrices has an entry for every two tokens that share one.

Links are also counted over the whole corpus by their pair of ids.  Texts are read in chunks of some
megabytes; a chunk keeps its distinct pairs once and its links as numbers of these.  Only the distinct pairs
are shuffled and summed up, and each chunk then gets the sums of its own pairs.

A text has no tokens if it is null or empty, or if the bytes of either side's tokens aren't the text's (a
literal space mark, for instance).  Special strings inside texts are plain text.  Texts of any length are
encoded whole, repeated rows are counted each, an empty table gives an empty result, and only the id and
text columns are read.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.llm.bpe import byte_letters
from revmart.llm.work import stored

#: Bytes of text that are encoded at once.
BLOCK_BYTES = 1 << 20
#: Bytes of text whose links are numbered together.
CHUNK_BYTES = 8 << 20
#: Letters of distinct words whose ids a worker remembers (some 100 MB); the memory is emptied when full.
KNOWN_LETTERS = 4 << 20
WORDS_AT_ONCE = 2000
SPACE = "▁"


class Rows(NamedTuple):
    """A 0/1 matrix in compressed sparse rows: where each row starts, and the columns of its ones."""

    start: np.ndarray
    column: np.ndarray


def spans(size: np.ndarray) -> Rows:
    """Rows that lie behind one another: each has the next size columns."""
    return Rows(np.append(0, np.cumsum(size)), np.arange(size.sum()))


def owners(size: np.ndarray) -> Rows:
    """The transpose of spans: every row has one column, the span that covers it."""
    return Rows(np.arange(size.sum() + 1), np.repeat(np.arange(len(size)), size))


def product(one: Rows, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the entries of one times other.

    Each row of the product adds up the rows of other that the row of one names.  Columns rise along
    with the rows here, so that terms of one entry are neighbours.
    """
    count = np.diff(other.start)[one.column]
    row = np.repeat(np.repeat(np.arange(len(one.start) - 1), np.diff(one.start)), count)
    behind = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    column = other.column[np.repeat(other.start[one.column], count) + behind]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (column[1:] != column[:-1]))[: len(row)])
    return row[new], column[new], np.diff(new, append=len(row))


class Aligned:
    """The tokens of some texts, behind one another, and how they overlap."""

    def __init__(self, ids: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray], counts: tuple[np.ndarray, np.ndarray]) -> None:
        """ids and byte sizes of the tokens of both sides, and how many each text has."""
        self.ids, self.sizes, self.counts = ids, sizes, counts
        ends = [np.cumsum(size) for size in sizes]
        self.cuts = np.intersect1d(*ends, assume_unique=True)
        self.groups = [np.searchsorted(self.cuts, end) for end in ends]
        self.text = [np.repeat(np.arange(len(count)), count) for count in counts]

    @cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in A, place in B and shared bytes of every two tokens that overlap."""
        return product(spans(self.sizes[0]), owners(self.sizes[1]))

    def group_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Place in A and place in B of every two tokens that share a group."""
        return product(Rows(np.arange(len(self.groups[0]) + 1), self.groups[0]), self._group_rows)[:2]

    @property
    def _group_rows(self) -> Rows:
        return Rows(np.searchsorted(self.groups[1], np.arange(len(self.cuts) + 1)), np.arange(len(self.groups[1])))

    def n_group_links(self) -> np.ndarray:
        """Pairs of tokens that share a group, per text, from the sizes of the product's rows alone."""
        return np.bincount(self.text[0], np.diff(self._group_rows.start)[self.groups[0]], len(self.counts[0])).astype(np.int64)

    def n_groups(self) -> np.ndarray:
        last = np.append(np.diff(self.groups[0]) > 0, True)[: len(self.groups[0])]
        return np.bincount(self.text[0][last], minlength=len(self.counts[0]))


class TokenAligner:
    """Encodes texts with both tokenizers and aligns the results."""

    def __init__(self, vocabulary: str, model: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.one = Tokenizer.from_file(vocabulary)
        self.one.encode_special_tokens = True
        self.other = other = SentencePieceProcessor(model_file=model)
        with open(vocabulary, encoding="utf-8") as file:
            entries = json.load(file)["model"]["vocab"]
        letters = byte_letters()
        byte_token = {k: bytes(map(letters.__getitem__, entry)) for entry, k in entries.items() if letters.keys() >= set(entry)}
        pieces = [other.id_to_piece(k) for k in range(other.get_piece_size())]
        self.bytes = (
            [byte_token.get(k, b"") for k in range(max(entries.values()) + 1)],
            [bytes([int(p[3:5], 16)]) if other.is_byte(k) else p.replace(SPACE, " ").encode() for k, p in enumerate(pieces)],
        )
        self.size = tuple(np.array(list(map(len, tokens)), np.int64) for tokens in self.bytes)
        # Each id as text, with either mark that may stand behind it.
        self.written = pa.array([f"{k}{mark}" for tokens, marks in zip(self.bytes, (",|", ",;"), strict=True) for k in range(len(tokens)) for mark in marks])

        # Neither side joins a word to the next space, unless a piece of the model does.
        crossing = any(SPACE in p.lstrip(SPACE) for k, p in enumerate(pieces) if not other.is_byte(k))
        self.words = regex.compile(r"(?!)" if crossing else r"(?<=\S) (?=\S)")
        self.forget()

    def forget(self) -> None:
        """Empties the memory of words."""
        self.number: dict[str, int] = {}
        self.known_letters = 0
        self.known_ids = [np.zeros(0, np.int64)] * 2
        self.known_counts = [np.zeros(0, np.int64)] * 2
        self.faithful = np.zeros(0, bool)

    def _encode(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bool]]:
        """Ids of both sides and how many each word has, for words that are encoded as one text.

        Words whose tokens can't be told apart that way, or aren't the words' bytes, are halved until they
        can; the last flag says whether the bytes are right.
        """
        text = " ".join(words)
        spelled = f" {text}".encode()
        sides = [self.one.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids, self.other.encode(text, num_threads=1)]
        right = all(b"".join(map(tokens.__getitem__, ids)) == spelled for tokens, ids in zip(self.bytes, sides, strict=True))
        ids = [np.array(side, np.int64) for side in sides]
        if right:
            ends = np.cumsum([len(w.encode()) + 1 for w in words])
            token_ends = [np.cumsum(size[k]) for size, k in zip(self.size, ids, strict=True)]
            upto = [np.searchsorted(t, ends, "right") for t in token_ends]
            right = all((t[n - 1] == ends).all() for t, n in zip(token_ends, upto, strict=True))
        if right:
            yield *ids, *(np.diff(n, prepend=0) for n in upto), True
        elif len(words) == 1:
            yield *(np.zeros(0, np.int64),) * 2, *(np.zeros(1, np.int64),) * 2, False
        else:
            half = len(words) // 2
            yield from self._encode(words[:half])
            yield from self._encode(words[half:])

    def _learn(self, words: list[str]) -> None:
        """Remembers the ids of new words, each with a space before it."""
        # Space marks at the end of a word could merge with that of the next one.
        loose = [w for w in words if w[-1] == " "]
        words = [w for w in words if w[-1] != " "]
        parts = [words[k : k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)] + [[w] for w in loose]
        one, other, count_one, count_other, right = zip(*chain.from_iterable(map(self._encode, parts)), strict=True)
        self.known_ids = [np.concatenate([old, *new]) for old, new in zip(self.known_ids, (one, other), strict=True)]
        self.known_counts = [np.concatenate([old, *new]) for old, new in zip(self.known_counts, (count_one, count_other), strict=True)]
        self.faithful = np.append(self.faithful, np.repeat(right, list(map(len, count_one))))
        self.number.update(zip(chain(words, loose), range(len(self.number), len(self.faithful)), strict=True))
        self.known_letters += sum(map(len, chain(words, loose)))

    def align(self, texts: list[str]) -> Aligned:
        """texts must not be null."""
        if self.known_letters > KNOWN_LETTERS:
            self.forget()
        split = [self.words.split(t) if t else [] for t in texts]
        if new := list(set().union(*split).difference(self.number)):
            self._learn(new)
        word = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64)
        text = np.repeat(np.arange(len(texts)), list(map(len, split)))
        unfaithful = np.bincount(text, ~self.faithful[word], len(texts)) > 0
        word, text = word[~unfaithful[text]], text[~unfaithful[text]]
        ids, counts = [], []
        for known, size in zip(self.known_ids, self.known_counts, strict=True):
            every = spans(size)
            ids.append(known[product(Rows(np.arange(len(word) + 1), word), every)[1]])
            counts.append(np.bincount(text, size[word], len(texts)).astype(np.int64))
        return Aligned(tuple(ids), tuple(size[k] for size, k in zip(self.size, ids, strict=True)), tuple(counts))

    def groups_as_text(self, aligned: Aligned) -> list[bytes]:
        """The groups of each text, ``a1,a2|b1;a3|b2,b3``: ids of A, then of B, group by group."""
        group = np.concatenate(aligned.groups)
        side = np.repeat([0, 1], [len(k) for k in aligned.ids])
        last = np.concatenate([np.append(np.diff(g) > 0, True)[: len(g)] for g in aligned.groups])
        entry = 2 * (np.concatenate(aligned.ids) + side * len(self.bytes[0])) + last
        written = self.written.take(pa.array(entry[np.argsort(2 * group + side, kind="stable")]))
        end = np.append(0, np.cumsum(sum(aligned.counts)))
        _, offsets, data = written.buffers()
        offset = np.frombuffer(offsets, np.int32)[end].tolist() if len(written) else [0] * len(end)
        data = memoryview(data or b"")
        return [bytes(data[a : max(a, b - 1)]) for a, b in zip(offset[:-1], offset[1:], strict=True)]


_open: dict[tuple[str, str], TokenAligner] = {}


def _aligner(vocabulary: str, model: str) -> TokenAligner:
    """One per worker process and pair of files, so that later tasks find the words of earlier ones."""
    if (vocabulary, model) not in _open:
        _open[vocabulary, model] = TokenAligner(vocabulary, model)
    return _open[vocabulary, model]


def _blocks(texts: pa.Array, most: int) -> Iterator[slice]:
    """Rows whose texts have most bytes together, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + most, "right")))
        yield slice(begin, end)
        begin = end


def align_texts(docs: DataFrame, vocabulary: str, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, groups (``a1,a2|b1;a3|b2,b3`` in ids) and links of every document.

    links is an array of (a, b, bytes): places of two tokens that overlap, from 0, and their shared bytes.
    vocabulary is a byte-level file of the tokenizers library and model one of the sentencepiece library; every
    executor must be able to open both.
    """
    fields = ("a", "b", "bytes")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabulary, model)
        for batch in batches:
            for rows in _blocks(batch.column(1), BLOCK_BYTES):
                found = aligner.align(pc.fill_null(batch.column(1)[rows], "").to_pylist())
                one, other, size = found.links
                text = found.text[0][one]
                first = [np.append(0, np.cumsum(count)) for count in found.counts]
                structs = pa.StructArray.from_arrays([pa.array(v.astype(np.int32)) for v in (one - first[0][text], other - first[1][text], size)], fields)
                edges = np.append(0, np.cumsum(np.bincount(text, minlength=len(found.counts[0])))).astype(np.int32)
                groups = pa.array([g.decode() for g in aligner.groups_as_text(found)], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], groups, pa.ListArray.from_arrays(edges, structs)], ["id", "groups", "links"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(aligned, f"id {kind}, groups string, links array<struct<a:int,b:int,bytes:int>>")


def _numbered(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Counts of every document, its links as numbers of its chunk's pairs, and with each chunk's first
    document these pairs and how often the chunk has them."""

    def chunk_rows(ids: pa.Array, texts: pa.Array, aligner: TokenAligner, chunk: int) -> pa.RecordBatch:
        counts, digests, pairs, n_links = [], [], [], []
        for rows in _blocks(texts, BLOCK_BYTES):
            found = aligner.align(texts[rows].to_pylist())
            one, other, _ = found.links
            pairs.append(found.ids[0][one] << 32 | found.ids[1][other])
            n_links.append(np.bincount(found.text[0][one], minlength=len(found.counts[0])))
            counts.append(np.stack([*found.counts, found.n_groups(), found.n_group_links()]))
            digests += [hashlib.sha256(g).hexdigest() if g else "" for g in aligner.groups_as_text(found)]
        distinct, number, often = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        # Frequent pairs get small numbers, which compress well.
        by_count = np.argsort(-often, kind="stable")
        place = np.empty(len(distinct), "<u4")
        place[by_count] = np.arange(len(distinct))
        n_links = np.concatenate(n_links)
        ends = np.append(0, 4 * np.cumsum(n_links))
        links = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(place[number])]).cast(pa.binary())
        first = lambda values: pa.array([values, *[None] * (len(ids) - 1)], pa.list_(pa.int64()))
        numbers = [pa.array(column) for column in (*np.concatenate(counts, axis=1), n_links)]
        columns = [pa.repeat(pa.scalar(chunk, pa.int64()), len(ids)), ids, *numbers, pa.array(digests, pa.string()), links, first(distinct[by_count]), first(often[by_count])]
        return pa.RecordBatch.from_arrays(columns, names)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = _aligner(vocabulary, model), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for rows in _blocks(texts, CHUNK_BYTES):
                yield chunk_rows(batch.column(0)[rows], texts[rows], aligner, chunk)
                chunk += 1

    names = ["chunk", "id", "n_a", "n_b", "n_groups", "n_group_links", "n_links", "groups_sha256", "links", "pairs", "often"]
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(numbered, f"chunk long, id {kind}, n_a long, n_b long, n_groups long, n_group_links long, n_links long, groups_sha256 string, links binary, pairs array<long>, often array<long>")


def pair_counts(used: DataFrame) -> DataFrame:
    """pair, count and best of every pair of ids: how many links have it, and whether no other pair with the
    same id of B has more.  used holds pair (id of A above 32 bits, then id of B) and often."""
    counted = used.groupBy("pair").agg(F.sum("often").alias("count")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = counted.groupBy("b").agg(F.max("count").alias("highest"))  # one row for each id of B at most
    return counted.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def alignment_counts(docs: DataFrame, vocabulary: str, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of every document's tokens, groups and links, and how common its links are in the corpus.

    n_best counts the links whose pair is the most frequent one of its id of B, and count_sum adds up the
    corpus-wide counts of all links' pairs.  groups_sha256 is the digest of what align_texts returns as groups,
    '' without tokens; n_group_links counts the pairs of tokens that share a group.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    numbered = stored(_numbered(texts, vocabulary, model), "numbered-links", compression="zstd")
    chunks = numbered.filter("pairs is not null")
    used = chunks.select(F.col("chunk").alias("owner"), F.posexplode(F.arrays_zip("pairs", "often")).alias("place", "link")).select("owner", "place", F.col("link.pairs").alias("pair"), F.col("link.often").alias("often"))
    known = used.join(pair_counts(used), "pair").select("owner", "place", "count", "best")
    kept = ["id", "n_a", "n_b", "n_groups", "n_group_links", "n_links"]

    def weighed(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        count, best = np.zeros((2, len(pairs)), np.int64)
        place = pairs.column("place").to_numpy()
        count[place], best[place] = pairs.column("count").to_numpy(), pairs.column("best").to_numpy()
        links = [np.frombuffer(part, "<u4") for part in documents.column("links").to_pylist()]
        sums = [pa.array([int(values[part].sum()) for part in links], pa.int64()) for values in (best, count)]
        return pa.table([*(documents.column(c) for c in kept), *sums, documents.column("groups_sha256")], [*kept, "n_best", "count_sum", "groups_sha256"])

    by_chunk = numbered.select("chunk", *kept, "groups_sha256", "links").groupBy("chunk")
    kind = docs.schema[id_col].dataType.simpleString()
    return by_chunk.cogroup(known.groupBy("owner")).applyInArrow(weighed, f"id {kind}, n_a long, n_b long, n_groups long, n_group_links long, n_links long, n_best long, count_sum long, groups_sha256 string")
