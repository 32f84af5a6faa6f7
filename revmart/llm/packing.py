"""Best-fit packing of documents into training sequences of a fixed length.

Documents are tokenised whole and closed with an end id; only those longer than a sequence are cut.
Pieces are dealt at random into groups of some thousands, and each group is packed on its own by
best-fit decreasing: the longest piece first, always into the open sequence with the least room that
still takes it.  A segment tree over the possible remaining capacities finds that sequence in
logarithmic time.  A group leaves about one sequence partly empty, so packing many groups
in parallel costs next to nothing against packing all pieces in one.

A null text is an empty one and gives one piece that holds the end id alone.  Repeated rows are
packed as often as they occur.  An empty table gives an empty result.  Only the id and text columns
are read.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.llm.bpe import Merges
from revmart.llm.work import stored

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 8192
#: Bytes of text chunks and their ids that a Python worker remembers; the memory is emptied when full.
REMEMBERED_BYTES = 8 << 20
#: Kinds of characters; a word holds characters of one kind, and a number is a word of its own.
SPACE, LETTER, NUMBER, OTHER = range(4)
#: Endings that are words of their own with the apostrophe before them, as in "it's" and "we'll".
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    every, kinds = "".join(map(chr, range(sys.maxunicode + 1))), np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds


def split_words(data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of text chunks that lie behind one another in UTF-8 (size of each, at least 1), without
    white space: their bytes, the size of each word, and the number of words in each chunk."""
    letter = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = character_kinds()[letter]
    chunk = np.searchsorted(at, np.cumsum(size) - size)
    # Three more places, so that endings can be looked for behind every apostrophe.
    opens, letter = np.zeros(len(at) + 3, bool), np.append(letter, np.zeros(3, np.uint32))
    opens[chunk] = opens[len(at) :] = True
    new = opens.copy()
    new[1 : len(at)] |= (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    quote = np.flatnonzero((letter == ord("'")) & new)
    for ending in ENDINGS:
        places = [quote + k for k in range(1, len(ending) + 1)]
        hit = np.logical_and.reduce([(letter[p] == ord(c)) & ~opens[p] for p, c in zip(places, ending, strict=True)])
        for place in places:
            new[place[hit]] = False
        new[places[-1][hit] + 1] = True
    start = np.flatnonzero(new[: len(at)])
    length = np.diff(at[start], append=len(data))
    words = kind[start] != SPACE
    owner = np.searchsorted(chunk, start[words], "right") - 1
    return data[np.repeat(words, length)], length[words], np.bincount(owner, minlength=len(size))


def _bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a large string or binary array behind one another, and the size of each."""
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[ends[0] : ends[-1]], np.diff(ends)


class ChunkIds:
    """Ids of a lower-casing tokenizer that drops white space, as little-endian 32-bit bytes.

    Such a tokenizer never joins what white space separates, so a text's ids are those of its chunks.
    The distinct chunks of a batch that aren't remembered are cut into words and merged together.
    """

    _open: dict[str, ChunkIds] = {}

    def __init__(self, path: str) -> None:
        self.path, self.merges = path, Merges(path, word_end="</w>")
        self.forget()

    def forget(self) -> None:
        self.chunks, self.chunk_ids = pa.array([""], pa.large_string()), pa.array([b""], pa.large_binary())
        self.known_bytes = 0

    @property
    def known(self) -> dict[str, bytes]:
        """The remembered chunks and their ids."""
        return dict(zip(self.chunks.to_pylist(), self.chunk_ids.to_pylist(), strict=True))

    @classmethod
    def of(cls, path: str) -> ChunkIds:
        """One per worker process and file, so that later tasks find the chunks of earlier ones."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def by_library(self, texts: list[str]) -> list[bytes]:
        """The library's own ids of each text."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        return [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Ids of chunks, none of them empty."""
        data, size, words = split_words(*_bytes_of(chunks))
        ids, size = self.merges.apply_bytes(data, size) if len(size) else (size, size)
        ends = 4 * np.append(0, np.cumsum(size))[np.append(0, np.cumsum(words))]
        return pa.Array.from_buffers(pa.large_binary(), len(chunks), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])

    def remember(self, chunks: pa.Array) -> None:
        """Adds chunks that aren't known yet."""
        ids = self.encode_chunks(chunks)
        self.chunks, self.chunk_ids = pa.concat_arrays([self.chunks, chunks]), pa.concat_arrays([self.chunk_ids, ids])
        self.known_bytes += sum(int(_bytes_of(x)[1].sum()) for x in (chunks, ids))

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts."""
        whole = {k: t for k, t in enumerate(texts) if "<|" in t}  # may hold a special string
        plain = ("" if k in whole else t if t.isascii() else unicodedata.normalize("NFC", t).replace("Σ", "σ") for k, t in enumerate(texts))
        chunks = pc.split_pattern(pa.array([t.lower().replace("\n", " ") for t in plain], pa.large_string()), " ")
        held = chunks.flatten().dictionary_encode()
        if self.known_bytes > REMEMBERED_BYTES:
            self.forget()
        place = pc.index_in(held.dictionary, self.chunks)
        new = held.dictionary.filter(place.is_null())
        if len(new):
            place = place.to_numpy(zero_copy_only=False)
            place[np.isnan(place)] = np.arange(len(self.chunks), len(self.chunks) + len(new))
            place = pa.array(place.astype(np.int64))
            self.remember(new)
        found = self.chunk_ids.take(place.take(held.indices))
        data, size = _bytes_of(found)
        ends = np.append(0, np.cumsum(size))[chunks.offsets.to_numpy()].tolist()
        data = data.tobytes()
        out = [data[a:b] for a, b in pairwise(ends)]
        if whole:
            for k, ids in zip(whole, self.by_library(list(whole.values())), strict=True):
                out[k] = ids
        return out


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most length tokens: id, piece, start (tokens before it), length and ids.

    ids holds little-endian 32-bit ids.  tokenizer is a file of the tokenizers library that every
    executor can open; it must drop white space.
    """
    end, most = np.array([end_id], "<u4").tobytes(), 4 * length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids = ChunkIds.of(tokenizer)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                rows = batch.slice(begin, 500)
                texts = chunk_ids.ids(pc.fill_null(rows.column(1), "").to_pylist())
                found = [(k, at, ids[at : at + most]) for k, ids in enumerate(t + end for t in texts) for at in range(0, len(ids), most)]
                row, at, ids = zip(*found, strict=True)
                at = np.array(at)
                size = np.array([len(x) // 4 for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), pa.array((at // most).astype(np.int32)), pa.array(at // 4), pa.array(size), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "ids"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")


class RoomTree:
    """Open sequences by remaining room: a segment tree whose nodes say whether any lies below."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(most + 1)]

    def _mark(self, room: int) -> None:
        node, value = self.leaves + room, bool(self.open[room])
        while node and self.any[node] != value:
            self.any[node] = value
            node //= 2
            value = self.any[2 * node] or self.any[2 * node + 1]

    def put(self, room: int, bin_: int, offset: int) -> None:
        self.open[room].append((bin_, offset))
        self._mark(room)

    def take(self, size: int) -> tuple[int, int, int] | None:
        """Removes and returns (room, sequence, offset) of the least room that is at least size."""
        node = self.leaves + size
        while not self.any[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        bin_, offset = self.open[room].pop()
        self._mark(room)
        return room, bin_, offset


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece; lengths must not rise."""
    tree, bins, offsets, used = RoomTree(capacity), [], [], 0
    for size in lengths:
        found = tree.take(size)
        if found is None:
            found, used = (capacity, used, 0), used + 1
        room, bin_, offset = found
        bins.append(bin_)
        offsets.append(offset)
        if room > size:
            tree.put(room - size, bin_, offset + size)
    return bins, offsets


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """pieces (id, piece, start, length and any more) with the sequence_id and offset of each.

    group_pieces sets how many pieces are packed together, whatever their total number.
    """
    pieces = stored(pieces, "token-pieces")
    groups = max(1, round(pieces.count() / group_pieces))
    columns = [c for c in pieces.columns if c not in ("group", "sequence_id", "offset")]
    schema = pieces.select(*columns).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def packed(group: pa.Table) -> pa.Table:
        number = group.column("group")[0].as_py()
        group = group.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_fit(group.column("length").to_pylist(), length)
        group = group.select(columns).append_column("sequence_id", pa.array(np.array(bins, np.int64) + (number << 32)))
        return group.append_column("offset", pa.array(offsets, pa.int64()))

    group = F.pmod(F.xxhash64("id", "piece", F.lit(5)), F.lit(groups))
    return pieces.select(*columns).withColumn("group", group).groupBy("group").applyInArrow(packed, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """The training sequences themselves: sequence_id and the ids of its pieces in their order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
