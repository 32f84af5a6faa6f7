"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text becomes a row of symbols, its characters.  An agenda holds the adjacent pairs that form a piece
of the vocabulary, best score first and leftmost among equals; the best pair is merged, its new
neighbours join the agenda, and the work ends when the agenda is empty.  Symbols that are no piece are
written as byte pieces.

No piece holds a space mark behind another letter, so merges never cross from a word into the next
space: texts are encoded word by word, and a worker remembers the words it has seen.  In each Arrow
batch the new words that begin with a space are checked against the sentencepiece library; where the two differ, the library's
ids are used and the word is counted in ``corrected``.

A null text is an empty one.  Texts of any length are encoded whole.  Repeated rows are encoded each, an
empty table gives an empty result, and only the id and text columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

SPACE = "▁"
WORD = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Runs of letters and of other characters, each with the space marks before it.
RUN = regex.compile(rf"{SPACE}*(?:\p{{L}}+|[^{SPACE}\p{{L}}]+)|{SPACE}+")
MIXED = regex.compile(rf"\p{{L}}[^\p{{L}}]|[^{SPACE}\p{{L}}]\p{{L}}")
#: Words that a Python worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 1_000_000


class PieceCodec:
    """Encodes and decodes texts with the pieces and scores of a model file."""

    _open: dict[str, PieceCodec] = {}

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        pieces = range(library.get_piece_size())
        plain = [k for k in pieces if not (library.is_control(k) or library.is_unknown(k) or library.is_byte(k))]
        self.id_of = {library.id_to_piece(k): k for k in plain}
        # The agenda is ordered by the smallest value first.
        self.cost = {piece: -library.get_score(k) for piece, k in self.id_of.items()}
        self.byte_id = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = {k: piece.replace(SPACE, " ").encode() for piece, k in self.id_of.items()}
        self.surface |= {k: bytes([b]) for b, k in enumerate(self.byte_id)}
        self.end_id = library.eos_id()
        # Where no piece joins letters to other characters, words fall into runs of either.
        self.run = WORD if any(map(MIXED.search, self.id_of)) else RUN
        self.forget()

    @classmethod
    def of(cls, path: str) -> PieceCodec:
        """One per worker process and file, so that later tasks find the words of earlier ones."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def forget(self) -> None:
        self.ids: dict[str, str] = {}  # each id with a space before it
        self.surfaces: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word, its spaces written as space marks."""
        cost, symbols, n = self.cost, list(word), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(cost[pair], k, pair) for k in range(n - 1) if (pair := word[k : k + 2]) in cost]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right >= n or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = follow = after[right]
            if follow < n:
                before[follow] = left
                if (joined := pair + symbols[follow]) in cost:
                    heappush(agenda, (cost[joined], left, joined))
            if (lead := before[left]) >= 0 and (joined := symbols[lead] + pair) in cost:
                heappush(agenda, (cost[joined], lead, joined))
        ids = []
        for symbol in filter(None, symbols):
            if (k := self.id_of.get(symbol)) is not None:
                ids.append(k)
            else:
                ids += [self.byte_id[b] for b in symbol.encode()]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts before a text."""
        return self._text(b"".join(self.surface.get(k, b"") for k in ids))

    @staticmethod
    def _text(surface: bytes) -> str:
        return surface.decode("utf-8", "replace").removeprefix(" ")

    def encode(self, texts: list[str]) -> tuple[list[tuple[str, str]], int]:
        """Of each text, the ids with a space before each and the decoded text; then the number of
        new words for which the library's ids had to be taken."""
        if len(self.ids) > REMEMBERED_WORDS:
            self.forget()
        split = [self._words(t) for t in texts]
        new = list(set().union(*split).difference(self.ids))
        runs = [(w,) if w[1:].isalpha() else self.run.findall(w) for w in new]
        unmerged = list(set().union(*runs).difference(self.ids))
        # The library puts a space before what it encodes (but not before nothing); the runs have it.
        expected = self.library.encode([r[1:].replace(SPACE, " ") if r[0] == SPACE else r for r in unmerged], num_threads=1)
        corrected = 0
        for run, right in zip(unmerged, expected, strict=True):
            ids = self.merge(run)
            if run[0] == SPACE != run and ids != right:
                ids, corrected = right, corrected + 1
            self.ids[run] = "".join([f" {k}" for k in ids])
            self.surfaces[run] = b"".join([self.surface.get(k, b"") for k in ids])
        for word, parts in zip(new, runs, strict=True):
            if len(parts) > 1:
                self.ids[word] = "".join(map(self.ids.__getitem__, parts))
                self.surfaces[word] = b"".join(map(self.surfaces.__getitem__, parts))
        ids, surfaces = self.ids.__getitem__, self.surfaces.__getitem__
        return [("".join(map(ids, words)), self._text(b"".join(map(surfaces, words)))) for words in split], corrected

    @staticmethod
    def _words(text: str) -> list[str]:
        """Words with the space marks before them; the first gets the mark that encoding adds."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        if SPACE + SPACE in marked or marked[-1] == SPACE:
            return WORD.findall(marked)
        return [SPACE + w for w in marked[1:].split(SPACE)]


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_tokens (with the end id), ids (decimal, joined by one space) and the decoded text.

    model is a merge-type model file of the sentencepiece library that every executor can open.
    """
    return _coded(docs, model, id_col, text_col, "ids string, decoded string", lambda ids, text: (ids, text))


def encoding_digests(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like encode_texts, with ids_sha256 and decoded_sha256 in place of the ids and the text."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return _coded(docs, model, id_col, text_col, "ids_sha256 string, decoded_sha256 string", lambda ids, text: (digest(ids), digest(text)))


def _coded(docs: DataFrame, model: str, id_col: str, text_col: str, columns: str, result) -> DataFrame:
    names = ["id", "n_tokens", *[c.split()[0] for c in columns.split(", ")], "corrected"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec.of(model)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                rows = batch.slice(begin, 500)
                found, corrected = codec.encode(pc.fill_null(rows.column(1), "").to_pylist())
                one, two = zip(*(result(f"{ids} {codec.end_id}".lstrip(), text) for ids, text in found), strict=True)
                count = pa.array([ids.count(" ") + 1 for ids, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column(0), count, pa.array(one), pa.array(two), pa.repeat(pa.scalar(corrected, pa.int32()), len(rows))], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(coded, f"id {kind}, n_tokens long, {columns}, corrected int")
