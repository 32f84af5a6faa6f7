"""Token counts of a byte-level BPE vocabulary by rank-synchronous merging of numpy arrays.

Texts are cut into pre-tokens, the runs that merges never cross.  All distinct new pre-tokens of a
batch lie behind one another in one array of symbols.  In each round every pre-token finds its pair
of lowest rank, and all those pairs are merged at once; a pre-token with no pair left is done, and
what survives of it is its token count.  Counts of chunks seen before are remembered.

A null text is an empty one and has no tokens.  The vocabulary's special strings count as one token
wherever they stand in a text, as its library does by default.  Texts of any length are counted
whole.  Repeated rows are counted each, an empty table gives an empty result, and only the id and
text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from revmart.llm.bpe import Merges

#: The split pattern of this family of vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A run of white space with what follows it; pre-tokens never cross from text into white space.
CHUNK = regex.compile(r"\s*\S+|\s+")
#: Chunks whose counts a Python worker remembers; the memory is emptied when full.
REMEMBERED_CHUNKS = 1_000_000


class TokenCounter:
    """Counts the tokens of whole texts under a byte-level BPE vocabulary file."""

    _open: dict[str, TokenCounter] = {}

    def __init__(self, path: str) -> None:
        self.merges = Merges(path)
        special = sorted(self.merges.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.forget()

    @classmethod
    def of(cls, path: str) -> TokenCounter:
        """One per worker process and file, so that later tasks find the chunks of earlier ones."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def forget(self) -> None:
        self.known: dict[str, int] = {}

    def learn(self, chunks: list[str]) -> list[int]:
        """Token counts of chunks by merging their distinct pre-tokens together."""
        parts = [(c,) if c[1:].isalpha() and c[0] == " " else PRE_TOKEN.findall(c) for c in chunks]
        distinct = list(set().union(*parts))
        if not distinct:
            return [0] * len(chunks)
        count = dict(zip(distinct, self.merges.apply(distinct)[1].tolist(), strict=True))
        return [count[p[0]] if len(p) == 1 else sum(map(count.__getitem__, p)) for p in parts]

    def counts(self, texts: list[str]) -> list[int]:
        """Token counts of the texts.

        A text is cut at its spaces and before its line breaks.  A chunk then stands for itself with
        the space before it, unless it begins with a line break.  That holds where white space comes
        as single characters; texts with longer runs are cut by a pattern that keeps the runs whole.
        """
        if len(self.known) > REMEMBERED_CHUNKS:
            self.forget()
        owner, parts, totals = [], [], []
        for k, text in enumerate(texts):
            pieces = self.special.split(text)
            totals.append(len(pieces) - 1)
            owner += [k] * len(pieces)
            parts += pieces
        # The line break put before each text makes its first chunk like the others; it is one token.
        chunks = [("\n" + t).replace("\n", " \n").split(" ")[1:] for t in parts]
        new = set().union(*chunks).difference(self.known)
        loose = {c for c in new if not c or c[-1].isspace() or c[1:2].isspace() or c[0] != "\n" and c[0].isspace()}
        new = list(new - loose)
        self.known.update(zip(new, self.learn([c if c[0] == "\n" else " " + c for c in new]), strict=True))
        runs = [k for k, c in enumerate(chunks) if not loose.isdisjoint(c)] if loose else []
        for k in runs:
            chunks[k] = CHUNK.findall(parts[k])
        rest = list(set().union(*(chunks[k] for k in runs)))
        other = dict(zip(rest, self.learn(rest), strict=True))
        known, runs = self.known.__getitem__, set(runs)
        for k, found in enumerate(chunks):
            totals[owner[k]] += sum(map(other.__getitem__, found)) if k in runs else sum(map(known, found)) - 1
        return totals


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_bytes (UTF-8) and n_tokens of every document.

    vocabulary is a byte-level BPE file of the tokenizers library that every executor can open.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter.of(vocabulary)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                rows = batch.slice(begin, 1000)
                texts = pc.fill_null(rows.column(1), "")
                tokens = pa.array(counter.counts(texts.to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([rows.column(0), pc.binary_length(texts).cast(pa.int64()), tokens], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
