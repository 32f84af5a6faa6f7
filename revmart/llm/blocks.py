"""Flat numpy views of text batches: words, lines, character classes and hashes.

A batch of texts is cut into blocks of half a megabyte, so memory follows the block (or the longest
single text) and not the batch.  Words are runs of characters other than space, tab and the line and
page breaks \\x0A-\\x0D; lines are what ``\\n`` separates.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
BLOCK_TEXTS = 1024
NEWLINE = 10
SHINGLE = 5

#: Character classes of a byte, the columns of Block.classes.
TAIL, SPACE, LOWER, UPPER, DIGIT, SYMBOL, BAR, BANG, POINT, OTHER, WIDE = range(11)


def _class_table() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    for kind, members in (
        (SPACE, b"\t\n\x0b\x0c\r "),
        (LOWER, bytes(range(97, 123))),
        (UPPER, bytes(range(65, 91))),
        (DIGIT, b"0123456789"),
        (SYMBOL, b"#*$%&<>"),
        (BAR, b"|"),
        (BANG, b"!"),
        (POINT, b".,;:?"),
        (TAIL, bytes(range(0x80, 0xC0))),
        (WIDE, bytes(range(0xC0, 0x100))),
    ):
        table[list(members)] = kind
    return table


CLASS_OF = _class_table()


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
WORD_WEIGHT = mixed(np.arange(1001, 1001 + SHINGLE, dtype=np.uint64)) | np.uint64(1)
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base to the powers 0 to n - 1, modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table[:n]


class Block:
    """Some whole texts, each followed by a line break, as one byte array."""

    def __init__(self, texts: list[bytes]) -> None:
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.size = len(texts)
        self.doc_end = np.cumsum([len(t) + 1 for t in texts])
        self.doc_start = self.doc_end - [len(t) + 1 for t in texts]
        space = CLASS_OF[self.data] == SPACE
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.word_start, self.word_end = edges[::2], edges[1::2]
        self.first_word = np.searchsorted(self.word_start, np.append(self.doc_start, len(self.data)))
        self.n_words = np.diff(self.first_word)
        self.word_doc = np.repeat(np.arange(self.size), self.n_words)
        self.line_end = np.flatnonzero(self.data == NEWLINE)
        self.line_start = np.append(0, self.line_end[:-1] + 1)
        self.first_line = np.searchsorted(self.line_start, np.append(self.doc_start, len(self.data)))
        self.n_lines = np.diff(self.first_line)
        self.line_doc = np.repeat(np.arange(self.size), self.n_lines)

    @cached_property
    def _sums(self) -> np.ndarray:
        terms = BYTE_VALUE[self.data]
        terms *= _power(BASE, len(self.data))
        return np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans get equal hashes wherever they stand."""
        return mixed((self._sums[end] - self._sums[start]) * _power(INVERSE, len(self.data))[start])

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self.hashes(self.word_start, self.word_end)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of five words inside a text."""
        n = max(0, len(self.word_start) - SHINGLE + 1)
        total = np.zeros(n, np.uint64)
        for k in range(SHINGLE):
            total += self.word_hash[k : k + n] * WORD_WEIGHT[k]
        first = np.flatnonzero(self.word_doc[:n] == self.word_doc[SHINGLE - 1 : SHINGLE - 1 + n])
        return first, mixed(total[first])

    def shingle_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct five-word shingles of every text in rising order, as 54-bit numbers, and how
        many each text has.  A text of fewer words has one shingle, all its words; without words none."""
        first, value = self.windows()
        short = np.flatnonzero((self.n_words > 0) & (self.n_words < SHINGLE))
        whole = np.zeros(len(short), np.uint64)
        for k in range(SHINGLE - 1):
            more = self.n_words[short] > k
            whole[more] += self.word_hash[self.first_word[short[more]] + k] * WORD_WEIGHT[k]
        doc = np.concatenate([self.word_doc[first], short]).astype(np.uint64)
        value = np.concatenate([value, mixed(whole + self.n_words[short].astype(np.uint64))])
        ranked = np.unique(doc << np.uint64(54) | value >> np.uint64(10))
        size = np.bincount((ranked >> np.uint64(54)).astype(np.int64), minlength=self.size)
        return ranked & np.uint64((1 << 54) - 1), size

    def per_doc(self, doc: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc, weights, self.size)

    @cached_property
    def repeated_word(self) -> np.ndarray:
        """Marks the words inside five-word runs that their text holds twice or more."""
        first, value = self.windows()
        again = ~first_of_equal(value + self.word_doc[first].astype(np.uint64) * np.uint64(BASE), both=True)
        step = np.zeros(len(self.word_start) + 1, np.int32)
        step[first[again]] += 1
        step[first[again] + SHINGLE] -= 1
        return np.cumsum(step)[:-1] > 0

    @cached_property
    def line_words(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.word_start, np.append(self.line_start, len(self.data))))

    @cached_property
    def repeated_line(self) -> np.ndarray:
        """Marks the lines with a word that equal an earlier line of their text."""
        value = self.hashes(self.line_start, self.line_end) + self.line_doc.astype(np.uint64) * np.uint64(BASE)
        return (self.line_words > 0) & ~first_of_equal(value)

    @cached_property
    def classes(self) -> np.ndarray:
        """Bytes of each character class per line; without TAIL, the sum counts code points."""
        line = np.repeat(np.arange(len(self.line_end)) * 11, self.line_end + 1 - self.line_start)
        return np.bincount(line + CLASS_OF[self.data], minlength=11 * len(self.line_end)).reshape(-1, 11)


def first_of_equal(values: np.ndarray, both: bool = False) -> np.ndarray:
    """Marks each value's first occurrence; with both, only the values that occur once."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = ranked[1:] != ranked[:-1]
    out = np.empty(len(values), bool)
    out[order] = new[:-1] & new[1:] if both else new[:-1]
    return out


def text_blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[slice, Block]]:
    """The texts in blocks, with the rows that each block covers; lower turns A-Z into a-z."""
    texts = pc.fill_null(texts, "")
    values = (pc.ascii_lower(texts) if lower else texts).cast(pa.large_binary())
    ends = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(values):
        before = ends[begin - 1] if begin else 0
        end = min(max(begin + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right"))), begin + BLOCK_TEXTS)
        yield slice(begin, end), Block(values[begin:end].to_pylist())
        begin = end
