"""Periodic runs in texts: stretches of words that repeat with a fixed distance.

A run is a stretch whose words equal those one period further on, that no neighbouring word extends, and
that holds at least four periods and six words.  Runs are found among the suffixes of a text that begin
alike.  Suffixes are ranked by prefix doubling, for many texts at once.  Neighbours in that order are
united by falling length of their common beginning, like edges of a spanning tree, and each united class
keeps its places in order.  Two places that become neighbours there at a distance within their common
beginning are one period apart and seed a run; it is reported from its first word alone.  Only places whose next five words occur
again in their text take part, as every run has such places at each of its periods.

Words are what white space separates.  A null, empty or blank text has no words and no runs.  Texts of any
length are read whole.  Repeated rows are examined each, an empty table gives an empty result, and only the
id and text columns are read.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revmart.llm.blocks import BASE, SHINGLE, Block, first_of_equal, text_blocks

LEAST_PERIODS = 4
LEAST_WORDS = 6

Run = tuple[int, int, int]  # first word, length, period


def common_beginnings(words: np.ndarray, places: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in the order of their suffixes, text by text; the texts; the words shared with the place before.

    words are numbers; each text ends in a number of its own.  text holds the number of each place's text.
    """
    rank, levels = words, []
    while len(np.unique(rank[places])) < len(places):  # rank orders stretches of 2 ** len(levels) words
        levels.append(rank)
        ahead = np.full(len(rank), -1)
        width = min(1 << (len(levels) - 1), len(rank))
        ahead[: len(rank) - width] = rank[width:]
        rank = np.unique(rank * (int(rank.max()) + 2) + ahead + 1, return_inverse=True)[1]
    by_suffix = np.lexsort((rank[places], text))
    order, text = places[by_suffix], text[by_suffix]
    left, right = order[:-1], order[1:]
    shared = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        shared += (levels[level][left + shared] == levels[level][right + shared]).astype(np.int64) << level
    return order, text, np.append(0, np.where(text[1:] == text[:-1], shared, 0))


def seeds(order: list[int], shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """(place, next place, shared words) of places that become neighbours within what they share.

    order holds the places by suffix, shared the words that each has in common with the one before.
    """
    parent, members = list(range(len(order))), [[place] for place in order]

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for k in sorted(range(1, len(order)), key=shared.__getitem__, reverse=True):
        common = shared[k]
        if common < SHINGLE:
            return
        small, large = root(k - 1), root(k)
        if len(members[small]) > len(members[large]):
            small, large = large, small
        added, kept = members[small], members[large]
        parent[small], members[small] = large, []
        for place in added:
            insort(kept, place)
        new = set(added)
        for place in added:
            at = bisect_left(kept, place)
            for one, other in ((at - 1, at), (at, at + 1)):
                if one >= 0 and other < len(kept) and kept[other] - kept[one] <= common and not (kept[one] in new and kept[other] in new):
                    yield kept[one], kept[other], common


def block_runs(block: Block) -> dict[int, list[Run]]:
    """The runs of the texts of a block that have any, by first word and period."""
    first, value = block.windows()
    own = value + block.word_doc[first].astype(np.uint64) * np.uint64(BASE)
    again = first[~first_of_equal(own, both=True)]
    if not len(again):
        return {}
    docs, text = np.unique(block.word_doc[again], return_inverse=True)
    number = np.unique(block.word_hash[np.isin(block.word_doc, docs)], return_inverse=True)[1]
    ends = np.cumsum(block.n_words[docs])
    words = np.insert(number, ends, len(number) + np.arange(len(docs)))
    start = ends - block.n_words[docs] + np.arange(len(docs))
    order, text, shared = common_beginnings(words, again - block.first_word[docs[text]] + start[text], text)
    edges = np.searchsorted(text, np.arange(len(docs) + 1))
    found = {}
    for k, doc in enumerate(docs.tolist()):
        begin, here = int(start[k]), slice(edges[k], edges[k + 1])
        runs = []
        for place, other, common in seeds(order[here].tolist(), shared[here].tolist()):
            period = other - place
            leftmost = place == begin or words[place - 1] != words[other - 1]
            if leftmost and common + period >= max(LEAST_WORDS, LEAST_PERIODS * period):
                runs.append((place - begin, common + period, period))
        if runs:
            found[doc] = sorted(runs, key=lambda run: (run[0], run[2]))
    return found


def _collapsed(block: Block, runs: dict[int, list[Run]]) -> pa.Array:
    """The texts without the words that only repeat a run's first period, joined by single spaces."""
    dropped = np.zeros(len(block.word_start) + 1, np.int64)
    for doc, found in runs.items():
        first = int(block.first_word[doc])
        for place, length, period in found:
            dropped[first + place + period] += 1
            dropped[first + place + length] -= 1
    stays = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    start, end, doc = block.word_start[stays], block.word_end[stays], block.word_doc[stays]
    # A word takes the byte behind it along as its space, but for the last one of a text.
    last = np.append(doc[1:] != doc[:-1], True)[: len(doc)]
    step = np.zeros(len(block.data) + 2, np.int8)
    step[start] += 1
    step[end + ~last] -= 1
    data = np.array(block.data)
    data[end] = ord(" ")
    size = np.bincount(doc, end - start + ~last, block.size).astype(np.int64)
    offsets = np.append(0, np.cumsum(size))
    joined = data[np.cumsum(step[:-2], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(block.size, pa.py_buffer(offsets), pa.py_buffer(joined)).cast(pa.string())


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, runs and collapsed text of every document.

    runs is an array of (start, length, period) in words, by start and period.  collapsed holds the words that
    are left when every run keeps its first period only, joined by single spaces.
    """
    fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column(1)):
                runs = block_runs(block)
                listed = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.get(k, ())] for k in range(block.size)], pa.list_(fields))
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], listed, _collapsed(block, runs)], ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(examined, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
