"""Rank-synchronous merging of byte-pair vocabularies on ragged numpy arrays."""

from __future__ import annotations

import json

import numpy as np

NO_PAIR = np.int64(2**31 - 1)
SLOTS = 1 << 20


def byte_letters() -> dict[str, int]:
    """Letters that byte-level vocabularies write for bytes: visible Latin-1 signs stand for
    themselves, the other bytes in order for the code points from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Merges:
    """A vocabulary file's merges: rank and result of whole arrays of symbol pairs."""

    def __init__(self, path: str, word_end: str = "") -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.symbol_of, self.last_symbol_of = np.zeros((2, 256), np.int64)
        for letter, byte in byte_letters().items():
            self.symbol_of[byte], self.last_symbol_of[byte] = vocabulary[letter], vocabulary[letter + word_end]
        # A hash table with free slots in plenty: nearly every pair is found or ruled out at once.
        self.keys, self.ranks = np.full(SLOTS, -1, np.int64), np.full(SLOTS, NO_PAIR)
        for rank, (a, b) in enumerate(pairs):
            key = vocabulary[a] << 32 | vocabulary[b]
            slot = int(self._slot(np.array([key]))[0])
            while self.keys[slot] >= 0:
                slot = (slot + 1) % SLOTS
            self.keys[slot], self.ranks[slot] = key, rank

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR where the vocabulary doesn't merge it."""
        key = left << 32 | right
        slot = self._slot(key)
        found, out = self.keys[slot], self.ranks[slot]
        other = np.flatnonzero((found != key) & (found >= 0))
        out[found != key] = NO_PAIR
        while len(other):
            slot[other] = (slot[other] + 1) % SLOTS
            found = self.keys[slot[other]]
            hit = found == key[other]
            out[other[hit]] = self.ranks[slot[other[hit]]]
            other = other[~hit & (found >= 0)]
        return out

    def apply(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts behind one another, and how many each part has."""
        encoded = [p.encode() for p in parts]
        return self.apply_bytes(np.frombuffer(b"".join(encoded), np.uint8), np.array([len(e) for e in encoded], np.int64))

    def apply_bytes(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts that lie behind one another in UTF-8 (size of each, at least 1)."""
        symbol, end = self.symbol_of[data], np.cumsum(size) - 1
        symbol[end] = self.last_symbol_of[data[end]]
        return merge(symbol, size, self)


def merge(symbol: np.ndarray, size: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """What survives of sequences of symbols (size of each, at least 1) once nothing merges.

    In each round every sequence merges all places of its pair of lowest rank; sequences without a
    pair leave the array.
    """
    owner, sizes, done_symbols, done_owners = np.arange(len(size)), np.zeros(len(size), np.int64), [], []
    start = np.cumsum(size) - size
    final = np.zeros(len(symbol), bool)
    final[start + size - 1] = True

    def rank_at(at: np.ndarray) -> np.ndarray:
        out = np.full(len(at), NO_PAIR)
        inside = np.flatnonzero(~final[at])
        at = at[inside]
        out[inside] = merges.rank(symbol[at], symbol[at + 1])
        return out

    rank = rank_at(np.arange(len(symbol)))
    while len(start):
        best = np.minimum.reduceat(rank, start)
        size = np.diff(start, append=len(symbol))
        done = best == NO_PAIR
        if done.any():
            leave = np.repeat(done, size)
            sizes[owner[done]] = size[done]
            done_symbols.append(symbol[leave])
            done_owners.append(np.repeat(owner[done], size[done]))
            symbol, rank, final = symbol[~leave], rank[~leave], final[~leave]
            owner, best, size = owner[~done], best[~done], size[~done]
            start = np.cumsum(size) - size
            if not len(start):
                break
        hit = np.flatnonzero(rank == np.repeat(best, size))
        # In a run of overlapping equal pairs every second one merges, from the left.
        run = np.append(True, np.diff(hit) > 1)
        hit = hit[(np.arange(len(hit)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
        symbol[hit] = merges.merged[rank[hit]]
        final[hit] = final[hit + 1]
        keep = np.ones(len(symbol), bool)
        keep[hit + 1] = False
        gone = np.cumsum(~keep)
        start = start - gone[start]
        symbol, rank, final = symbol[keep], rank[keep], final[keep]
        hit = hit - gone[hit]
        touched = np.concatenate([hit, hit[hit > 0] - 1])
        rank[touched] = rank_at(touched)
    if not done_symbols:
        return symbol, sizes
    return np.concatenate(done_symbols)[np.argsort(np.concatenate(done_owners), kind="stable")], sizes
