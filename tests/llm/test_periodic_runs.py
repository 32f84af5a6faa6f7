"""Periodic runs against a search of every period."""

from __future__ import annotations

import random
import re

from revmart.llm.periodic_runs import find_runs
from tests.llm.conftest import ODD_TEXTS


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        k = 0
        while k + period < len(words):
            end = k
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[k : end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if end > k and len(run) >= max(6, 4 * period) and not smaller:
                found.append((k, len(run), period))
            k = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def test_runs_equal_brute_force(spark, odd_docs, no_docs):
    draw, texts = random.Random(5), [*ODD_TEXTS, "a " * 3000, "x y z " * 900]
    for _ in range(600):  # texts made up of repeated stretches
        words = []
        while len(words) < draw.randrange(1, 80):
            part = draw.choices("abc"[: draw.randrange(1, 4)], k=draw.randrange(1, 9))
            words += (part * draw.randrange(1, 8))[: draw.randrange(1, 60)]
        texts.append(" \n".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.id: r for r in find_runs(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words = words_of(text)
        if len(words) > 1000:  # one run over the whole text
            runs = [(0, len(words), len(set(words)))]
        else:
            runs = brute_runs(words)
        assert [tuple(r) for r in found[k].runs] == runs and found[k].collapsed == collapsed(words, runs)
    assert find_runs(odd_docs).count() == odd_docs.count() and find_runs(no_docs).count() == 0
