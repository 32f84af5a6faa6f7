"""Winnowed fingerprints against a plain selection of window minima."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from revmart.llm import winnowing
from tests.llm.conftest import ODD_TEXTS


def prints(spark, texts, **sizes) -> list[list[tuple[int, int]]]:
    """(place, hash) of the chosen hashes of each text."""
    rows = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    found = rows.select("k", winnowing.places(winnowing.fingerprint(F.col("text"), **sizes)).alias("p")).orderBy("k").collect()
    return [[(p.place, p.hash) for p in r.p] for r in found]


def chosen(hashes: list[tuple[int, int]], window: int) -> list[tuple[int, int]]:
    """The least hash of every window, the rightmost among equals."""
    windows = [hashes[k : k + window] for k in range(max(1, len(hashes) - window + 1))] if hashes else []
    return sorted({min(w, key=lambda p: (p[1], -p[0])) for w in windows})


def test_the_rightmost_least_hash_of_every_window_is_kept(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choices("abcd", k=draw.randrange(1, 60))) for _ in range(80)] + ODD_TEXTS
    every = prints(spark, texts, window=1)
    assert prints(spark, texts) == [chosen(hashes, winnowing.WINDOW) for hashes in every]
    assert prints(spark, texts, window=7) == [chosen(hashes, 7) for hashes in every]
    assert [len(h) for h in every[:80]] == [max(1, len(t.split()) - 4) for t in texts[:80]]


def test_shared_words_give_a_shared_hash_at_their_places(spark):
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(10**6)}"
    shared = [word() for _ in range(winnowing.RUN + winnowing.WINDOW - 1)]
    pairs = [[word() for _ in range(draw.randrange(30))] for _ in range(40)]
    found = prints(spark, [" ".join([*own, *shared, word()]) for own in pairs])
    for own, other, one, two in zip(pairs, pairs[1:], found, found[1:], strict=False):
        places = dict((h, p - len(own)) for p, h in one)
        assert any(places.get(h) == p - len(other) for p, h in two if p >= len(other))


def test_texts_and_likeness(spark):
    rows = spark.createDataFrame([("a b c d e", "a b c d e"), ("", None), ("a", " "), ("日本語の文章です", "この日本語の文章です")], "a string, b string")
    one, other = winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b"))
    found = rows.select(winnowing.likeness(one, other).alias("like"), winnowing.as_text(one).alias("text")).collect()
    assert [r.like for r in found[:3]] == [1.0, 1.0, 0.0] and found[3].like > 0
    assert found[0].text.startswith("0:") and found[1].text == ""
