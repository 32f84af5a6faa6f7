"""Quality rules, the quality classifier and the licence scan on small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from revmart.llm import license_scan, quality_classifier, quality_rules
from revmart.llm.blocks import Block
from revmart.llm.crf import LineField
from tests.llm.conftest import ODD_TEXTS


def base_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(k, k + 5)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:k] for k, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(repeated)


def test_base_counts_equal_brute_force():
    texts = [t or "" for t in ODD_TEXTS] + ["a b c d e f a b c d e f g", "a " * 12, "x\nx\n\n\nx y"]
    got = quality_rules.base_counts(Block([t.encode() for t in texts]))
    assert list(zip(*map(list, got), strict=True)) == list(map(base_counts, texts))


@pytest.fixture()
def labelled(spark):
    """Plain sentences (good) and shouted or symbol-ridden ones (poor), made up for the test."""
    draw, rows = random.Random(5), []
    for k in range(400):
        lines = [[f"w{draw.randrange(900)}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(draw.randrange(5, 20))] for _ in range(6)]
        good = k % 4 > 0
        text = "\n".join(" ".join(w if good else (w.upper() + "!!" if k % 8 else w + "$$$") for w in x) + "." for x in lines)
        rows.append((k, text, int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality")


def test_rules_keep_good_documents_and_drop_poor_ones(labelled, odd_docs, no_docs):
    docs, labels = labelled
    rows = quality_rules.judge(docs, labels).collect()
    assert sum(r.kept == (r.id % 4 > 0) for r in rows) >= 396
    kept = {r.id for r in rows if r.kept}
    assert {r.doc_id for r in quality_rules.keep_documents(docs, labels).collect()} == kept
    odd = quality_rules.judge(odd_docs, labels).collect()
    assert len(odd) == odd_docs.count() and not any(r.kept for r in odd if r.n_words < 10)
    assert quality_rules.keep_documents(odd_docs, labels).columns == odd_docs.columns
    assert quality_rules.judge(no_docs, labels).count() == 0


def test_classifier_scores_held_out_documents(labelled, odd_docs, no_docs):
    docs, labels = labelled
    rows = quality_classifier.score_documents(docs, labels).filter("held_out").collect()
    assert len(rows) > 40 and all(r.predicted == (r.id % 4 > 0) for r in rows)
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_documents(odd_docs, labels).collect())
    assert quality_classifier.keep_documents(odd_docs, labels).columns == odd_docs.columns
    assert quality_classifier.score_documents(no_docs, labels).count() == 0
    unlabelled = quality_classifier.score_documents(docs, labels.filter("false"))
    assert {round(r.score, 2) for r in unlabelled.collect()} <= {0.49, 0.5}


def test_isotonic_regression_pools_violators():
    assert quality_classifier.isotonic(np.array([1.0, 3.0, 2.0, 4.0]), np.array([1.0, 1.0, 3.0, 1.0])).tolist() == [1.0, 2.25, 2.25, 4.0]


def test_viterbi_finds_the_best_labels():
    draw = np.random.default_rng(2)
    field = LineField(draw.normal(size=3), draw.normal(size=(2, 2)))
    size = np.array([4, 1, 0, 6])
    features = draw.normal(size=(size.sum(), 3))
    got, at = field.decode(features, size), 0
    for n in size:
        score = features[at : at + n] @ field.weights
        ways = [[w >> k & 1 for k in range(n)] for w in range(2**n)]
        best = max(ways, key=lambda w: sum(s for s, y in zip(score, w, strict=True) if y) + sum(field.moves[a, b] for a, b in zip(w, w[1:], strict=False)))
        assert got[at : at + n].tolist() == best
        at += n


def test_licence_notices_are_named(spark, labelled, odd_docs, no_docs):
    notices = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "All rights reserved.", "This program is licensed under the GNU General Public License, version 3."]
    docs = labelled[0].unionByName(spark.createDataFrame([(1000 + k, f"First line here\n{t}") for k, t in enumerate(notices)], "doc_id long, text string"))
    found = {r.id: r for r in license_scan.scan(docs).collect()}
    assert [found[1000 + k].family for k in range(4)] == ["MIT", "Apache", "Reserved", "GPL"]
    assert all(found[1000 + k].confirmed and found[1000 + k].paragraph == 1 for k in range(4))
    assert not any(r.confirmed for k, r in found.items() if k < 1000)
    assert license_scan.scan(odd_docs).filter("confirmed").count() == license_scan.scan(no_docs).count() == 0


def test_frequent_licence_notices_without_telling_words_are_found(spark, labelled):
    quotes = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ]
    docs = labelled[0].unionByName(spark.createDataFrame([(1000 + k, quotes[k % 2]) for k in range(200)], "doc_id long, text string"))
    found = {r.id: r.family for r in license_scan.scan(docs).filter("confirmed").collect()}
    assert found == {1000 + k: ("MIT", "BSD")[k % 2] for k in range(200)}


def test_fragments_and_unknown_licences_are_not_confirmed(spark, labelled):
    lines = {
        "Wir fahren mit dem Zug im Sommer": "none", "The software is free for any person": "none",
        "All rights.": None, "you may not use this software": None, "SPDX-License-Identifier: ISC": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Licensed under the Fair Trade Source License, version 7.": "unknown", "Released under the Quibble license": "unknown",
        "Copyright 2020 Some Body. All rights reserved.": "Reserved", "of this software and associated documentation files (the Software), to deal": "MIT",
        "it under the terms of the GNU Lesser General Public License as published by": "LGPL", "Licensed under CC BY-NC 4.0.": "Creative Commons",
    }
    docs = labelled[0].unionByName(spark.createDataFrame([(1000 + k, t) for k, t in enumerate(lines)], "doc_id long, text string"))
    found = {r.id: r for r in license_scan.scan(docs).collect()}
    for k, (line, family) in enumerate(lines.items(), 1000):
        if family is None:
            assert k not in found or not found[k].confirmed, line
        elif family == "none":
            assert k not in found, line
        else:
            assert (found[k].family, found[k].confirmed) == (family, family != "unknown"), (line, found[k])
