"""Fixtures of the corpus tests; Python workers must find the package too."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

#: Texts made up for the tests: nulls, blanks, odd white space, other scripts, special strings and runs.
ODD_TEXTS = [
    None, "", " ", "\n\n", "word", " two  words ", "a b c d e f", "A B c d E f", "don't we'll 's 'S",
    "x\t\ty \r\n z\x0b\x0c", "½²³ ñandú 日本語 🙂👩‍👩‍👧", "<|endoftext|>a <|endoftext|> b", "aaaaaaaaaaaa aaaa",
    "a▁b ▁ c", "\x1c!\x1c! a\x85b", "x" * 3000, "ab" * 800 + " " * 90 + "\n" * 7 + "end", "ΟΔΟΣ Σς İıſ é é",
    "same line\nsame line\nother | line !!\n" * 4,
]
#: Names that the operators use inside; tables may have such columns of their own.
EXTRA = ["id", "digest", "key", "rank", "group", "doc", "component", "signature", "winner", "gone", "label", "stats"]


@pytest.fixture()
def odd_docs(spark):
    """Every odd text twice, with extra columns and a null source."""
    rows = [(k, text, None if k % 5 == 0 else f"s{k % 3}") for k, text in enumerate(ODD_TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.selectExpr("*", *[f"'mine' as `{c}`" for c in EXTRA])


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.filter("false")
