"""Aligned tokens of two vocabularies against the libraries and a plain search for overlaps."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revmart.llm import token_alignment
from revmart.llm.token_alignment import Rows, product
from tests.llm.conftest import ODD_TEXTS

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans_of(sizes: list[int]) -> list[tuple[int, int]]:
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends, strict=False))


def expected(aligner, text: str | None):
    """Ids of both sides, their overlaps (a, b, bytes) and their groups, for a text of moderate length."""
    one, other = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    one.encode_special_tokens = True
    ids = (one.encode(f" {text or ''}", add_special_tokens=False).ids, other.encode(text or ""))
    if not text or any(b"".join(tokens[k] for k in side) != f" {text}".encode() for tokens, side in zip(aligner.bytes, ids, strict=True)):
        return ([], []), [], ""
    a, b = (spans_of([len(tokens[k]) for k in side]) for tokens, side in zip(aligner.bytes, ids, strict=True))
    links = [(i, j, min(x[1], y[1]) - max(x[0], y[0])) for i, x in enumerate(a) for j, y in enumerate(b) if max(x[0], y[0]) < min(x[1], y[1])]
    cuts = sorted({end for _, end in a} & {end for _, end in b})
    inside = lambda side, spans, low, high: ",".join(str(k) for k, (_, end) in zip(side, spans, strict=True) if low < end <= high)
    groups = ";".join(f"{inside(ids[0], a, low, high)}|{inside(ids[1], b, low, high)}" for low, high in zip([0, *cuts], cuts, strict=False))
    return ids, links, groups


def test_alignment_equals_brute_force(spark, odd_docs, no_docs):
    texts = [*ODD_TEXTS, "the  cat sat ", "the cat sat", "The cat's hat,  \n\n and  ", "naïve café — déjà vu", "zero\0byte </s> <0x41> <s>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    aligner = token_alignment.TokenAligner(*FILES)
    want = [expected(aligner, text) for text in texts]
    assert sum(bool(groups) for *_, groups in want) > 15
    for r in token_alignment.align_texts(docs, *FILES).collect():
        assert (r.groups, [tuple(link) for link in r.links]) == (want[r.id][2], want[r.id][1]), texts[r.id]

    pairs = [[(ids[0][a], ids[1][b]) for a, b, _ in links] for ids, links, _ in want]
    count = Counter(pair for part in pairs for pair in part)
    highest = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    found = token_alignment.alignment_counts(docs, *FILES).collect()
    assert len(found) == len(texts)
    for r in found:
        ids, links, groups = want[r.id]
        parts = [part.split("|") for part in groups.split(";")] if groups else []
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (*map(len, ids), len(parts), len(links))
        assert r.n_group_links == sum((a.count(",") + 1) * (b.count(",") + 1) for a, b in parts)
        assert (r.n_best, r.count_sum) == (sum(count[p] == highest[p[1]] for p in pairs[r.id]), sum(count[p] for p in pairs[r.id]))
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert token_alignment.alignment_counts(odd_docs, *FILES).count() == odd_docs.count()
    assert token_alignment.alignment_counts(no_docs, *FILES).count() == 0


def test_product_adds_up_shared_columns():
    one = Rows(np.array([0, 2, 3]), np.array([0, 1, 2]))
    other = Rows(np.array([0, 1, 2, 3]), np.array([0, 0, 1]))
    assert [v.tolist() for v in product(one, other)] == [[0, 1], [0, 1], [2, 1]]


def test_group_links_are_counted_without_listing_them():
    aligned = token_alignment.Aligned(
        (np.array([1, 2, 3]), np.array([4, 5, 6])), (np.array([2, 2, 1]), np.array([1, 3, 1])), (np.array([3]), np.array([3]))
    )
    assert aligned.n_group_links().tolist() == [len(aligned.group_links()[0])] == [5]
