"""Exact and near copies, recurring lines and shards against brute force."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from revmart.llm import blocks, exact_dedup, line_templates, ngram_join, sharding, work
from revmart.llm.components import connected_components
from tests.llm.conftest import ODD_TEXTS


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_exact_copies(odd_docs, no_docs):
    texts = dict(enumerate(map(lowered, ODD_TEXTS * 2)))
    groups = defaultdict(list)
    for k, text in texts.items():
        groups[text].append(k)
    want = {k: (max(g), len(g), k == max(g)) for g in groups.values() for k in g}
    for slots in (1, 1024):  # nearly all by the shuffle, and all by broadcast winners
        rows = exact_dedup.find_copies(odd_docs, slots=slots).collect()
        assert {r.id: (r.keep_id, r.group_size, r.kept) for r in rows} == want and len(rows) == len(texts)
        left = exact_dedup.drop_copies(odd_docs, slots=slots)
        assert left.columns == odd_docs.columns
        assert {r.doc_id for r in left.collect()} == {max(g) for g in groups.values()}
    assert exact_dedup.find_copies(no_docs).count() == exact_dedup.drop_copies(no_docs).count() == 0


def test_one_of_wholly_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a")] * 5 + [(None, "A"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(exact_dedup.drop_copies(docs).collect(), key=str) == sorted([(1, "a"), (None, "b")], key=str)
    assert sum(r.kept for r in exact_dedup.find_copies(docs).collect()) == 2


def test_frequent_digests_survive_the_summary():
    counts = {b"hot": 500} | {str(k).encode(): 1 for k in range(400)}
    assert list(exact_dedup.misra_gries(counts, 8)) == [b"hot"]


def test_large_groups_of_copies_are_spread_over_tasks(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'copy', concat('own ', id)) as text")
    for found in (exact_dedup.find_copies(docs), exact_dedup.drop_copies(docs)):
        assert "Window" not in found._jdf.queryExecution().toString()
    rows = exact_dedup.find_copies(docs, slots=1).filter("group_size > 1").collect()
    assert {(r.keep_id, r.group_size) for r in rows} == {(2997, 1000)} and [r.id for r in rows if r.kept] == [2997]


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def brute_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets, low = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and low[a] != low[b]:
                old, new = max(low[a], low[b]), min(low[a], low[b])
                low = {k: new if v == old else v for k, v in low.items()}
    return {k: (len(sets[k]), low[k]) for k in texts}


def near_texts() -> list[str]:
    """Bases of many lengths with copies that differ in up to a tenth of the words, made up for the test."""
    draw, texts = random.Random(3), []
    passage = [f"p{k}" for k in range(30)]
    for size in (1, 3, 5, 6, 7, 8, 9, 12, 20, 40, 90, 200, 400):
        base = [f"w{draw.randrange(10**6)}" for _ in range(size)] + passage * (size > 80)
        for copy in range(14):
            words = [w if draw.random() > 0.006 * copy else f"x{draw.random()}" for w in base]
            texts.append(" ".join(words[: len(words) - draw.randrange(1 + size // 8)]))
    draw.shuffle(texts)
    return texts


def test_near_copies_equal_brute_force(spark, odd_docs, no_docs):
    texts = dict(enumerate([*near_texts(), *ODD_TEXTS]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = ngram_join.near_duplicate_groups(docs).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in rows} == brute_groups(texts) and len(rows) == len(texts)
    left = ngram_join.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    want = brute_groups(dict(enumerate(ODD_TEXTS * 2)))
    assert {r.doc_id for r in left.collect()} == {k for k, (_, low) in want.items() if k == low}
    assert ngram_join.near_duplicate_groups(no_docs).count() == 0


def test_near_copies_with_repeated_and_null_ids(spark):
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join(words), " ".join([*words, "end"]), " ".join(reversed(words)), " ".join([*reversed(words), "end"])]
    # The first id has two unlike texts; the second text's only near copies have no id or another one.
    rows = [(1, texts[0]), (1, texts[2]), (5, texts[1]), (None, texts[3]), (7, "of its own")]
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.n_shingles, r.component_id) for r in found) == [(0, 37, 1), (1, 36, 1), (1, 36, 1), (5, 37, 1), (7, 1, 7)]
    alone = [(None, texts[0]), (None, texts[1]), (3, texts[1])]
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(alone, "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [3] * 3


def test_similar_sets_always_share_enough_signatures():
    draw = np.random.default_rng(7)
    for size in [*range(1, 40), 60, 100, 333, 1500]:
        for _ in range(20):
            common = draw.integers(0, 1 << 54, size, np.uint64)
            extra = draw.integers(0, 1 << 54, size // 3, np.uint64)
            cut = draw.integers(0, len(extra) + 1)
            pair = [np.unique(np.concatenate([common, part])) for part in (extra[:cut], extra[cut:])]
            (one, _, least), (two, _, other) = (ngram_join.signatures(x, np.array([len(x)])) for x in pair)
            assert len(np.intersect1d(one, two)) >= max(least[0], other[0]) >= 1


def test_connected_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 130)}


def test_recurring_lines_go_from_all_but_the_first_document(spark, odd_docs, no_docs):
    rows = [(k, f"own text number {'abcdefgh'[k]} of this one\nPage {k} of 9 printed by user{k}\nsent today to {n} from our own desk") for k, n in enumerate("Ann Bob Cid Dan Eve".split())]
    docs = spark.createDataFrame([*rows, (9, "a line of its own"), (None, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found[0].text == rows[0][1] and found[9].dropped_lines == 0 and found[None].text is None
    assert all("Page" not in found[k].text and "sent today" not in found[k].text for k in range(1, 5))
    kept = line_templates.drop_recurring_lines(odd_docs)
    assert kept.columns == [*odd_docs.columns, "dropped_lines"] and kept.count() == odd_docs.count()
    assert {r.doc_id: r.text for r in kept.filter("dropped_lines = 0").collect()}.items() <= dict(enumerate(ODD_TEXTS * 2)).items()
    assert line_templates.drop_recurring_lines(no_docs).count() == 0


def dropped(spark, texts: list[str]) -> list[int]:
    """Lines that each text loses."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.dropped_lines for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_short_lines_with_equal_beginnings_stay(spark):
    ends = ["dog", "house", "long story", "very old song", "rather quiet little town"]
    assert dropped(spark, [f"It is a {end}\nIt is a {other}" for end, other in zip(ends, "cat tree bird fish lamp".split(), strict=True)]) == [0] * 5


def test_a_line_of_two_documents_stays_in_the_first_only(spark):
    passage = " ".join(f"passage{'abcdefgh'[k % 8]}" for k in range(60))
    assert dropped(spark, [f"first\n{passage}", "second", f"third\n{passage}"]) == [0, 0, 1]


def test_recurring_lines_equal_brute_force(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdefghijkl", k=7))
    # Made-up lines, short and long, with numbers in some; no two long ones are alike.
    pool = [" ".join(word() if draw.random() < 0.9 else "7" for _ in range(size)) for size in (1, 2, 4, 7, 8, 9, 15, 40) for _ in range(30)]
    texts = ["\n".join(draw.choice(pool[: draw.choice((20, 120, 240))]).replace("7", str(draw.randrange(99))) for _ in range(6)) for _ in range(700)]
    masked = lambda line: " ".join("0" if re.search("[0-9]", w) else w for w in line.split())
    homes = defaultdict(set)
    for k, text in enumerate(texts):
        for line in text.split("\n"):
            homes[masked(line)].add(k)
    least = lambda line: 14 if len(line.split()) < 8 else 2
    want = ["\n".join(x for x in text.split("\n") if len(homes[masked(x)]) < least(x) or min(homes[masked(x)]) == k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = line_templates.drop_recurring_lines(docs, short_line_share=0.02).orderBy("doc_id").collect()
    assert [r.text for r in rows] == want
    assert {least(x) for a, b in zip(texts, want, strict=True) for x in set(a.split("\n")) - set(b.split("\n"))} == {2, 14}


def test_a_leaf_has_several_templates(spark):
    draw = random.Random(4)
    line = lambda: [f"w{''.join(draw.choices('abcdefgh', k=6))}" for _ in range(12)]
    # Made-up lines that all begin alike: two rare templates among many lines without any.
    rare = [line(), line()]
    changed = [[*words[:k], "other", *words[k + 1 :]] for words in rare for k in (2, 7, 11)]
    texts = [" ".join(["This", "is", "the", *words]) for words in [*(line() for _ in range(60)), *changed]]
    assert dropped(spark, texts) == [0] * 60 + [0, 1, 1] * 2


def test_texts_of_one_id_lose_their_own_lines_only(spark):
    docs = spark.createDataFrame([(1, "common line"), (2, "common line\nfirst own"), (2, "second own\ncommon line")], "doc_id long, text string")
    assert {r.text for r in line_templates.drop_recurring_lines(docs).collect()} == {"common line", "first own", "second own"}


def test_shards_have_equal_rows_and_mixture(spark, odd_docs, no_docs):
    sources = ["hot"] * 700 + [f"s{k % 9}" for k in range(300)] + [None] * 50 + [f"only{k}" for k in range(90)]
    docs = spark.createDataFrame([(k, "é" * (k % 7), s) for k, s in enumerate(sources)], "doc_id long, text string, source string")
    rows = sharding.assign_shards(docs, 24).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(sources) and len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert all(r.size == 8 + 2 * (r.id % 7) for r in rows)
    mixture = Counter((r.source, r.shard) for r in rows)
    for source, n in Counter(sources).items():
        assert all(abs(mixture[source, k] - n / 24) < 3 + n / 100 for k in range(24))
    assert sharding.assign_shards(odd_docs, 3).count() == odd_docs.count()
    assert sharding.assign_shards(no_docs, 3).count() == 0


def test_workers_get_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([len(batch)])], ["size", "rows"])

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("long text "), 1000).alias("text"))
    before = spark.conf.get(work.BATCH_BYTES)
    found = work.stored(texts.mapInArrow(sizes, "size long, rows long"), "batch-sizes", batch_bytes=1 << 20).collect()
    assert sum(r.rows for r in found) == 3000
    assert max(r["size"] for r in found) < 2 << 20
    assert spark.conf.get(work.BATCH_BYTES) == before


def test_shingles_of_many_texts_take_little_memory(monkeypatch):
    monkeypatch.setattr(blocks, "_powers", {})
    texts = pa.array([" ".join(f"w{j * k % 997}" for j in range(800)) for k in range(1000)])
    assert texts.nbytes > 3 << 20
    tracemalloc.start()
    try:
        for _, block in blocks.text_blocks(texts, lower=True):
            block.shingle_sets()
        assert tracemalloc.get_traced_memory()[1] < 48 << 20
    finally:
        tracemalloc.stop()
