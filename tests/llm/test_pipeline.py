"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from revmart.llm import quality_classifier


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    names, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == names, name
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and 0 < left[-1] < left[0]
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == left[-1]


def test_classifier_learns_from_poor_documents_that_the_rules_removed(spark, scratch):
    # Good and poor texts made up for the test.
    rows = [(k, " ".join(f"word{'abcdefgh'[(k * j) % 8]}" if k % 4 else "BUY!! $$$" for j in range(20 + k % 9)), int(k % 4 > 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    table.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    table.select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    unseen = quality_classifier.remainder(F.col("doc_id")) == 0
    left = table.filter((F.col("quality") == 1) | unseen).select("doc_id", "text")
    kept = {r.doc_id for r in corpus_pipeline.apply_quality_classifier(spark, left, scratch).collect()}
    assert kept == {k for k, _, good in rows if good}
