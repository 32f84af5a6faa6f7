"""From raw documents to packed training sequences, one stored stage after another.

Quality rules and a quality classifier remove poor documents, exact and near copies are reduced to one
each, and what is left is packed.  Every stage reads what its predecessor kept, and its result is
written to the shared checkpoint folder, so a lost executor or a failed stage doesn't repeat the stages
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.llm import exact_dedup, jobs, ngram_join, quality_classifier, quality_rules
from revmart.llm.work import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the rules and the line labeller keep."""
    return quality_rules.keep_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a sufficient quality score.

    It is learned from the whole documents table, as the rules leave hardly any poor examples.
    """
    known = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality_classifier.keep_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), known=known)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces, placed in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
