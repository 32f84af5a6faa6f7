"""The corpus operators applied to a folder of tables; each job takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.llm import exact_dedup, license_scan, line_templates, ngram_join, packing, quality_classifier, quality_rules, sentencepiece_codec, sharding, token_alignment, token_counts

TOKEN_LIMIT = 512
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether they exceed a context of 512."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return counts.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, with their families."""
    return license_scan.scan(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as digests."""
    coded = sentencepiece_codec.encoding_digests(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))
    return coded.withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts and equal mixture of sources."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """The pieces of docs packed into training sequences of 2048 tokens, with a checksum of their ids."""
    pieces = packing.token_pieces(docs, _vocabulary("word_bpe_49k.json"), end_id=0)
    slim = pieces.select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(slim).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    scored = quality_classifier.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.withColumnRenamed("id", "doc_id")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts, content share and verdict of the quality rules for every document."""
    judged = quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.withColumnRenamed("id", "doc_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Of every document, which equal one stays."""
    found = exact_dedup.find_copies(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies."""
    return ngram_join.near_duplicate_groups(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how common its links are."""
    found = token_alignment.alignment_counts(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")
