"""Shards that all hold the same mixture of sources: proportional stratified interleaving.

Within each source the rows are shuffled by a seeded hash and ranked; a row's fractional rank is its
place between 0 and 1 in its source.  Sorted by fractional rank, the sources interleave in
proportion to their sizes, so equal cuts of that order give shards whose row counts differ by one at
most and in which every source has its share, give or take a row.

Both rankings are distributed: rows are counted in many hash or rank ranges, running totals over
those counts give each range its first rank, and rows are numbered inside their range only.  A
source with a third of all rows is thus spread over as many tasks as the rest.

A null source is a source of its own.  A null text has no bytes.  Repeated rows are separate rows.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.llm.work import stored

#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 8


def _numbered(rows: DataFrame, keys: list[str], part: Column, order: list[Column], name: str) -> DataFrame:
    """Adds each row's place from 0 within its keys, and how many rows the keys have.

    part is a range number that follows the order; only the counts of the ranges are put in sequence.
    """
    rows = rows.withColumn("part", part)
    counts = rows.groupBy(*keys, "part").agg(F.count("*").alias("in_part"))
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    before = F.sum("in_part").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(*[F.col(k).alias(f"{k}_of") for k in keys], F.col("part").alias("part_of"), F.coalesce(before, F.lit(0)).alias("before"), F.sum("in_part").over(whole).alias(f"{name}_total"))
    match = F.col("part") == F.col("part_of")
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"{k}_of"))
    within = Window.partitionBy(*keys, "part").orderBy(*order)
    joined = rows.join(counts, match).withColumn(name, F.col("before") + F.row_number().over(within) - 1)
    return joined.drop("part", "part_of", "before", *[f"{k}_of" for k in keys])


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """One row per document: id, source, size, text_crc32, shard (from 0) and slot (its place there, from 0)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "id", "text_crc32"))
    ranges = 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tie = [F.col(c) for c in ("id", "text_crc32", "size")]
    share = lambda value: F.floor(value * ranges).cast("int")

    rows = stored(rows, "shard-rows")
    ranked = _numbered(rows, ["source"], share(F.col("draw") / F.lit(2.0**64) + 0.5), [F.col("draw"), *tie], "rank")
    # A start drawn for each source keeps sources of few rows from meeting at one fraction.
    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    placed = stored(ranked.select(*rows.columns, ((F.col("rank") + start) / F.col("rank_total")).alias("fraction")), "shard-ranks")
    ordered = _numbered(placed, [], share(F.col("fraction")), [F.col("fraction"), F.col("source"), F.col("draw"), *tie], "place")
    shard = F.expr(f"place * {shards} div place_total")
    first = F.expr(f"(shard * place_total + {shards - 1}) div {shards}")
    return (
        ordered.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("place") - first)
        .select("id", "source", "size", "text_crc32", "shard", "slot")
    )
