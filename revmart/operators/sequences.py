"""Ordered operations within a key that stay balanced when one key is huge.

"Previous row of the same key" and "running maximum before this row" are
usually windows partitioned by the key, which send every row of a key to one
task.  Here the rows are range-partitioned on (key, order) instead, so a key
with a third of all rows is cut into many partitions of similar size.  The
layout is checkpointed (so the partition boundaries cannot change if a task
is recomputed), each partition is processed on its own, and the only thing
carried across partition boundaries is a summary with one row per partition
and key, whose size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.sources import storage

PART = "_seq_part"
POS = "_seq_pos"


def _laid_out(df: DataFrame, keys: list[str], order: list[str], partitions: int | None) -> DataFrame:
    # the layout is checkpointed into the session's shared checkpoint folder
    storage.shared_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *keys, *order).sortWithinPartitions(*keys, *order)
    laid = sorted_df.withColumn(PART, F.spark_partition_id()).withColumn(POS, F.monotonically_increasing_id())
    return laid.checkpoint(eager=True)


def _same_key(left: list[Column], right: list[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def with_previous(
    df: DataFrame, keys: list[str], order: list[str], cols: list[str], partitions: int | None = None
) -> DataFrame:
    """Adds prev_<c> for each c: its value on the previous row of the same key.

    Rows are ordered by `order` within a key; the first row of a key gets
    NULL (and has_prev false).  Keys compare NULL-equal.
    """
    laid = _laid_out(df, keys, order, partitions)
    w = Window.partitionBy(PART).orderBy(POS)
    inner = laid.select(
        "*",
        *[F.lag(k).over(w).alias(f"_lk_{k}") for k in keys],
        *[F.lag(c).over(w).alias(f"_lc_{c}") for c in cols],
        (F.row_number().over(w) == 1).alias("_first_in_part"),
    )
    lasts = laid.groupBy(PART).agg(F.max_by(F.struct(*keys, *cols), POS).alias("_last"))
    carried = lasts.select(
        PART, F.lag("_last").over(Window.orderBy(PART)).alias("_carry")
    )
    joined = inner.join(F.broadcast(carried), PART, "left")
    prev_keys_inner = [F.col(f"_lk_{k}") for k in keys]
    prev_keys_carry = [F.col(f"_carry.{k}") for k in keys]
    same_inner = ~F.col("_first_in_part") & _same_key([F.col(k) for k in keys], prev_keys_inner)
    same_carry = F.col("_first_in_part") & F.col("_carry").isNotNull() & _same_key(
        [F.col(k) for k in keys], prev_keys_carry
    )
    out = joined.select(
        *df.columns,
        *[F.when(same_inner, F.col(f"_lc_{c}")).when(same_carry, F.col(f"_carry.{c}")).alias(f"prev_{c}")
          for c in cols],
        (same_inner | same_carry).alias("has_prev"),
    )
    return out


def with_running_max_before(
    df: DataFrame, keys: list[str], order: list[str], col: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Adds `out`: the greatest `col` over earlier rows of the same key (NULL if none).

    Earlier means before in `order`; rows that tie on the order columns
    should be combined first, since ties are broken arbitrarily.
    """
    laid = _laid_out(df, keys, order, partitions)
    before = Window.partitionBy(PART, *keys).orderBy(POS).rowsBetween(Window.unboundedPreceding, -1)
    inner = laid.withColumn("_inner", F.max(col).over(before))
    per_part = laid.groupBy(PART, *keys).agg(F.max(col).alias("_m"))
    earlier_parts = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select(PART, *keys, F.max("_m").over(earlier_parts).alias("_carry"))
    joined = inner.join(carry, [PART, *keys], "left")
    return joined.select(*df.columns, F.greatest(F.col("_inner"), F.col("_carry")).alias(out))
