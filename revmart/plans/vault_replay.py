"""Day-by-day replay of the landing table, computed in one pass.

Loading the landing rows one ingestion day at a time into an empty hub,
satellite or fact gives a result that depends on which day first (or last)
carried a key.  Rather than running one merge per day (thousands of jobs),
the batch date becomes part of the aggregation key, which yields the same
rows as the sequential loads in a single distributed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmart.plans.vault import (
    FACT_COLUMNS,
    FACT_KEYS,
    HUB_COLUMNS,
    SUM28,
    fact_candidates,
    hub_first_load,
    latest_candidate,
    satellite_rows,
    staged_columns,
)

BATCH = "batch_date"


def staged_batches(loads: DataFrame) -> DataFrame:
    """Staged rows (NULL ids dropped) tagged with their ingestion date."""
    return loads.where(F.col("subscription_id").isNotNull()).select(
        *staged_columns(loads), F.to_date("ingested_at").alias(BATCH)
    )


def hub_batches(staged: DataFrame) -> DataFrame:
    """Hub after daily insert-only loads, with the batch that added each row.

    The first batch holding an id decides.  Within it the earliest load time (and smallest
    source) wins; a later batch never changes the row, even with an earlier load time.
    """
    return hub_first_load(staged, extra_order=[BATCH])


def satellite_batches(staged: DataFrame) -> DataFrame:
    """Staged rows that daily insert-only loads on (id, load time) add to the satellite, with their batch.

    A non-NULL key is inserted by the first batch that carries it (every
    row of that batch with the key, repeats included); later batches skip
    it.  Rows with a NULL load time never match and are always inserted.
    """
    keys = ["subscription_id", "load_dts"]
    keyed = staged.where(F.col("load_dts").isNotNull())
    first = keyed.groupBy(*keys).agg(F.min(BATCH).alias("first_batch"))
    # No batch is before the first one.  As an equality this would be a third join key, and both sides be shuffled again.
    inserted = keyed.join(first, keys).where(F.col(BATCH) <= F.col("first_batch")).select(*staged.columns)
    return inserted.unionByName(staged.where(F.col("load_dts").isNull()))


def fact_batches(staged: DataFrame) -> DataFrame:
    """Every fact row that a daily upsert writes, with its batch: the newest candidate per key and batch."""
    return latest_candidate(fact_candidates(staged, carry=[BATCH]), [*FACT_KEYS, BATCH])


def fact_after_last(per_batch: DataFrame) -> DataFrame:
    """Fact after all daily upserts, with the batch that wrote each row last.

    A key with a NULL part never matches an existing row, so each batch keeps its own row.
    """
    complete = per_batch.where(F.col("event_type").isNotNull())
    values = [c for c in per_batch.columns if c not in FACT_KEYS and c != BATCH]
    last = complete.groupBy(*FACT_KEYS).agg(F.max(F.struct(BATCH, *values)).alias("last")).select(*FACT_KEYS, "last.*")
    return last.unionByName(per_batch.where(F.col("event_type").isNull()))


def replay_hub(loads: DataFrame) -> DataFrame:
    """Hub after loading the landing rows day by day."""
    return hub_batches(staged_batches(loads)).select(*HUB_COLUMNS)


def replay_satellite(loads: DataFrame) -> DataFrame:
    """Satellite after loading the landing rows day by day."""
    return satellite_rows(satellite_batches(staged_batches(loads)))


def replay_fact(loads: DataFrame) -> DataFrame:
    """Fact after upserting the landing rows day by day."""
    return fact_after_last(fact_batches(staged_batches(loads))).select(*FACT_COLUMNS)


def daily_report(loads: DataFrame, hub: DataFrame, satellite: DataFrame, fact_writes: DataFrame) -> DataFrame:
    """What the load of each landing day added and replaced, and the ARR mart's total after it.

    hub and satellite hold the batch that added each row, fact_writes every row that an upsert wrote.  A
    write changes the mart's total by its own ARR less that of the row that it replaces, so the total of
    each day is a running sum and no mart is built per day.  A key has one write per day at most.
    """
    counts = ["landed_rows", "staged_rows", "hub_added", "satellite_added", "fact_added", "fact_replaced"]
    landed = loads.groupBy(F.to_date("ingested_at").alias(BATCH)).agg(F.count("*").alias("landed_rows"), F.count("subscription_id").alias("staged_rows"))
    before = Window.partitionBy(*FACT_KEYS).orderBy(BATCH)
    counted = F.when(~F.col("is_churn"), F.col("arr_amount"))
    writes = fact_writes.withColumn("arr", F.coalesce(counted, F.lit(0)).cast(SUM28))
    complete = F.col("event_type").isNotNull()
    keyed = writes.where(complete).select(BATCH, "arr", F.lag("arr").over(before).alias("old"))
    writes = keyed.unionByName(writes.where(~complete).select(BATCH, "arr", F.lit(None).cast(SUM28).alias("old")))
    facts = writes.groupBy(BATCH).agg(
        F.count_if(F.col("old").isNull()).alias("fact_added"), F.count("old").alias("fact_replaced"),
        F.sum(F.col("arr") - F.coalesce("old", F.lit(0))).alias("change"),
    )
    days = landed
    for part in (hub.groupBy(BATCH).agg(F.count("*").alias("hub_added")), satellite.groupBy(BATCH).agg(F.count("*").alias("satellite_added")), facts):
        days = days.join(part, BATCH, "left")
    total = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy(BATCH))  # one row per day
    return days.select(BATCH, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts], total.cast(SUM28).alias("mart_arr_usd"))
