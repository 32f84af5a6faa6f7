"""Period-end snapshots without a calendar cross join.

A subscription row is active at a period end E when it started on or before
E and was not cancelled on or before E.  For month ends that is the half-open
range of month indexes [month(start), month(cancel)); for year ends
[year(start), year(cancel)).  Instead of pairing every row with every period,
each row emits a +delta where its range opens and a -delta where it closes.
Deltas are summed per period with map-side partial aggregation, and a running
sum over the (small, parameter-sized) list of periods gives every snapshot.

Distinct counts need one more step, because repeated rows of one id may
overlap.  Per id, deltas are first summed per period (so an id contributes at
most one row per period boundary, however many rows it has), a running sum
gives the id's coverage, and only the periods where coverage goes from 0 to
positive (+1) or back to 0 (-1) are kept.  Those transitions then add up like
any other delta.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH = "month"
YEAR = "year"


def period_index(date: Column, period: str) -> Column:
    """Month index (year * 12 + month - 1) or year of a date."""
    if period == MONTH:
        return F.year(date) * F.lit(12) + F.month(date) - F.lit(1)
    return F.year(date)


def month_index_of_key(month_key: str) -> int:
    """'YYYY-MM' to a month index."""
    year, month = month_key.split("-")
    return int(year) * 12 + int(month) - 1


def month_key(index: Column) -> Column:
    """Month index to 'YYYY-MM'."""
    return F.date_format(
        F.make_date(F.floor(index / F.lit(12)).cast("int"), (index % F.lit(12) + F.lit(1)).cast("int"), F.lit(1)),
        "yyyy-MM",
    )


def active_range(start: Column, end: Column, period: str) -> tuple[Column, Column]:
    """(first active period, first inactive period) for a start and an end date.

    NULL start gives a NULL range (never active); NULL end leaves the range
    open (NULL upper bound).  A range whose upper bound is not above its lower
    bound is empty.
    """
    return period_index(start, period), period_index(end, period)


def range_deltas(df: DataFrame, keys: list[str], lo: str, hi: str, measures: list[str]) -> DataFrame:
    """(keys, idx, measures...) with +measures at lo and -measures at hi."""
    opening = F.struct(F.col(lo).alias("idx"), *[F.col(m).alias(m) for m in measures])
    closing = F.when(
        F.col(hi).isNotNull(),
        F.struct(F.col(hi).alias("idx"), *[(-F.col(m)).alias(m) for m in measures]),
    )
    live = df.where(F.col(lo).isNotNull() & (F.col(hi).isNull() | (F.col(hi) > F.col(lo))))
    return live.select(*keys, F.inline(F.filter(F.array(opening, closing), lambda e: e.isNotNull())))


def coverage_transitions(df: DataFrame, keys: list[str], lo: str, hi: str) -> DataFrame:
    """Per key, +1 where some range starts covering it and -1 where none does.

    Input rows hold half-open ranges [lo, hi) (hi NULL means open).  Output:
    (keys, idx, step) with step +1 or -1.  Rows of one key are first reduced
    to one delta per period, so a key's work is bounded by the number of
    distinct periods it touches, not by its row count.
    """
    deltas = (
        range_deltas(df.withColumn("_one", F.lit(1)), keys, lo, hi, ["_one"])
        .groupBy(*keys, "idx")
        .agg(F.sum("_one").alias("d"))
    )
    w = Window.partitionBy(*keys).orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cover = deltas.withColumn("c", F.sum("d").over(w))
    prev = F.col("c") - F.col("d")
    step = F.when((prev == 0) & (F.col("c") > 0), F.lit(1)).when((prev > 0) & (F.col("c") == 0), F.lit(-1))
    return cover.select(*keys, "idx", step.alias("step")).where(F.col("step").isNotNull())


def expand_running(
    deltas: DataFrame,
    group_cols: list[str],
    value_cols: list[str],
    first: int,
    last: int,
    start_at: Column | None = None,
) -> DataFrame:
    """Running sums of per-period deltas, one row per group and period.

    deltas: (group_cols, idx, value_cols).  Deltas before the first period
    (or before start_at, a per-group lower bound) count from that period on;
    deltas after `last` are ignored.  Every period from the group's first
    delta through `last` gets a row; the work per group is bounded by its
    number of distinct periods.
    """
    lower = F.lit(first) if start_at is None else F.greatest(F.lit(first), start_at)
    clamped = (
        deltas.withColumn("idx", F.greatest(F.col("idx"), lower))
        .where(F.col("idx") <= F.lit(last))
        .groupBy(*group_cols, "idx")
        .agg(*[F.sum(c).alias(c) for c in value_cols])
    )
    order = Window.partitionBy(*group_cols).orderBy("idx")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = clamped.select(
        *group_cols,
        "idx",
        F.coalesce(F.lead("idx").over(order), F.lit(last + 1)).alias("next_idx"),
        *[F.sum(c).over(running).alias(c) for c in value_cols],
    )
    return segments.select(
        *group_cols,
        F.explode(F.sequence(F.col("idx"), F.col("next_idx") - F.lit(1))).alias("idx"),
        *value_cols,
    )
