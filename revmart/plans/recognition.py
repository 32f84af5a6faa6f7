"""Billed, recognised and deferred revenue per month.

A subscription is billed at a fixed rhythm from its start until it is cancelled.  Its bills are not listed one by
one: each row opens its rhythm in the month of its first bill and closes it where the first bill no longer falls due.
These steps are summed per month over all rows, and only the sums, of which there are as many as months, are
spread over billing and earning months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.parsing import MONEY
from revmart.functions.revenue import is_annual
from revmart.operators.periods import MONTH, month_index_of_key, month_key, period_index, range_deltas

SUM28 = "decimal(28,2)"
TERM = 12  # months that an annual bill covers
#: What a bill has earned by the end of its first, second, ... month.
EARNED = [f"earned_{k}" for k in range(1, TERM + 1)]


def _billing_rhythms(dim: DataFrame) -> DataFrame:
    """Per subscription row: months between bills, first month (lo), first month without a bill (hi), and EARNED."""
    annual = is_annual("billing_cycle")
    bill = F.coalesce(F.when(annual, F.col("annual_price_usd")).otherwise(F.col("mrr_amount")), F.lit(0)).cast(MONEY)
    rows = dim.where(F.col("start_date").isNotNull()).select(
        "start_date", "cancelled_date", bill.alias("bill"),
        F.when(annual, F.lit(TERM)).otherwise(F.lit(1)).alias("step"),
        period_index(F.col("start_date"), MONTH).alias("lo"),
    )
    # Months from the start to the last billing date in or before the month of the cancellation.
    apart = period_index(F.col("cancelled_date"), MONTH) - F.col("lo")
    last = F.greatest(apart - F.pmod(apart, F.col("step")), F.lit(0))
    due = F.add_months("start_date", last) < F.col("cancelled_date")
    ends = F.col("lo") + last + F.when(due, F.col("step")).otherwise(F.lit(0))
    return rows.select(
        "step", "lo",
        F.when(F.col("cancelled_date").isNotNull(), ends).alias("hi"),
        *[F.when(F.col("step") == TERM, F.round(F.col("bill") * F.lit(k) / F.lit(TERM), 2)).otherwise(F.col("bill")).cast(MONEY).alias(c)
          for k, c in enumerate(EARNED, 1)],
    )


def revenue_recognition_monthly(dim: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """One row per month: money billed, money earned, and what all bills so far still leave to earn.

    Annual bills are earned in twelve monthly parts, others at once.  Cancelling stops later bills only.  Rows without
    a start date are never billed, and a missing amount counts as 0.
    """
    first, last = month_index_of_key(first_month), month_index_of_key(last_month)
    steps = range_deltas(_billing_rhythms(dim), ["step"], "lo", "hi", EARNED).where(F.col("idx") <= last)
    sums = steps.groupBy("step", "idx").agg(*[F.sum(c).alias(c) for c in EARNED])

    # Bills older than a term are fully earned, so the billing months start one term before the report.
    behind = F.greatest(F.lit(first - TERM + 1) - F.col("idx"), F.lit(0))
    start = F.col("idx") + behind + F.pmod(-behind, F.col("step"))
    bills = sums.withColumn("start", start).where(F.col("start") <= last).select(
        F.explode(F.sequence("start", F.lit(last), "step")).alias("billed_in"), *EARNED
    )

    nothing = F.lit(0).cast(SUM28)
    total, before = F.col(EARNED[-1]), [nothing, *map(F.col, EARNED)]
    parts = [F.struct(
        (F.col("billed_in") + k).alias("idx"),
        (total if k == 0 else nothing).cast(SUM28).alias("billed_usd"),
        (F.col(c) - before[k]).cast(SUM28).alias("recognised_usd"),
        (total - F.col(c)).cast(SUM28).alias("deferred_usd"),
    ) for k, c in enumerate(EARNED)]
    amounts = ["billed_usd", "recognised_usd", "deferred_usd"]
    months = dim.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("idx"), *[nothing.alias(c) for c in amounts])
    found = bills.select(F.inline(F.array(*parts))).where(F.col("idx").between(first, last))
    return months.unionByName(found).groupBy("idx").agg(*[F.sum(c).cast(SUM28).alias(c) for c in amounts]).select(
        month_key(F.col("idx")).alias("month_key"), *amounts
    )
