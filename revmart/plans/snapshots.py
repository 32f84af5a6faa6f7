"""Point-in-time revenue from the subscription dimension.

Unlike the booking marts, which count a subscription in the period it
started, these reports ask what was active at a period end.  A dimension row
is active at date E when start_date <= E and cancelled_date is NULL or later
than E; status is not read, so a row marked cancelled without a date counts
as active.  All of them use the delta-and-running-sum operator in
revmart.operators.periods, so no row is paired with a calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.revenue import is_annual
from revmart.operators.periods import (
    MONTH,
    YEAR,
    active_range,
    coverage_transitions,
    expand_running,
    month_index_of_key,
    month_key,
    range_deltas,
)

SUM28 = "decimal(28,2)"
ID = "subscription_id"


def _with_range(dim: DataFrame, period: str) -> DataFrame:
    lo, hi = active_range(F.col("start_date"), F.col("cancelled_date"), period)
    return dim.withColumn("lo", lo).withColumn("hi", hi)


def _per_id_deltas(rows: DataFrame, group_cols: list[str], measures: dict[str, str]) -> DataFrame:
    """Row-count and measure deltas summed per (group, id, period).

    Both the money totals and the distinct-id transitions derive from this
    one aggregate, so the dimension is scanned and shuffled once and the two
    branches reuse the same exchange.  NULL ids form their own group, which
    counts for the totals but not for distinct ids.
    """
    ev = range_deltas(rows.withColumn("_one", F.lit(1)), [*group_cols, ID], "lo", "hi", ["_one", *measures.values()])
    return ev.groupBy(*group_cols, ID, "idx").agg(
        F.sum("_one").alias("d"), *[F.sum(src).alias(out) for out, src in measures.items()]
    )


def _totals_and_ids(per_id: DataFrame, group_cols: list[str], measures: list[str], ids_out: str) -> DataFrame:
    """Per (group, period) deltas of row count, measures and distinct active ids.

    One running sum per id (over its few period rows) gives the id's
    coverage; the step where coverage turns positive or returns to zero is
    the id's distinct-count delta.  Rows, money and steps are then summed
    per period in a single aggregation, so the data passes through once.
    """
    w = Window.partitionBy(*group_cols, ID).orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cover = per_id.withColumn("c", F.sum("d").over(w))
    prev = F.col("c") - F.col("d")
    known = F.col(ID).isNotNull()
    step = (F.when(known & (prev == 0) & (F.col("c") > 0), F.lit(1))
            .when(known & (prev > 0) & (F.col("c") == 0), F.lit(-1)).otherwise(F.lit(0)))
    return cover.withColumn("step", step).groupBy(*group_cols, "idx").agg(
        F.sum("d").cast("bigint").alias("active_rows"),
        *[F.sum(m).cast(SUM28).alias(m) for m in measures],
        F.sum("step").cast("bigint").alias(ids_out),
    )


def mrr_month_end(dim: DataFrame, first_month: str = "2021-01", last_month: str = "2025-12") -> DataFrame:
    """Active subscriptions, MRR and ARR at each month end, zeros included."""
    first, last = month_index_of_key(first_month), month_index_of_key(last_month)
    per_id = _per_id_deltas(_with_range(dim, MONTH), [], {"mrr_usd": "mrr_amount", "arr_usd": "annual_price_usd"})
    deltas = _totals_and_ids(per_id, [], ["mrr_usd", "arr_usd"], "active_subscriptions")
    zero = dim.sparkSession.range(1).select(
        F.lit(first).alias("idx"), F.lit(0).cast("bigint").alias("active_rows"),
        F.lit(0).cast(SUM28).alias("mrr_usd"), F.lit(0).cast(SUM28).alias("arr_usd"),
        F.lit(0).cast("bigint").alias("active_subscriptions"),
    )
    cols = ["active_rows", "mrr_usd", "arr_usd", "active_subscriptions"]
    out = expand_running(deltas.unionByName(zero), [], cols, first, last)
    return out.select(
        month_key(F.col("idx")).alias("month_key"),
        F.col("active_subscriptions").cast("bigint"),
        F.coalesce(F.col("mrr_usd"), F.lit(0)).cast(SUM28).alias("mrr_usd"),
        F.coalesce(F.col("arr_usd"), F.lit(0)).cast(SUM28).alias("arr_usd"),
    )


def arr_year_end(dim: DataFrame, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """ARR of annual rows active on 31 December, by year and plan."""
    annual = dim.where(is_annual("billing_cycle") & F.col("annual_price_usd").isNotNull())
    per_id = _per_id_deltas(_with_range(annual, YEAR), ["plan_id"], {"total_arr_usd": "annual_price_usd"})
    deltas = _totals_and_ids(per_id, ["plan_id"], ["total_arr_usd"], "active_subscriptions")
    cols = ["active_rows", "total_arr_usd", "active_subscriptions"]
    out = expand_running(deltas, ["plan_id"], cols, first_year, last_year)
    return out.where(F.col("active_rows") > 0).select(
        F.col("idx").cast("int").alias("year_key"), "plan_id",
        F.col("active_subscriptions").cast("bigint"),
        F.col("total_arr_usd").cast(SUM28),
    )


def cohort_retention(dim: DataFrame, last_month: str = "2025-12") -> DataFrame:
    """Share of each monthly start cohort active at every later month end.

    An id belongs to every month in which one of its rows starts, and is
    active at a month end when any of its rows is.
    """
    last = month_index_of_key(last_month)
    base = _with_range(dim.where(F.col(ID).isNotNull() & F.col("start_date").isNotNull()), MONTH)
    members = base.select(ID, F.col("lo").alias("cohort")).distinct()
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    steps = coverage_transitions(base, [ID], "lo", "hi")
    deltas = (
        members.join(steps, ID).select("cohort", "idx", F.col("step").cast("bigint").alias("active"))
        .unionByName(sizes.select("cohort", F.col("cohort").alias("idx"), F.lit(0).cast("bigint").alias("active")))
    )
    out = expand_running(deltas, ["cohort"], ["active"], -(10 ** 6), last, start_at=F.col("cohort"))
    return out.join(sizes, "cohort").select(
        month_key(F.col("cohort")).alias("cohort_month"),
        month_key(F.col("idx")).alias("month_key"),
        F.col("cohort_size").cast("bigint"),
        F.col("active").cast("bigint").alias("active_subscriptions"),
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def churn_rate_monthly(dim: DataFrame, first_month: str = "2021-01", last_month: str = "2025-12") -> DataFrame:
    """Share of ids active at a month's start that are inactive at its end."""
    first, last = month_index_of_key(first_month), month_index_of_key(last_month)
    rows = _with_range(dim.where(F.col(ID).isNotNull()), MONTH)
    steps = coverage_transitions(rows, [ID], "lo", "hi")
    per_month = steps.groupBy("idx").agg(
        F.sum("step").alias("net"), F.count_if(F.col("step") < 0).alias("churned")
    )
    spark = dim.sparkSession
    zero = spark.range(1).select(F.lit(first - 1).alias("idx"), F.lit(0).cast("bigint").alias("net"))
    active = expand_running(
        per_month.select("idx", F.col("net").cast("bigint")).unionByName(zero), [], ["net"], first - 1, last - 1
    ).select((F.col("idx") + 1).alias("idx"), F.col("net").alias("active_at_start"))
    churned = per_month.where((F.col("idx") >= first) & (F.col("idx") <= last)).select("idx", "churned")
    return active.join(churned, "idx", "left").select(
        month_key(F.col("idx")).alias("month_key"),
        F.col("active_at_start").cast("bigint"),
        F.coalesce(F.col("churned"), F.lit(0)).cast("bigint").alias("churned"),
        F.when(F.col("active_at_start") > 0,
               F.coalesce(F.col("churned"), F.lit(0)) / F.col("active_at_start")).cast("double").alias("churn_rate"),
    )


def customer_arr_rollup(dim: DataFrame, as_of: dt.date | str = "2025-12-31") -> DataFrame:
    """Per customer: subscriptions active on a date with their MRR and ARR."""
    e = F.lit(str(as_of)).cast("date")
    active = dim.where(
        F.col("start_date").isNotNull() & (F.col("start_date") <= e)
        & (F.col("cancelled_date").isNull() | (F.col("cancelled_date") > e))
    )
    return active.groupBy("customer_id").agg(
        F.count_distinct(ID).alias("active_subscriptions"),
        F.coalesce(F.sum("mrr_amount"), F.lit(0)).cast(SUM28).alias("mrr_usd"),
        F.coalesce(F.sum("annual_price_usd"), F.lit(0)).cast(SUM28).alias("arr_usd"),
    )


def reconcile_arr(mart_arr: DataFrame, year_end: DataFrame, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """Booked ARR per start year against ARR active at that year end."""
    spark = mart_arr.sparkSession
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year_key"))
    booked = mart_arr.groupBy(F.col("year_key").cast("int").alias("year_key")).agg(
        F.sum("total_arr_usd").alias("booked")
    )
    active = year_end.groupBy("year_key").agg(F.sum("total_arr_usd").alias("active"))
    j = years.join(booked, "year_key", "left").join(active, "year_key", "left")
    b = F.coalesce(F.col("booked"), F.lit(0)).cast(SUM28)
    a = F.coalesce(F.col("active"), F.lit(0)).cast(SUM28)
    return j.select("year_key", b.alias("booked_arr_usd"), a.alias("active_arr_usd"),
                    (b - a).cast(SUM28).alias("difference_usd"))


def arr_waterfall_yearly(dim: DataFrame, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """Yearly ARR bridge of annual rows: opening, new, churned and closing ARR.

    A row is in the closing ARR of year Y when it is active on 31 December of
    Y.  It is new in the year its active range opens and churned in the year
    it closes, so opening + new - churned = closing for every year, and the
    opening of a year is the closing of the year before.
    """
    annual = dim.where(is_annual("billing_cycle") & F.col("annual_price_usd").isNotNull())
    rows = _with_range(annual, YEAR)
    live = rows.where(F.col("lo").isNotNull() & (F.col("hi").isNull() | (F.col("hi") > F.col("lo"))))
    opened = live.select(F.col("lo").alias("idx"), F.col("annual_price_usd").alias("new_arr"),
                         F.lit(0).cast(SUM28).alias("churned_arr"))
    closed = live.where(F.col("hi").isNotNull()).select(
        F.col("hi").alias("idx"), F.lit(0).cast(SUM28).alias("new_arr"), F.col("annual_price_usd").alias("churned_arr")
    )
    per_year = opened.unionByName(closed).groupBy("idx").agg(
        F.sum("new_arr").cast(SUM28).alias("new_arr"), F.sum("churned_arr").cast(SUM28).alias("churned_arr")
    )
    deltas = per_year.select("idx", (F.col("new_arr") - F.col("churned_arr")).cast(SUM28).alias("net"))
    zero = dim.sparkSession.range(1).select(F.lit(first_year - 1).alias("idx"), F.lit(0).cast(SUM28).alias("net"))
    closing = expand_running(deltas.unionByName(zero), [], ["net"], first_year - 1, last_year)
    this_year = closing.select("idx", F.col("net").alias("closing"))
    last_year_end = closing.select((F.col("idx") + 1).alias("idx"), F.col("net").alias("opening"))
    out = this_year.where(F.col("idx") >= first_year).join(last_year_end, "idx").join(per_year, "idx", "left")
    return out.select(
        F.col("idx").cast("int").alias("year_key"),
        F.coalesce(F.col("opening"), F.lit(0)).cast(SUM28).alias("opening_arr_usd"),
        F.coalesce(F.col("new_arr"), F.lit(0)).cast(SUM28).alias("new_arr_usd"),
        F.coalesce(F.col("churned_arr"), F.lit(0)).cast(SUM28).alias("churned_arr_usd"),
        F.coalesce(F.col("closing"), F.lit(0)).cast(SUM28).alias("closing_arr_usd"),
    )
