"""Booked revenue for the dashboard, and by the attributes that customers had at the time."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.revenue import START_EVENTS
from revmart.plans.customers import latest_changes

SUM28 = "decimal(28,2)"
#: Columns that the dashboard keeps or totals, with the flag that marks a total.
SLICES = {"month_key": "all_months", "plan_tier": "all_tiers", "country_code": "all_countries", "customer_segment": "all_segments"}
FEED_COLUMNS = ["year_key", *[name for column, flag in SLICES.items() for name in (flag, column)], "active_subscriptions", "total_mrr_usd", "total_arr_usd"]


def _bookings(fct: DataFrame) -> DataFrame:
    """Start events with their money, NULL as 0."""
    amount = lambda name: F.coalesce(F.col(name), F.lit(0)).cast(SUM28)
    starts = fct.where(F.col("event_type").isin(*START_EVENTS))
    return starts.withColumns({"mrr": amount("mrr_amount"), "arr": amount("arr_amount"), "month_key": F.date_format("event_date", "yyyy-MM")})


def _ways(cell: Column) -> Column:
    """A cell as each of the sixteen slices and subtotals that it belongs to."""
    def way(totalled: tuple[bool, ...]) -> Column:
        parts = []
        for (column, flag), total in zip(SLICES.items(), totalled, strict=True):
            parts += [F.lit(total).alias(flag), (F.lit(None).cast("string") if total else cell[column]).alias(column)]
        return F.struct(*parts)

    return F.array(*[way(totalled) for totalled in product((False, True), repeat=len(SLICES))])


def revenue_dashboard_feed(fct: DataFrame) -> DataFrame:
    """Booked subscriptions, MRR and ARR for every slice and subtotal of month, tier, country and segment.

    Money adds up, and so does the count of a subscription that stands in one cell of its year, as nearly all
    do.  Both are summed per cell first, and only the cells, whose number doesn't grow with the
    subscriptions, are totalled in sixteen ways.  A subscription in several cells is counted once in each row
    that it reaches.  The fact is read once.
    """
    cells = _bookings(fct).groupBy(F.date_format("event_date", "yyyy").alias("year_key"), "subscription_id", *SLICES)
    cells = cells.agg(F.sum("mrr").alias("mrr"), F.sum("arr").alias("arr"))
    # A list holds each cell of the year once at most, also for the rows without an id.
    held = cells.groupBy("year_key", "subscription_id").agg(F.collect_list(F.struct(*SLICES, "mrr", "arr")).alias("cells"))
    alone = (F.size("cells") == 1) & F.col("subscription_id").isNotNull()
    several = (F.size("cells") > 1) & F.col("subscription_id").isNotNull()
    none, zero = F.lit(0).cast("bigint"), F.lit(0).cast(SUM28)

    def row(is_cell: bool, place: Column, n: Column, mrr: Column, arr: Column) -> Column:
        names = [name for column, flag in SLICES.items() for name in (flag, column)]
        parts = [(F.lit(False) if is_cell and name in SLICES.values() else place[name]).alias(name) for name in names]
        return F.struct(F.lit(is_cell).alias("is_cell"), *parts, n.alias("n"), mrr.cast(SUM28).alias("mrr"), arr.cast(SUM28).alias("arr"))

    money = F.transform("cells", lambda c: row(True, c, F.when(alone, F.lit(1).cast("bigint")).otherwise(none), c["mrr"], c["arr"]))
    reached = F.array_distinct(F.flatten(F.transform("cells", _ways)))
    counts = F.when(several, F.transform(reached, lambda way: row(False, way, F.lit(1).cast("bigint"), zero, zero)))
    flags = list(SLICES.values())
    rows = held.select("year_key", F.inline(money)).unionByName(held.where(several).select("year_key", F.inline(counts)))
    summed = [F.sum(c).alias(c) for c in ("n", "mrr", "arr")]
    rows = rows.groupBy("is_cell", "year_key", *flags, *SLICES).agg(*summed)
    spread = F.when(F.col("is_cell"), _ways(F.struct(*SLICES))).otherwise(F.array(F.struct(*[F.col(name) for column, flag in SLICES.items() for name in (flag, column)])))
    rows = rows.select("year_key", "n", "mrr", "arr", F.inline(spread)).groupBy("year_key", *flags, *SLICES).agg(*summed)
    return rows.select(
        *FEED_COLUMNS[:-3], F.col("n").alias("active_subscriptions"),
        F.col("mrr").cast(SUM28).alias("total_mrr_usd"), F.col("arr").cast(SUM28).alias("total_arr_usd"),
    )


def changes_in_force(days: DataFrame, updates: DataFrame) -> DataFrame:
    """For every (customer_id, day) of days, the country and segment of the newest change up to that day's end.

    Days without an earlier change are left out.  Changes are reduced to one per customer and day first,
    so that a customer's rows are bounded by the days of the feed and never pair up with each other.
    """
    daily = updates.withColumn("day", F.to_date("updated_at"))
    changed = latest_changes(daily, ["customer_id", "day"]).select("customer_id", "day", F.struct("country_code", "customer_segment").alias("change"))
    asked = days.where("customer_id is not null and day is not null").distinct().withColumn("asked", F.lit(True))
    both = asked.join(changed, ["customer_id", "day"], "full")
    so_far = Window.partitionBy("customer_id").orderBy("day")
    known = both.select("customer_id", "day", "asked", F.last("change", ignorenulls=True).over(so_far).alias("change"))
    return known.where("asked and change is not null").select("customer_id", "day", "change")


def revenue_summary_as_was(fct: DataFrame, updates: DataFrame) -> DataFrame:
    """Monthly booked MRR and ARR by the country and segment that each customer had on the day of the booking."""
    booked = _bookings(fct)
    days = booked.select("customer_id", F.col("event_date").alias("day"))
    then = changes_in_force(days, updates).withColumnRenamed("day", "event_date")
    placed = booked.join(then, ["customer_id", "event_date"], "left")
    was = lambda name: F.when(F.col("change").isNotNull(), F.col(f"change.{name}")).otherwise(F.col(name)).alias(name)
    rows = placed.select("month_key", was("country_code"), was("customer_segment"), "subscription_id", "mrr", "arr")
    return rows.groupBy("month_key", "country_code", "customer_segment").agg(
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.sum("mrr").cast(SUM28).alias("total_mrr_usd"), F.sum("arr").cast(SUM28).alias("total_arr_usd"),
    )
