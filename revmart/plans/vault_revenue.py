"""Recurring revenue over the vault's load history: restatements, retention, list prices and plan changes.

Month-end figures are built from changes of state.  Each subscription is first reduced to one row per month
in which its state may change, so its work is bounded by the months and not by its loads; what changes from
one such month to the next is then added up over all subscriptions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.parsing import money
from revmart.functions.revenue import is_annual
from revmart.operators.periods import MONTH, expand_running, month_index_of_key, month_key, period_index
from revmart.operators.sequences import with_previous
from revmart.plans.vault import satellite_rows, staged_columns

SUM28 = "decimal(28,2)"


def _amount(status: Column, mrr: Column) -> Column:
    """MRR that counts: that of an active state, NULL as 0."""
    return F.when(status == "active", F.coalesce(mrr, F.lit(0))).otherwise(F.lit(0)).cast(SUM28)


def _changes(levels: DataFrame, key: str, values: list[str], groups: list[str]) -> DataFrame:
    """What values change by in the month idx; levels hold those of each key from idx on."""
    order = Window.partitionBy(key).orderBy("idx")
    return levels.select(*groups, "idx", *[(F.col(v) - F.coalesce(F.lag(v).over(order), F.lit(0))).alias(v) for v in values])


def mrr_restatement(loads: DataFrame, first_month: str = "2021-01", last_month: str = "2025-12") -> DataFrame:
    """Each month-end MRR as known when the month closed, as known now, and how many subscriptions differ.

    A load counts for the current figure from the month of its load time on, and for the reported one from the
    month by whose end it had also arrived.  Each figure follows the newest state among the loads that count.
    """
    first, last = month_index_of_key(first_month), month_index_of_key(last_month)
    staged = loads.where(F.col("subscription_id").isNotNull() & F.col("load_dts").isNotNull())
    sat = satellite_rows(staged.select(*staged_columns(loads), "ingested_at"), carry=["subscription_id", "ingested_at"])
    # As bytes the hash has the same order and half the length.
    state = F.struct("load_dts", F.unhex("hash_diff").alias("hash"), "cancelled_date", "start_date", "status", "mrr_amount")
    loaded = period_index(F.col("load_dts"), MONTH)
    known = F.greatest(loaded, period_index(F.col("ingested_at"), MONTH))
    never = F.lit(None).cast(sat.select(state.alias("s")).schema["s"].dataType)
    entry = lambda idx, current, reported: F.struct(idx.alias("idx"), current.alias("current"), reported.alias("reported"))
    late = F.array(entry(loaded, state, never), entry(known, never, state))
    steps = sat.select("subscription_id", F.inline(F.when(loaded == known, F.array(entry(loaded, state, state))).otherwise(late)))
    steps = steps.groupBy("subscription_id", "idx").agg(F.max("current").alias("current"), F.max("reported").alias("reported"))

    amount = lambda c: _amount(F.col(f"{c}.status"), F.col(f"{c}.mrr_amount"))
    # A later month's loads are newer, so the current figure needs the amounts alone; a late arrival may be older.
    steps = steps.withColumn("current", F.when(F.col("current").isNotNull(), amount("current")))
    order = Window.partitionBy("subscription_id").orderBy("idx")
    so_far = [F.last("current", ignorenulls=True).over(order).alias("current"), F.max("reported").over(order).alias("reported")]
    amounts = steps.select("subscription_id", "idx", *so_far).withColumn("reported", amount("reported"))
    amounts = amounts.withColumn("restated", (F.col("current") != F.col("reported")).cast("bigint"))
    values = ["current", "reported", "restated"]
    nothing = loads.sparkSession.range(1).select(F.lit(first).alias("idx"), *[F.lit(0).alias(v) for v in values])
    series = expand_running(_changes(amounts, "subscription_id", values, []).unionByName(nothing), [], values, first, last)
    return series.select(
        month_key(F.col("idx")).alias("month_key"),
        F.col("reported").cast(SUM28).alias("reported_mrr_usd"), F.col("current").cast(SUM28).alias("current_mrr_usd"),
        (F.col("current") - F.col("reported")).cast(SUM28).alias("restatement_usd"),
        F.col("restated").cast("bigint").alias("restated_subscriptions"),
    )


def net_revenue_retention(loads: DataFrame, first_month: str = "2021-01", last_month: str = "2025-12") -> DataFrame:
    """Per cohort and month: expansion, contraction and churn against the MRR of the cohort's first month.

    A subscription's cohort is the first month in range at whose end it has MRR.
    """
    first, last = month_index_of_key(first_month), month_index_of_key(last_month)
    rows = loads.where(F.col("subscription_id").isNotNull() & F.col("load_dts").isNotNull())
    rows = rows.withColumns({"mrr_amount": money(F.col("mrr_amount")), "idx": F.greatest(F.lit(first), period_index(F.col("load_dts"), MONTH))})
    newest = F.max(F.struct("load_dts", "ingested_at", "mrr_amount", "status")).alias("s")
    states = rows.where(F.col("idx") <= last).groupBy("subscription_id", "idx").agg(newest)
    states = states.select("subscription_id", "idx", F.greatest(_amount(F.col("s.status"), F.col("s.mrr_amount")), F.lit(0)).cast(SUM28).alias("mrr"))

    every = Window.partitionBy("subscription_id")
    states = states.withColumn("start", F.min(F.when(F.col("mrr") > 0, F.struct("idx", "mrr"))).over(every))
    states = states.where(F.col("idx") >= F.col("start.idx"))
    rise = F.col("mrr") - F.col("start.mrr")
    levels = states.select(
        "subscription_id", "idx", F.col("start.idx").alias("cohort"), F.lit(1).alias("subscriptions"), F.col("start.mrr").alias("starting"),
        F.greatest(rise, F.lit(0)).alias("expansion"),
        F.when((rise < 0) & (F.col("mrr") > 0), -rise).otherwise(F.lit(0)).alias("contraction"),
        F.when(F.col("mrr") == 0, -rise).otherwise(F.lit(0)).alias("churned"),
    )
    values = ["subscriptions", "starting", "expansion", "contraction", "churned"]
    series = expand_running(_changes(levels, "subscription_id", values, ["cohort"]), ["cohort"], values, first, last)
    kept = F.col("starting") + F.col("expansion") - F.col("contraction") - F.col("churned")
    return series.select(
        month_key(F.col("cohort")).alias("cohort_month"), month_key(F.col("idx")).alias("month_key"), F.col("subscriptions").cast("bigint"),
        F.col("starting").cast(SUM28).alias("starting_mrr_usd"),
        *[F.col(v).cast(SUM28).alias(f"{v}_usd") for v in ("expansion", "contraction", "churned")],
        (kept.cast("double") / F.col("starting").cast("double")).alias("nrr"),
    )


def _plan(code: Column | str) -> Column:
    """A plan code with a-z as A-Z."""
    return F.translate(code, string.ascii_lowercase, string.ascii_uppercase)


def list_price_variance(loads: DataFrame, prices: DataFrame) -> DataFrame:
    """MRR of active subscriptions against the list price in force at their latest load, by plan and cycle.

    The prices of a plan travel as one list, from which each subscription takes the newest one that held on
    its day; so no subscription is paired with all prices.
    """
    order = ["load_dts", "ingested_at", "mrr_amount", "plan_code", "billing_cycle", "status"]
    rows = loads.where(F.col("subscription_id").isNotNull() & F.col("load_dts").isNotNull())
    rows = rows.withColumns({"mrr_amount": money(F.col("mrr_amount")), "plan_code": _plan("plan_code")})
    latest = rows.groupBy("subscription_id").agg(F.max(F.struct(*order)).alias("s")).select("s.*").where(F.col("status") == "active")

    price = F.struct("valid_from", "published_at", money(F.col("monthly_price_usd")).alias("monthly"), money(F.col("annual_price_usd")).alias("annual"))
    listed = prices.groupBy(_plan("plan_code").alias("plan_code")).agg(F.collect_set(price).alias("prices"))
    held = F.array_max(F.filter("prices", lambda p: p["valid_from"] <= F.to_date("load_dts")))
    priced = latest.join(listed, "plan_code", "left").withColumn("price", held)
    list_mrr = F.when(is_annual("billing_cycle"), F.round(F.col("price.annual") / 12, 2)).otherwise(F.col("price.monthly")).cast(SUM28)
    priced = priced.select("plan_code", "billing_cycle", F.col("mrr_amount").alias("mrr"), list_mrr.alias("list_mrr"))
    known = F.col("mrr").isNotNull() & F.col("list_mrr").isNotNull()
    total = lambda name: F.coalesce(F.sum(F.when(known, F.col(name))), F.lit(0)).cast(SUM28)
    groups = priced.groupBy("plan_code", "billing_cycle").agg(
        F.count_if(known).alias("priced_subscriptions"), F.count_if(~known).alias("unpriced_subscriptions"),
        total("mrr").alias("mrr_usd"), total("list_mrr").alias("list_mrr_usd"),
    )
    return groups.withColumn("variance_usd", (F.col("mrr_usd") - F.col("list_mrr_usd")).cast(SUM28))


def plan_changes(loads: DataFrame) -> DataFrame:
    """Every change of plan or MRR between consecutive active states of a subscription.

    Trials, cancellations and states without plan or MRR are passed over; a change of letter case is none.
    """
    rows = loads.where(F.col("subscription_id").isNotNull() & F.col("load_dts").isNotNull())
    rows = rows.withColumns({"mrr": money(F.col("mrr_amount")), "plan": _plan("plan_code")})
    states = rows.groupBy("subscription_id", "load_dts").agg(F.max(F.struct("ingested_at", "mrr", "plan", "status")).alias("s"))
    states = states.select("subscription_id", "load_dts", "s.mrr", "s.plan", "s.status").where("status = 'active' and plan is not null and mrr is not null")
    pairs = with_previous(states.drop("status"), ["subscription_id"], ["load_dts"], ["plan", "mrr"]).where("has_prev and (plan <> prev_plan or mrr <> prev_mrr)")
    kind = (
        F.when(F.col("plan") == F.col("prev_plan"), "price_change")
        .when(F.col("mrr") > F.col("prev_mrr"), "plan_upgrade")
        .when(F.col("mrr") < F.col("prev_mrr"), "plan_downgrade")
        .otherwise("plan_change")
    )
    return pairs.select(
        "subscription_id", F.col("load_dts").alias("changed_at"), kind.alias("change_type"),
        F.col("prev_plan").alias("plan_before"), F.col("plan").alias("plan_after"), F.col("prev_mrr").alias("mrr_before"), F.col("mrr").alias("mrr_after"),
    )
