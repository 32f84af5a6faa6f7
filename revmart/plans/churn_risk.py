"""Probability that an active subscription is cancelled soon, learned from how earlier ones fared.

The history is looked at from several earlier days, one horizon apart.  Subscriptions that were active on such a day
are put in cells by their age, by the system that reported them, and by whether they had changed since their first load.
The share of each cell that was cancelled within the horizon scores today's subscriptions in the same cell.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.parsing import money

HORIZON_DAYS = 90
LOOKBACKS = 4  # earlier days to learn from
AGE_STEP_DAYS, OLDEST_STEP = 30, 36
#: A cell's share is drawn towards that of its age, and that one towards the total, as by so many subscriptions.
PRIOR_ROWS = 20
CELL = ["age", "system", "changed"]


def _time(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _views(loads: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per subscription and day looked back from that knew it: its state and whether it was cancelled soon after.

    All days are read off one aggregate per subscription, so the history is shuffled once.
    """
    state = F.struct("load_dts", "ingested_at", "mrr_amount", "status", "record_source")
    measures, views = [], []
    for k in range(LOOKBACKS + 1):
        day = as_of - dt.timedelta(days=k * HORIZON_DAYS)
        known = (F.col("load_dts") < _time(day)) & (F.col("ingested_at") < _time(day))
        soon = (F.col("load_dts") >= _time(day)) & (F.col("load_dts") < _time(day + dt.timedelta(days=HORIZON_DAYS)))
        measures += [
            F.max(F.when(known, state)).alias(f"state_{k}"),
            F.min(F.when(known, F.col("load_dts"))).alias(f"first_{k}"),
            F.count_if(soon & (F.col("status") == "cancelled")).alias(f"lost_{k}"),
        ]
        views.append(F.struct(
            F.lit(k).alias("lookback"), F.col(f"state_{k}").alias("state"), F.col(f"first_{k}").alias("first_load"),
            F.timestamp_diff("DAY", F.col(f"first_{k}"), _time(day)).alias("days"), (F.col(f"lost_{k}") > 0).alias("lost"),
        ))
    return loads.groupBy("subscription_id").agg(*measures).select("subscription_id", F.inline(F.array(*views)))


def churn_risk_scores(loads: DataFrame, as_of: str) -> DataFrame:
    """Active subscriptions as of a time, with their MRR and their probability of being cancelled within 90 days.

    Only rows that were loaded and had arrived by then count, for the scores and for what they are learned from.
    """
    at = dt.datetime.fromisoformat(as_of)
    known = loads.where(
        F.col("subscription_id").isNotNull() & (F.col("load_dts") < _time(at)) & (F.col("ingested_at") < _time(at))
    )
    active = _views(known, at).where(F.col("state.status") == "active").select(
        "subscription_id", "lookback", "lost", money("state.mrr_amount").alias("mrr_usd"),
        F.least(F.floor(F.col("days") / F.lit(AGE_STEP_DAYS)), F.lit(OLDEST_STEP)).cast("int").alias("age"),
        F.coalesce(F.substring_index("state.record_source", ".", 1), F.lit("")).alias("system"),
        (F.col("state.load_dts") > F.col("first_load")).alias("changed"),
    )

    # Today's subscriptions add their cells, but no counts.  So each finds a cell, if need be one without a past.
    past = F.col("lookback") > 0
    cells = active.groupBy(*CELL).agg(F.count_if(past).alias("rows"), F.count_if(past & F.col("lost")).alias("lost"))
    share = lambda over, prior: (F.sum("lost").over(over) + prior * PRIOR_ROWS) / (F.sum("rows").over(over) + PRIOR_ROWS)
    total = Window.partitionBy(F.lit(0))  # a few hundred cells at most
    cells = (
        cells.withColumn("in_total", (F.sum("lost").over(total) + F.lit(0.5)) / (F.sum("rows").over(total) + F.lit(1)))
        .withColumn("at_age", share(Window.partitionBy("age"), F.col("in_total")))
        .select(*CELL, ((F.col("lost") + F.col("at_age") * PRIOR_ROWS) / (F.col("rows") + PRIOR_ROWS)).alias("churn_probability"))
    )
    return active.where(~past).join(cells, CELL).select("subscription_id", "mrr_usd", "churn_probability")
