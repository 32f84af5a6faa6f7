"""Reports over the vault: current and point-in-time state, history and audits.

State questions ("what did subscription X look like at time T") are answered
from the satellite: the row with the greatest load time at or before T wins.
Month- and year-end series reduce each hash key to one state per period
first, so a key's work is bounded by the periods it touches, then add up
+/- deltas where a state starts and stops being current.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.parsing import money
from revmart.functions.revenue import is_annual
from revmart.operators.periods import MONTH, YEAR, expand_running, month_index_of_key, month_key, period_index
from revmart.operators.sequences import with_previous, with_running_max_before
from revmart.plans.vault import FACT_KEYS, fact_candidates

SUM28 = "decimal(28,2)"
STATE_COLUMNS = ["status", "mrr_amount", "billing_cycle", "annual_price_usd", "start_date", "cancelled_date"]
CURRENT_COLUMNS = [
    "subscription_hk", "subscription_bk", "load_dts", "status", "mrr_amount", "billing_cycle",
    "annual_price_usd", "start_date", "cancelled_date",
]


def _latest_state(sat: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the satellite row with the greatest load time.

    Ties go to the greatest hash_diff, then cancelled_date and start_date
    (NULL lowest).  Rows without a load time never count.
    """
    order = [c for c in ("load_dts", "hash_diff", "cancelled_date", "start_date") if c not in keys]
    rest = [c for c in STATE_COLUMNS if c not in order and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("s")
    return sat.where(F.col("load_dts").isNotNull()).groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"s.{c}").alias(c) for c in order + rest]
    )


def vault_status_as_of(sat: DataFrame, hub: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """State of every subscription from satellite rows loaded at or before as_of."""
    rows = sat
    if as_of is not None:
        rows = sat.where(F.col("load_dts") <= F.lit(str(as_of)).cast("timestamp_ntz"))
    state = _latest_state(rows, ["subscription_hk"])
    return state.join(hub.select("subscription_hk", "subscription_bk"), "subscription_hk", "left").select(
        *CURRENT_COLUMNS
    )


def vault_current_status(sat: DataFrame, hub: DataFrame) -> DataFrame:
    """Latest satellite row of every subscription, with its business key."""
    return vault_status_as_of(sat, hub, None)


def satellite_changes_only(sat: DataFrame) -> DataFrame:
    """History reduced to loads whose hash differs from the previous load.

    The previous load comes from a range-partitioned ordered scan, so one
    subscription with an enormous history is still split across tasks.
    """
    triples = sat.where(F.col("load_dts").isNotNull()).select("subscription_hk", "load_dts", "hash_diff").distinct()
    seq = with_previous(triples, ["subscription_hk"], ["load_dts", "hash_diff"], ["hash_diff"])
    keep = ~F.col("has_prev") | ~F.col("prev_hash_diff").eqNullSafe(F.col("hash_diff"))
    return seq.where(keep).select("subscription_hk", "load_dts", "hash_diff")


def vault_out_of_order_rows(loads: DataFrame) -> DataFrame:
    """Landing rows that arrived after a newer state of the same id had landed.

    Rows are first reduced to the newest load time per (id, arrival time);
    the running maximum over earlier arrivals is a range-partitioned ordered
    scan, so a subscription with a huge number of loads is split across tasks.
    """
    rows = loads.where(F.col("subscription_id").isNotNull() & F.col("load_dts").isNotNull())
    per_arrival = rows.groupBy("subscription_id", "ingested_at").agg(F.max("load_dts").alias("m"))
    prior = with_running_max_before(per_arrival, ["subscription_id"], ["ingested_at"], "m", "prior_max_load_dts")
    return rows.join(prior.drop("m"), ["subscription_id", "ingested_at"]).where(
        F.col("load_dts") < F.col("prior_max_load_dts")
    ).select("subscription_id", "load_dts", "ingested_at", "record_source", "prior_max_load_dts")


def vault_duplicate_merge_keys(stg: DataFrame) -> DataFrame:
    """Fact merge keys that several staged rows map to (NULL equal to NULL)."""
    return fact_candidates(stg).groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("candidate_rows"),
        F.count_distinct("load_dts").alias("distinct_load_dts"),
    ).where(F.col("candidate_rows") > 1)


VALID_STATUSES = ["active", "trialing", "cancelled"]
VALID_CYCLES = ["monthly", "annual"]


def invalid_reasons() -> Column:
    """Array of broken input rules for a landing row (empty when valid)."""
    s, c = F.col("status"), F.col("billing_cycle")
    rules = [
        ("missing_id", F.col("subscription_id").isNull()),
        ("missing_load_dts", F.col("load_dts").isNull()),
        ("missing_start_date", F.col("start_date").isNull()),
        ("bad_status", s.isNull() | ~s.isin(*VALID_STATUSES)),
        ("bad_cycle", c.isNull() | ~c.isin(*VALID_CYCLES)),
        ("annual_without_price", (c == "annual") & F.col("annual_price_usd").isNull()),
    ]
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )


def vault_invalid_rows(loads: DataFrame) -> DataFrame:
    """One row per landing row and broken input rule, with the reason."""
    return loads.select(
        "subscription_id", "load_dts", "ingested_at", "record_source",
        F.explode(invalid_reasons()).alias("reason"),
    )


def vault_valid_rows(loads: DataFrame) -> DataFrame:
    """Landing rows that break no input rule."""
    return loads.where(F.size(invalid_reasons()) == 0)


def vault_ingestion_profile(loads: DataFrame) -> DataFrame:
    """Per ingestion day: rows, rows without id, ids seen, new ids, late rows."""
    day = F.to_date("ingested_at")
    late = F.col("load_dts") < (F.col("ingested_at") - F.expr("INTERVAL 24 HOURS"))
    totals = loads.groupBy(day.alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("subscription_id").isNull()).alias("rows_without_id"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )
    with_id = loads.where(F.col("subscription_id").isNotNull())
    seen = with_id.groupBy(day.alias("ingest_date"), "subscription_id").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("ingest_date").agg(F.count(F.lit(1)).alias("distinct_subscriptions"))
    first = with_id.groupBy("subscription_id").agg(F.min("ingested_at").alias("first_in")) \
        .groupBy(F.to_date("first_in").alias("ingest_date")).agg(F.count(F.lit(1)).alias("new_subscriptions"))
    out = totals.join(seen, "ingest_date", "left").join(first, "ingest_date", "left")
    return out.select(
        "ingest_date", "rows", "rows_without_id",
        F.coalesce(F.col("distinct_subscriptions"), F.lit(0)).cast("bigint").alias("distinct_subscriptions"),
        F.coalesce(F.col("new_subscriptions"), F.lit(0)).cast("bigint").alias("new_subscriptions"),
        "late_rows",
    )


def _state_segments(sat: DataFrame, period: str) -> DataFrame:
    """Per hash key, its state at each period end as [idx, next_idx) segments.

    The latest row within each period is the state from that period end on,
    until a later period holds a newer row.
    """
    per_period = _latest_state(
        sat.withColumn("idx", period_index(F.col("load_dts"), period)), ["subscription_hk", "idx"]
    )
    w = Window.partitionBy("subscription_hk").orderBy("idx")
    return per_period.withColumn("next_idx", F.lead("idx").over(w))


def _state_series(
    sat: DataFrame, period: str, first: int, last: int, active: Column, measures: dict[str, Column]
) -> DataFrame:
    seg = _state_segments(sat, period).where(active)
    cols = ["subscriptions", *measures]
    vals = [F.lit(1).cast("bigint").alias("subscriptions"),
            *[m.cast(SUM28).alias(n) for n, m in measures.items()]]
    opening = F.struct(F.col("idx"), *vals)
    closing = F.when(F.col("next_idx").isNotNull(), F.struct(
        F.col("next_idx").alias("idx"),
        (-F.lit(1)).cast("bigint").alias("subscriptions"),
        *[(-m.cast(SUM28)).alias(n) for n, m in measures.items()],
    ))
    deltas = seg.select(F.inline(F.filter(F.array(opening, closing), lambda e: e.isNotNull())))
    zero = sat.sparkSession.range(1).select(
        F.lit(first).alias("idx"), F.lit(0).cast("bigint").alias("subscriptions"),
        *[F.lit(0).cast(SUM28).alias(n) for n in measures],
    )
    out = expand_running(deltas.unionByName(zero), [], cols, first, last)
    return out.select("idx", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols])


def vault_mrr_month_end(sat: DataFrame, first_month: str = "2021-01", last_month: str = "2025-12") -> DataFrame:
    """Active subscriptions, MRR and ARR at each month end from satellite history."""
    first, last = month_index_of_key(first_month), month_index_of_key(last_month)
    out = _state_series(
        sat, MONTH, first, last,
        active=F.col("status") == "active",
        measures={
            "mrr_usd": F.coalesce(F.col("mrr_amount"), F.lit(0)),
            "arr_usd": F.when(is_annual("billing_cycle"), F.coalesce(F.col("annual_price_usd"), F.lit(0)))
            .otherwise(F.lit(0)),
        },
    )
    return out.select(
        month_key(F.col("idx")).alias("month_key"),
        F.col("subscriptions").cast("bigint").alias("active_subscriptions"),
        F.col("mrr_usd").cast(SUM28), F.col("arr_usd").cast(SUM28),
    )


def vault_arr_year_end(sat: DataFrame, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """Annual subscriptions whose 31 December state is active, and their ARR."""
    out = _state_series(
        sat, YEAR, first_year, last_year,
        active=(F.col("status") == "active") & is_annual("billing_cycle"),
        measures={"arr_usd": F.coalesce(F.col("annual_price_usd"), F.lit(0))},
    )
    return out.select(
        F.col("idx").cast("int").alias("year_key"),
        F.col("subscriptions").cast("bigint").alias("active_annual_subscriptions"),
        F.col("arr_usd").cast(SUM28),
    )


def latest_landing_state(loads: DataFrame) -> DataFrame:
    """Per subscription id, its newest landing row, money rounded to cents.

    Newest means greatest load time, then arrival time, then MRR as landed
    (NULL lowest); the remaining columns only break exact ties
    deterministically.
    """
    rows = loads.where(F.col("subscription_id").isNotNull() & F.col("load_dts").isNotNull())
    order = ["load_dts", "ingested_at", "mrr_amount", "annual_price_usd", "status", "billing_cycle",
             "user_id", "plan_code", "country_code"]
    latest = rows.groupBy("subscription_id").agg(F.max(F.struct(*order)).alias("s")).select(
        "subscription_id", *[F.col(f"s.{c}").alias(c) for c in order]
    )
    return latest.withColumns({
        "mrr_amount": money(F.col("mrr_amount")), "annual_price_usd": money(F.col("annual_price_usd")),
    })


def user_rollup(latest: DataFrame) -> DataFrame:
    """Per account: subscriptions, active ones, and their MRR and ARR."""
    active = F.col("status") == "active"
    return latest.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(active).alias("active_subscriptions"),
        F.coalesce(F.sum(F.when(active, F.col("mrr_amount"))), F.lit(0)).cast(SUM28).alias("mrr_usd"),
        F.coalesce(F.sum(F.when(active & is_annual("billing_cycle"), F.col("annual_price_usd"))), F.lit(0))
        .cast(SUM28).alias("arr_usd"),
    )


def vault_user_rollup(loads: DataFrame) -> DataFrame:
    """Current subscriptions, MRR and ARR per paying account."""
    return user_rollup(latest_landing_state(loads))


def vault_churned_arr_still_counted(fct: DataFrame) -> DataFrame:
    """Subscriptions whose ARR the mart counts although they were cancelled."""
    counted = (F.col("is_churn") == F.lit(False)) & F.col("arr_amount").isNotNull()
    agg = fct.groupBy("subscription_id").agg(
        F.max((F.col("event_type") == "cancelled").cast("int")).alias("cancelled"),
        F.count_if(counted).alias("counted_rows"),
        F.sum(F.when(counted, F.col("arr_amount"))).cast(SUM28).alias("counted_arr_usd"),
    )
    return agg.where((F.col("cancelled") == 1) & (F.col("counted_rows") > 0)).select(
        "subscription_id", "counted_rows", "counted_arr_usd"
    )


def approx_subscriptions_by_country_month(loads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct subscriptions per load month and country (HyperLogLog++)."""
    rows = loads.where(F.col("subscription_id").isNotNull() & F.col("load_dts").isNotNull())
    return rows.groupBy(F.date_format("load_dts", "yyyy-MM").alias("month_key"), "country_code").agg(
        F.approx_count_distinct("subscription_id", rsd).cast("bigint").alias("subscriptions")
    )



def vault_mrr_movements(sat: DataFrame) -> DataFrame:
    """Monthly MRR movements from consecutive satellite states of each subscription.

    Each subscription is reduced to one state per load time (ties as in the
    current-state pick), then every state is compared with the previous one:
    becoming active books new MRR, leaving the active state books churned
    MRR, and an MRR change while active books expansion or contraction.
    Movements are summed by the month of the load time.
    """
    states = _latest_state(sat, ["subscription_hk", "load_dts"]).select(
        "subscription_hk", "load_dts",
        (F.col("status") == "active").alias("active"),
        F.coalesce(F.col("mrr_amount"), F.lit(0)).cast(SUM28).alias("mrr"),
    )
    seq = with_previous(states, ["subscription_hk"], ["load_dts"], ["active", "mrr"])
    was = F.coalesce(F.col("has_prev") & F.col("prev_active"), F.lit(False))
    now = F.coalesce(F.col("active"), F.lit(False))
    delta = F.col("mrr") - F.col("prev_mrr")
    moves = seq.select(
        F.date_format("load_dts", "yyyy-MM").alias("month_key"),
        F.when(now & ~was, F.col("mrr")).alias("new_mrr"),
        F.when(now & was & (delta > 0), delta).alias("expansion_mrr"),
        F.when(now & was & (delta < 0), -delta).alias("contraction_mrr"),
        F.when(~now & was, F.col("prev_mrr")).alias("churned_mrr"),
    )
    agg = moves.groupBy("month_key").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(SUM28).alias(f"{c}_usd")
          for c in ("new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")]
    )
    return agg.select(
        "month_key", "new_mrr_usd", "expansion_mrr_usd", "contraction_mrr_usd", "churned_mrr_usd",
        (F.col("new_mrr_usd") + F.col("expansion_mrr_usd") - F.col("contraction_mrr_usd")
         - F.col("churned_mrr_usd")).cast(SUM28).alias("net_mrr_usd"),
    )
