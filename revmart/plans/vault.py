"""Vault model: staging, subscription hub, status satellite, event fact, ARR mart.

The builders here are pure DataFrame functions over the landing table; the
job in revmart.jobs.vault_store stores their results with insert-only and
upsert merges.

Choices where a row must be picked deterministically use max/min over a
struct of the ordering columns.  That is an ordinary aggregate with a
map-side partial step, so a key with a huge number of rows is reduced on
every map task instead of being sorted whole in one task, as a window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.functions.parsing import money
from revmart.functions.revenue import hash_diff, hash_key, is_annual, vault_event_type

SUM28 = "decimal(28,2)"

STAGING_COLUMNS = [
    "subscription_id", "user_id", "plan_code", "status", "billing_cycle", "annual_price_usd",
    "mrr_amount", "start_date", "cancelled_date", "country_code", "record_source", "load_dts",
]
HUB_COLUMNS = ["subscription_hk", "subscription_bk", "load_dts", "record_source"]
SAT_COLUMNS = [
    "subscription_hk", "load_dts", "hash_diff", "status", "start_date", "cancelled_date",
    "mrr_amount", "billing_cycle", "annual_price_usd",
]
FACT_COLUMNS = [
    "subscription_id", "plan_code", "country_code", "event_date", "event_type", "mrr_amount",
    "mrr_delta", "arr_amount", "is_churn", "is_new_business",
]
FACT_KEYS = ["subscription_id", "event_date", "event_type"]
#: What decides between candidates with the same key, most important first; the greatest wins.
CANDIDATE_ORDER = ["load_dts", "mrr_amount", "annual_price_usd", "billing_cycle", "plan_code", "country_code", "status"]
MART_COLUMNS = ["year_key", "plan_key", "country_code", "arr", "active_annual_subscriptions"]


def staged_columns(loads: DataFrame) -> list[Column]:
    """The twelve staged columns; money becomes decimal(18,2) rounded half up."""
    return [
        money(F.col(c)).alias(c) if c in ("annual_price_usd", "mrr_amount") else F.col(c)
        for c in STAGING_COLUMNS
    ]


def vault_staging(loads: DataFrame) -> DataFrame:
    """Landing rows with a subscription id, text unchanged, money in cents."""
    return loads.where(F.col("subscription_id").isNotNull()).select(*staged_columns(loads))


def hub_first_load(stg: DataFrame, extra_order: list[str] = ()) -> DataFrame:
    """One row per id: earliest non-NULL load time and the smallest source at it.

    With no load time at all the smallest source is taken.  extra_order puts
    columns ahead of the load time in the choice and behind the others in the
    result (the replay uses the batch).
    """
    best = F.min(F.struct(
        *[F.col(c) for c in extra_order],
        F.col("load_dts").isNull().alias("no_load"),
        F.col("load_dts"),
        F.col("record_source"),
    )).alias("first")
    return stg.groupBy("subscription_id").agg(best).select(
        hash_key("subscription_id").alias("subscription_hk"),
        F.col("subscription_id").alias("subscription_bk"),
        F.col("first.load_dts").alias("load_dts"),
        F.col("first.record_source").alias("record_source"),
        *[F.col(f"first.{c}").alias(c) for c in extra_order],
    )


def satellite_rows(stg: DataFrame, carry: list[str] = ()) -> DataFrame:
    """One satellite row per staged row, with hash key and hash diff."""
    return stg.select(
        hash_key("subscription_id").alias("subscription_hk"),
        "load_dts",
        hash_diff("status", "mrr_amount", "billing_cycle", "annual_price_usd").alias("hash_diff"),
        "status", "start_date", "cancelled_date", "mrr_amount", "billing_cycle", "annual_price_usd",
        *carry,
    )


def event_measures() -> dict[str, Column]:
    """The fact columns that follow from a candidate's amounts, cycle and status."""
    return {
        "mrr_delta": F.col("mrr_amount"),
        "arr_amount": F.when(is_annual("billing_cycle"), F.col("annual_price_usd")),
        "is_churn": F.col("status") == "cancelled",
        "is_new_business": F.col("status") == "active",
    }


def fact_candidates(stg: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Each staged row with a start date mapped to a status event."""
    return stg.where(F.col("start_date").isNotNull()).select(
        "subscription_id", "plan_code", "country_code",
        F.col("start_date").alias("event_date"),
        vault_event_type(F.col("status")).alias("event_type"),
        "mrr_amount", "load_dts", "annual_price_usd", "billing_cycle", "status",
        *carry,
    )


def latest_candidate(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Per key (NULL equal to NULL), the candidate with the newest load time.

    Ties go to the greatest MRR, then annual price, cycle, plan and country,
    NULL lowest (struct ordering puts NULL first).  The other fact columns follow
    from these, so they are worked out for the chosen rows only.
    """
    best = candidates.groupBy(*keys).agg(F.max(F.struct(*CANDIDATE_ORDER)).alias("best")).select(*keys, "best.*")
    measures = event_measures()
    return best.select(*keys, *[measures.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS if c not in keys])


def vault_fact(stg: DataFrame) -> DataFrame:
    """The event fact for one load: one row per (id, event date, event type)."""
    return latest_candidate(fact_candidates(stg), FACT_KEYS).select(*FACT_COLUMNS)


def vault_mart_arr(fct: DataFrame) -> DataFrame:
    """ARR by event year, plan and country over non-churn rows with ARR, sorted by the key."""
    rows = fct.where(F.col("arr_amount").isNotNull() & (F.col("is_churn") == F.lit(False)))
    return rows.groupBy(
        F.year("event_date").alias("year_key"), F.col("plan_code").alias("plan_key"), "country_code"
    ).agg(
        F.sum("arr_amount").cast(SUM28).alias("arr"),
        F.count_distinct("subscription_id").alias("active_annual_subscriptions"),
    ).orderBy("year_key", "plan_key", "country_code")
