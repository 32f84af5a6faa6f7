"""Star tables against independent expected-result SQL, on the shipped and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revmart.jobs.star import star_model
from revmart.plans import star, star_sql
from revmart.sources.tables import RAW_SUBSCRIPTION_COLUMNS
from tests.compare import assert_matches_sql

LOADED_AT = "2025-06-30 12:00:00"

CASES = [
    ("stg_billing_subscriptions", star_sql.STG_BILLING_SUBSCRIPTIONS_VALUES_SQL, True),
    ("stg_customers", star_sql.STG_CUSTOMERS_VALUES_SQL, True),
    ("stg_plans", star_sql.STG_PLANS_VALUES_SQL, True),
    ("dim_subscriptions", star_sql.DIM_SUBSCRIPTIONS_SQL, False),
    ("dim_customers", star_sql.DIM_CUSTOMERS_SQL, False),
    ("dim_plans", star_sql.DIM_PLANS_SQL, False),
    ("fct_subscription_events", star_sql.FCT_SUBSCRIPTION_EVENTS_SQL, False),
    ("mart_arr", star_sql.MART_ARR_SQL, False),
    ("mart_revenue_summary", star_sql.MART_REVENUE_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("name,sql,has_loaded_at", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_star_table_matches_expected_sql(spark, request, which, name, sql, has_loaded_at):
    source = request.getfixturevalue(which)
    df = getattr(star_model(spark, source, loaded_at=LOADED_AT), name)
    if has_loaded_at:
        loaded = df.select("loaded_at").distinct().collect()
        assert [str(r[0]) for r in loaded] == [LOADED_AT]
        df = df.drop("loaded_at")
    assert_matches_sql(df, source, sql, name)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_blank_as_text_fact_matches_reference_sql(spark, request, which):
    source = request.getfixturevalue(which)
    df = star_model(spark, source, blank_as_null=False).fct_subscription_events
    assert_matches_sql(df, source, star_sql.FCT_SUBSCRIPTION_EVENTS_BLANK_AS_TEXT_SQL, "blank_as_text")


def test_blank_as_text_deltas_cancel_out(spark, sf001):
    df = star_model(spark, sf001, blank_as_null=False).fct_subscription_events
    kinds = {r[0] for r in df.select("event_type").distinct().collect()}
    assert "new_subscription" not in kinds
    starts = df.where(F.col("event_type") != "cancellation").count()
    assert df.where(F.col("event_type") == "cancellation").count() == starts


def test_events_of_blank_ids_are_made_by_many_tasks(spark):
    """Made-up subscriptions without an id, which all match each other where a blank id counts as a value."""
    rows = [("", f"C{i % 3}", "P", "active", "monthly", "10", "", "2024-01-01", "", "", "", "", "") for i in range(90)]
    rows = [(*r[:-1], str(i)) for i, r in enumerate(rows)] + [("S", "C0", "P", "active", "annual", "10", "", "2024-01-01", "", "", "", "", "")]
    rows = [(*r[:7], f"2024-01-{i % 28 + 1:02d}", *r[8:]) for i, r in enumerate(rows)]
    subs = star.stg_billing_subscriptions(spark.createDataFrame(rows, RAW_SUBSCRIPTION_COLUMNS), blank_as_null=False)
    customers = F.broadcast(spark.createDataFrame([(f"C{i}", "US", "smb") for i in range(3)], "customer_id string, country_code string, customer_segment string"))
    plans = F.broadcast(spark.createDataFrame([("P", "pro", "core")], "plan_id string, plan_tier string, plan_category string"))
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        events = star.fct_subscription_events(subs, star.dim_subscriptions(subs), customers, plans, blank_ids=True)
        found = events.groupBy("subscription_id", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    blank = [r["count"] for r in found if r.subscription_id == ""]
    assert sum(blank) == 2 * 90 * 90 and max(blank) < sum(blank) / 2
    assert [r["count"] for r in found if r.subscription_id == "S"] == [2]
