"""The sixteen assertions pass on clean tables and each fails on its own bad rows; model invariants."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from revmart.plans import quality
from revmart.plans.star import StarModel
from revmart.sources.tables import RAW_CUSTOMER_COLUMNS, RAW_PLAN_COLUMNS, RAW_SUBSCRIPTION_COLUMNS

CHECKS = [
    "stg_id_unique", "stg_id_not_null", "stg_cycle_accepted", "stg_annual_has_price", "dim_sub_id_unique",
    "dim_sub_id_not_null", "fct_monthly_arr_null", "dim_cust_id_unique", "dim_cust_id_not_null",
    "dim_cust_country_not_null", "dim_plan_id_unique", "dim_plan_tier_not_null", "fct_customer_exists",
    "fct_plan_exists", "fct_country_not_null", "summary_grain_unique",
]


def sub(i, cust="cus_1", plan="plan_a", cycle="monthly", monthly="10.00", annual="", start="2024-01-15",
        cancel="", trial_end=""):
    return (i, cust, plan, "active", cycle, monthly, annual, start, cancel, "", trial_end,
            "2024-01-15 00:00:00", "2024-01-15 00:00:00")


def text(cols):
    return ", ".join(f"{c} string" for c in cols)


def model(spark, subs, customers, plans):
    # made-up billing rows, shaped like the CSV exports (all text, blank as '')
    return StarModel(
        spark.createDataFrame(subs, text(RAW_SUBSCRIPTION_COLUMNS)),
        spark.createDataFrame(customers, text(RAW_CUSTOMER_COLUMNS)),
        spark.createDataFrame(plans, text(RAW_PLAN_COLUMNS)),
        loaded_at="2025-01-01 00:00:00",
    )


CUSTOMERS = [("cus_1", "Acme", "US", "SMB", "Retail", "2020-01-01 00:00:00"),
             ("cus_2", "Beta", "JP", "Enterprise", "Media", "2020-01-01 00:00:00")]
PLANS = [("plan_a", "A", "Starter", "Self-Service", "10.00", "100.00", "5", "2020-01-01 00:00:00"),
         ("plan_b", "B", "Pro", "Sales-Assisted", "50.00", "500.00", "50", "2020-01-01 00:00:00")]


def report(t):
    return {r.check_name: (r.violations, r.passed) for r in quality.quality_report(t).collect()}


def test_clean_tables_pass_every_check(spark):
    m = model(spark, [sub("sub_1"), sub("sub_2", cust="cus_2", plan="plan_b", cycle="annual", annual="490")],
              CUSTOMERS, PLANS)
    got = report(m.tables())
    assert sorted(got) == sorted(CHECKS)
    assert all(passed for _, passed in got.values()), got


def test_each_check_fails_on_its_bad_rows(spark):
    subs = [
        sub("sub_1"), sub("sub_1"),                                   # repeated id
        sub(""),                                                      # blank id
        sub("sub_3", cycle="quarterly"),                              # unknown cycle
        sub("sub_4", cycle="annual", monthly="n/a", annual=""),       # annual without a usable price
        sub("sub_5", cust="cus_9"),                                   # unknown customer
        sub("sub_6", plan="plan_z"),                                  # unknown plan
        sub("sub_7", cust="cus_3"),                                   # customer without a country
        sub("sub_8", cust="cus_1", plan="plan_c"),                    # tier split over two categories
        sub("sub_9", cust="cus_1", plan="plan_d"),
    ]
    customers = CUSTOMERS + [CUSTOMERS[0], ("", "Nameless", "US", "SMB", "", "2020-01-01 00:00:00"),
                             ("cus_3", "Gamma", "", "SMB", "", "2020-01-01 00:00:00")]
    plans = PLANS + [PLANS[0], ("plan_e", "E", "", "Self-Service", "1", "1", "1", "2020-01-01 00:00:00"),
                     ("plan_c", "C", "Team", "Self-Service", "1", "1", "1", "2020-01-01 00:00:00"),
                     ("plan_d", "D", "Team", "Sales-Assisted", "1", "1", "1", "2020-01-01 00:00:00")]
    t = model(spark, subs, customers, plans).tables()
    # a monthly fact row carrying ARR cannot come from staging; add one by hand
    bad = t["fct_subscription_events"].limit(1).withColumn("billing_cycle", F.lit("monthly")) \
        .withColumn("arr_amount", F.lit(Decimal("1.00")).cast("decimal(18,2)"))
    t["fct_subscription_events"] = t["fct_subscription_events"].unionByName(bad)
    got = report(t)
    failing = sorted(name for name, (_, passed) in got.items() if not passed)
    assert failing == sorted(CHECKS), {k: v for k, v in got.items() if v[1]}


def test_marts_agree_and_cancellations_net_to_zero(spark, sf001):
    from revmart.jobs.star import star_model
    m = star_model(spark, sf001)
    arr_total = m.mart_arr.agg(F.sum("total_arr_usd")).first()[0]
    summary_total = m.mart_revenue_summary.agg(F.sum("total_arr_usd")).first()[0]
    assert arr_total == summary_total
    per_event = m.fct_subscription_events.where(F.col("subscription_id").isNotNull()).groupBy("event_id").agg(
        F.sum("mrr_delta").alias("d")
    )
    cancelled = m.fct_subscription_events.where(F.col("event_type") == "cancellation").select(
        F.regexp_replace("event_id", "_cancel$", "").alias("sid")
    ).distinct()
    starts = per_event.where(F.col("event_id").endswith("_new")).select(
        F.regexp_replace("event_id", "_new$", "").alias("sid"), "d")
    stops = per_event.where(F.col("event_id").endswith("_cancel")).select(
        F.regexp_replace("event_id", "_cancel$", "").alias("sid"), F.col("d").alias("c"))
    net = cancelled.join(starts, "sid").join(stops, "sid").where(F.col("d") + F.col("c") != 0)
    assert net.count() == 0
