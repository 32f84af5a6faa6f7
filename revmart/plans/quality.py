"""The star job's sixteen assertions and the model-contract checks.

Both take the star tables (built lazily or read back after writing) and
return one (check_name, violations, passed) row per check.  Comparisons are
exact text: no trimming or case folding.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.operators.checks import repeated_key_count, report, row_checks, with_reference_flags

ACCEPTED_CYCLES = ["monthly", "annual"]
ACCEPTED_STATUSES = ["active", "cancelled"]
SUMMARY_GRAIN = ["year_key", "month_key", "plan_tier", "country_code", "customer_segment"]


def quality_report(t: Mapping[str, DataFrame]) -> DataFrame:
    """Sixteen assertions over the star tables, one row each."""
    stg = t["stg_billing_subscriptions"]
    dsub = t["dim_subscriptions"]
    dcust = t["dim_customers"]
    dplan = t["dim_plans"]
    fct = t["fct_subscription_events"]
    summary = t["mart_revenue_summary"]

    cycle = F.col("billing_cycle")
    parts = [
        repeated_key_count("stg_id_unique", stg, ["subscription_id"]),
        row_checks(stg, {
            "stg_id_not_null": F.col("subscription_id").isNull(),
            "stg_cycle_accepted": cycle.isNotNull() & ~cycle.isin(*ACCEPTED_CYCLES),
            "stg_annual_has_price": (cycle == "annual") & F.col("annual_price_usd").isNull(),
        }),
        repeated_key_count("dim_sub_id_unique", dsub, ["subscription_id"]),
        row_checks(dsub, {"dim_sub_id_not_null": F.col("subscription_id").isNull()}),
        row_checks(with_reference_flags(
            fct.select("customer_id", "plan_id", "billing_cycle", "arr_amount", "country_code"),
            {"has_customer": (dcust, "customer_id"), "has_plan": (dplan, "plan_id")},
        ), {
            "fct_monthly_arr_null": (cycle == "monthly") & F.col("arr_amount").isNotNull(),
            "fct_country_not_null": F.col("country_code").isNull(),
            "fct_customer_exists": ~F.col("has_customer"),
            "fct_plan_exists": ~F.col("has_plan"),
        }),
        repeated_key_count("dim_cust_id_unique", dcust, ["customer_id"]),
        row_checks(dcust, {
            "dim_cust_id_not_null": F.col("customer_id").isNull(),
            "dim_cust_country_not_null": F.col("country_code").isNull(),
        }),
        repeated_key_count("dim_plan_id_unique", dplan, ["plan_id"]),
        row_checks(dplan, {"dim_plan_tier_not_null": F.col("plan_tier").isNull()}),
        repeated_key_count("summary_grain_unique", summary, SUMMARY_GRAIN),
    ]
    return report(parts)


CONTRACT_KEYS = {
    "stg_billing_subscriptions": "subscription_id",
    "dim_subscriptions": "subscription_id",
    "dim_customers": "customer_id",
    "dim_plans": "plan_id",
    "fct_subscription_events": "event_id",
}


def check_contract(t: Mapping[str, DataFrame]) -> DataFrame:
    """Primary keys, value lists and the fact's three many-to-one references."""
    parts = []
    for table, key in CONTRACT_KEYS.items():
        parts.append(repeated_key_count(f"{table}.pk_unique", t[table], [key]))
        if table != "fct_subscription_events":
            parts.append(row_checks(t[table], {f"{table}.pk_not_null": F.col(key).isNull()}))
    stg = t["stg_billing_subscriptions"]
    parts.append(row_checks(stg, {
        "stg_billing_subscriptions.status_values":
            F.col("status").isNotNull() & ~F.col("status").isin(*ACCEPTED_STATUSES),
        "stg_billing_subscriptions.cycle_values":
            F.col("billing_cycle").isNotNull() & ~F.col("billing_cycle").isin(*ACCEPTED_CYCLES),
    }))
    fct = t["fct_subscription_events"].select("event_id", "customer_id", "plan_id", "subscription_id")
    flagged = with_reference_flags(fct, {
        "has_customer": (t["dim_customers"], "customer_id"),
        "has_plan": (t["dim_plans"], "plan_id"),
        "has_subscription": (t["dim_subscriptions"], "subscription_id"),
    })
    parts.append(row_checks(flagged, {
        "fct_subscription_events.pk_not_null": F.col("event_id").isNull(),
        "fct_subscription_events.fk_customer": ~F.col("has_customer"),
        "fct_subscription_events.fk_plan": ~F.col("has_plan"),
        "fct_subscription_events.fk_subscription": ~F.col("has_subscription"),
    }))
    return report(parts)
