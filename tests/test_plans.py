"""Physical plans stay JVM-side, never pair all rows, and prune columns at the scan."""

from __future__ import annotations

import pytest

from revmart.jobs import star, vault

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "FlatMapGroupsInPandas")
STORED = {"star_model", "landing", "read_table", "csv_round_trip", "vault_build", "vault_resume_after_stop"}


def query_functions():
    for module in (star, vault):
        for name in sorted(dir(module)):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_") \
                    and name not in STORED:
                yield name, fn


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", list(query_functions()), ids=[n for n, _ in query_functions()])
def test_plan_has_no_pairing_or_python(spark, sf0001, name, fn):
    plan = physical_plan(fn(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_mart_reads_only_needed_columns(spark, sf0001):
    plan = physical_plan(star.mart_arr(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "raw_billing_subscriptions" in line]
    assert scans and all(c not in s for s in scans for c in ("updated_at", "created_at", "trial_start_date"))


def test_vault_mart_pushes_filters_to_scan(spark, sf0001):
    plan = physical_plan(vault.vault_mart_arr(spark, sf0001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "IsNotNull(subscription_id)" in scan and "IsNotNull(start_date)" in scan
    assert "user_id" not in scan and "ingested_at" not in scan


def test_fact_joins_each_dimension_once(spark, sf0001):
    plan = physical_plan(star.fct_subscription_events(spark, sf0001))
    joins = [line for line in plan.splitlines()
             if ("BroadcastHashJoin" in line or "SortMergeJoin" in line or "ShuffledHashJoin" in line)
             and "LeftOuter" in line]
    assert len(joins) == 3, joins
    assert plan.count("Generate inline") == 1
    assert "Union" not in plan


def test_hot_customer_partition_is_split_at_run_time(spark):
    from pyspark.sql import functions as F

    from revmart.plans import star as star_plans

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # made-up export rows: one reseller customer holds a third of all subscriptions
        text = {c: F.lit("") for c in ("annual_price_usd", "cancelled_date", "trial_start_date", "trial_end_date",
                                        "created_at", "updated_at")}
        raw = spark.range(30000).select(
            F.concat(F.lit("sub_"), F.col("id").cast("string")).alias("id"),
            F.when(F.col("id") % 3 == 0, F.lit("cus_hot"))
            .otherwise(F.concat(F.lit("cus_"), (F.col("id") % 5000).cast("string"))).alias("customer_id"),
            F.lit("plan_a").alias("plan_id"), F.lit("active").alias("status"), F.lit("monthly").alias("billing_cycle"),
            F.lit("10.00").alias("monthly_price_usd"), F.lit("2024-01-01").alias("start_date"),
            *[v.alias(k) for k, v in text.items()],
        )
        customers = spark.range(5000).select(
            F.concat(F.lit("cus_"), F.col("id").cast("string")).alias("customer_id"), F.lit("n").alias("customer_name"),
            F.lit("US").alias("country_code"), F.lit("SMB").alias("customer_segment"), F.lit("x").alias("industry"),
            F.lit("").alias("created_at"),
        ).union(spark.createDataFrame([("cus_hot", "Reseller", "US", "Enterprise", "x", "")], customers_schema()))
        plans = spark.createDataFrame([("plan_a", "A", "Starter", "Self-Service", "10", "100", "5", "")],
                                      ", ".join(f"{c} string" for c in PLAN_COLUMNS))
        m = star_plans.StarModel(raw, customers, plans, "2025-01-01 00:00:00")
        fact = star_plans.fct_subscription_events(
            m.stg_billing_subscriptions, m.dim_subscriptions, m.dim_customers, m.dim_plans
        )
        assert len(fact.collect()) == 30000
        final = fact._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in final
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


PLAN_COLUMNS = ["plan_id", "plan_name", "plan_tier", "plan_category", "base_monthly_price_usd",
                "base_annual_price_usd", "max_seats", "created_at"]


def customers_schema() -> str:
    return ", ".join(f"{c} string" for c in
                     ["customer_id", "customer_name", "country_code", "customer_segment", "industry", "created_at"])
