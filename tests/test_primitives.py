"""Storage, check and merge primitives on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmart.jobs import customers as customer_jobs
from revmart.jobs import vault_store as vs
from revmart.operators.checks import missing_when, null_rows, present_when, rows_outside
from revmart.plans import vault_reports
from revmart.sources import storage
from revmart.sources.tables import landing_from_rows
from revmart.streaming import vault_streams


def test_row_checks_return_violating_rows(spark):
    df = spark.createDataFrame(
        [("a", "annual", None), ("b", "monthly", 5), ("c", "quarterly", None), ("d", None, 7)],
        "k string, cycle string, price int",
    )
    assert [r.k for r in null_rows(df, "price").collect()] == ["a", "c"]
    assert [r.k for r in rows_outside(df, "cycle", ["monthly", "annual"]).collect()] == ["c"]
    assert [r.k for r in missing_when(df, "price", F.col("cycle") == "annual").collect()] == ["a"]
    assert [r.k for r in present_when(df, "price", F.col("cycle") == "monthly").collect()] == ["b"]


def test_reload_keeps_types_and_months_split_folders(spark, scratch):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DecimalType(18, 2))])
    path = f"{scratch}/t"
    storage.ensure_table(spark, path, schema)
    storage.reload_table(spark.createDataFrame([("a", 1.5)], "k string, v double"), path, schema)
    got = spark.read.parquet(path)
    assert got.schema == schema and got.first().v == 1.5

    rows = spark.createDataFrame(
        [("x", dt.datetime(2024, 1, 31, 23)), ("y", dt.datetime(2024, 2, 1, 0)), ("z", None)],
        "k string, ts timestamp_ntz",
    )
    storage.write_by_month(rows, f"{scratch}/m", "ts", "month")
    months = {r.k: r.month for r in spark.read.parquet(f"{scratch}/m").collect()}
    assert months == {"x": 202401, "y": 202402, "z": None}


def test_customer_feed_applied_twice_changes_nothing(spark, scratch):
    # made-up customers and changes
    dim = spark.createDataFrame(
        [("c1", "Acme", "US", "SMB", "Retail", None), ("c1", "Acme", "US", "SMB", "Retail", None),
         ("c2", "Beta", "JP", "SMB", "Media", None)],
        "customer_id string, customer_name string, country_code string, customer_segment string, "
        "industry string, created_at timestamp_ntz",
    )
    feed = spark.createDataFrame(
        [("c1", "Acme Inc", None, "Enterprise", "Retail", dt.datetime(2024, 5, 1), "crm"),
         ("c1", "Acme Old", "US", "SMB", "Retail", dt.datetime(2024, 1, 1), "billing"),
         ("c3", "New", "DE", "SMB", None, dt.datetime(2024, 2, 1), "support"),
         ("c2", "Ignored", "FR", "SMB", None, None, "crm")],
        "customer_id string, customer_name string, country_code string, customer_segment string, "
        "industry string, updated_at timestamp_ntz, change_source string",
    )
    base = f"{scratch}/dim"
    once = customer_jobs.apply_customer_changes(spark, dim, feed, base)
    twice = customer_jobs.apply_customer_changes(spark, once.withColumn("created_at", F.lit(None)), feed, base)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    rows = {r.customer_id: r for r in customer_jobs.current_customers(spark, base).collect()}
    assert rows["c1"].customer_name == "Acme Inc" and rows["c1"].country_code is None
    assert rows["c2"].customer_name == "Beta" and rows["c2"].updated_at is None
    assert "c3" in rows and len(rows) == 3


def made_up_loads(spark):
    t = dt.datetime(2024, 4, 1, 9)
    return landing_from_rows(spark, [
        ("SUB-1", "USR-1", "PLAN-A", "active", "annual", 1200.0, 100.0, dt.date(2024, 4, 1), None, "US",
         "billing.subscriptions", t, t),
        ("SUB-1", "USR-1", "PLAN-A", "cancelled", "annual", 1200.0, 0.0, dt.date(2024, 4, 1),
         dt.date(2024, 6, 1), "US", "billing.subscription_changes", t + dt.timedelta(days=61),
         t + dt.timedelta(days=61)),
        ("SUB-2", "USR-2", "PLAN-B", "paused", "monthly", None, 20.0, None, None, "JP",
         "billing.subscriptions", None, t),
        (None, "USR-3", "PLAN-B", "active", "annual", None, 5.0, dt.date(2024, 4, 2), None, "JP",
         "billing.backfill", t, t),
    ])


def test_valid_and_quarantine_split_the_stream(spark, scratch):
    loads = made_up_loads(spark)
    path = f"{scratch}/landing"
    loads.write.parquet(path)
    vault_streams.run_quarantine_stream(spark, path, f"{scratch}/q")
    valid = vault_streams.read_valid(spark, f"{scratch}/q")
    assert valid.count() == 2 and {r.subscription_id for r in valid.collect()} == {"SUB-1"}
    quarantine = vault_streams.read_quarantine(spark, f"{scratch}/q")
    assert quarantine.exceptAll(vault_reports.vault_invalid_rows(loads)).count() == 0


def test_every_separate_stop_resumes_to_the_clean_state(spark, scratch):
    rows = vs.resume_after_stop(spark, made_up_loads(spark), scratch).collect()
    assert len(rows) == len(vs.STOP_POINTS) * 4 and all(r.identical for r in rows)
