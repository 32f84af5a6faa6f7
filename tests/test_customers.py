"""Customer history: its current versions are the type-1 rows."""

from __future__ import annotations

import datetime as dt

from revmart.jobs import star as jobs
from revmart.plans import customers

COLUMNS = ["customer_id", "customer_name", "country_code", "customer_segment", "industry"]


def test_customer_created_after_its_last_change_keeps_the_change(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    dim = spark.createDataFrame([("a", "Old", "US", "SMB", "x", day(20)), ("b", "Only", "DE", "SMB", "x", day(2))],
                                ", ".join(f"{c} string" for c in COLUMNS) + ", created_at timestamp_ntz")
    feed = spark.createDataFrame([("a", "New", "FR", "SMB", "x", day(5), "crm")],
                                 ", ".join(f"{c} string" for c in COLUMNS) + ", updated_at timestamp_ntz, change_source string")
    rows = {(r.customer_id, r.customer_name): r for r in customers.scd2_history(dim, feed).collect()}
    assert rows["a", "New"].is_current and rows["a", "New"].valid_to is None
    assert not rows["a", "Old"].is_current and rows["a", "Old"].valid_from is None and rows["a", "Old"].valid_to == day(5)
    assert rows["b", "Only"].is_current and rows["b", "Only"].valid_from == day(2)


def test_current_versions_equal_the_merged_dimension(spark, sf0001):
    history = jobs.customer_scd2_history(spark, sf0001).filter("is_current").select(*COLUMNS)
    merged = jobs.scd1_customer_merge(spark, sf0001).filter("updated_at is not null").select(*COLUMNS)
    assert merged.count() > 0 and merged.exceptAll(history).isEmpty()
