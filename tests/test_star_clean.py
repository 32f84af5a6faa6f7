"""The clean star against the same choice of rows made in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revmart.jobs import star_clean
from revmart.plans import star
from revmart.sources import storage
from revmart.sources.tables import RAW_CUSTOMERS, RAW_PLANS, RAW_SUBSCRIPTIONS, read_table

BLANKS = " \t\n\r\x0b\x0c"


def newest(rows, key: str, changed: str) -> dict:
    """Per id the row with the greatest change time, then the greatest fields."""
    kept = {}
    for r in sorted(rows, key=lambda r: (r[changed].strip(BLANKS), tuple(r))):
        kept[r[key]] = r
    return kept


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_clean_star(spark, scratch, request, folder):
    folder = request.getfixturevalue(folder)
    raw = {name: read_table(spark, folder, name) for name in (RAW_SUBSCRIPTIONS, RAW_CUSTOMERS, RAW_PLANS)}
    star_clean.publish_clean_star(spark, *raw.values(), f"{scratch}/wh")
    found = star_clean.read_clean_star(spark, f"{scratch}/wh", "mart_revenue_summary")

    customers = newest([r for r in raw[RAW_CUSTOMERS].collect() if r.customer_id and r.country_code], "customer_id", "created_at")
    plans = newest([r for r in raw[RAW_PLANS].collect() if r.plan_id and r.plan_tier], "plan_id", "created_at")
    priced = {r.subscription_id for r in star.stg_billing_subscriptions(raw[RAW_SUBSCRIPTIONS]).where("annual_price_usd IS NOT NULL").collect()}
    one_row = {id for id, n in Counter(r.id for r in raw[RAW_SUBSCRIPTIONS].collect()).items() if n == 1}
    kept = storage.list_dirs(spark, f"{scratch}/wh/versions")
    assert len(kept) == 1
    version = f"{scratch}/wh/versions/{kept[0]}"
    stays = {name: spark.read.parquet(f"{version}/kept/{name}") for name in raw}
    aside = {name: spark.read.parquet(f"{version}/set_aside/{name}") for name in raw}
    assert {r.customer_id: r for r in stays[RAW_CUSTOMERS].collect()} == customers
    assert {r.plan_id: r for r in stays[RAW_PLANS].collect()} == plans

    # Every raw row stays or is set aside, once.
    for name, rows in raw.items():
        parts = Counter(map(tuple, stays[name].collect()))
        for r in aside[name].collect():
            assert r.reason and r.copies > 0
            parts[tuple(r[c] for c in rows.columns)] += r.copies
        assert parts == Counter(map(tuple, rows.collect()))
    ids = {r.id for r in stays[RAW_SUBSCRIPTIONS].collect()}
    for r in raw[RAW_SUBSCRIPTIONS].where("id != ''").collect():
        if r.id in one_row:
            good = r.billing_cycle in ("", "monthly", "annual") and r.customer_id in customers and r.plan_id in plans
            good = good and (r.billing_cycle != "annual" or r.id in priced)
            assert good == (r.id in ids)

    cells = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for r in star.dim_subscriptions(star.stg_billing_subscriptions(stays[RAW_SUBSCRIPTIONS])).collect():
        customer = customers[r.customer_id]
        month = r.start_date and r.start_date.isoformat()[:7]
        cell = cells[month and month[:4], month, plans[r.plan_id].plan_tier, customer.country_code, customer.customer_segment or None]
        cell[0] += 1
        cell[1] += r.mrr_amount or 0
        cell[2] += r.annual_price_usd or 0
    rows = {tuple(r)[:5]: [r[5], r[6] or 0, r[7]] for r in found.collect()}
    assert rows == cells and rows


def test_a_failed_assertion_keeps_the_version_before(spark, scratch, odd_dir, monkeypatch):
    raw = [read_table(spark, odd_dir, name) for name in (RAW_SUBSCRIPTIONS, RAW_CUSTOMERS, RAW_PLANS)]
    star_clean.publish_clean_star(spark, *raw, f"{scratch}/wh")
    before = star_clean.read_clean_star(spark, f"{scratch}/wh", "dim_plans").count()
    monkeypatch.setattr(star_clean, "revenue_by_tier", lambda fct: star.mart_revenue_summary(fct).unionByName(star.mart_revenue_summary(fct)))
    with pytest.raises(star_clean.AssertionsFailed, match="summary_grain_unique"):
        star_clean.publish_clean_star(spark, *raw, f"{scratch}/wh")
    assert star_clean.read_clean_star(spark, f"{scratch}/wh", "dim_plans").count() == before


def test_copies_and_older_rows_of_an_id_are_set_aside(spark):
    rows = [("a", "1", "x"), ("b", " 2", "x"), ("b", "2", "w"), ("b", "2", "w"), ("b", "1", "z"), ("c", "3", None), ("c", "3", None), ("", "9", "x"), ("", "9", "x")]
    raw = spark.createDataFrame(rows, "id string, changed string, note string")
    judged = star_clean.judged(raw, F.when(F.col("id") == "", "no id")).localCheckpoint()
    kept = star_clean.newest_rows(judged, "id", "changed").localCheckpoint()
    assert Counter(map(tuple, kept.collect())) == Counter([("a", "1", "x"), ("b", "2", "w"), ("c", "3", None)])
    aside = {tuple(r) for r in star_clean.other_rows(judged, kept, "id").collect()}
    newer = star_clean.REPLACED
    assert aside == {("b", " 2", "x", 1, newer), ("b", "2", "w", 1, newer), ("b", "1", "z", 1, newer), ("c", "3", None, 1, newer), ("", "9", "x", 2, "no id")}
