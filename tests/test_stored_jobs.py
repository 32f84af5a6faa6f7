"""Stored star and vault jobs: outputs, replays, late rows and rejected input."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revmart.jobs import satellite_upgrade
from revmart.jobs import vault_store as vs
from revmart.jobs.star_build import run_star_build
from revmart.plans import vault, vault_replay, vault_reports
from revmart.sources import storage
from revmart.sources.published import PublishedTable
from revmart.sources.tables import LOADS_SCHEMA, RAW_CUSTOMERS, RAW_PLANS, RAW_SUBSCRIPTIONS, read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def load_row(sid, status, mrr, load, arrive, start=dt.date(2024, 1, 10), cycle="annual"):
    return (sid, "USR-1", "PLAN-PRO", status, cycle, 1188.0 if cycle == "annual" else None, mrr,
            start, None, "US", "billing.subscriptions", load, arrive)


def test_vault_load_two_batches(spark, scratch):
    # made-up load records
    t = dt.datetime(2024, 1, 10, 8)
    first = [load_row("SUB-1", "active", 99.0, t, t), load_row("SUB-2", "trialing", 0.0, t, t),
             load_row("SUB-3", "active", 50.0, None, t), load_row(None, "active", 1.0, t, t),
             load_row("SUB-4", "active", 10.0, t, t, start=dt.date(2023, 5, 1))]
    second = [load_row("SUB-1", "cancelled", 0.0, t + dt.timedelta(days=40), t + dt.timedelta(days=40)),
              load_row("SUB-2", "active", 99.0, t - dt.timedelta(days=2), t + dt.timedelta(days=41)),  # late
              load_row("SUB-5", "active", 20.0, t, t + dt.timedelta(days=41))]
    wh = vs.VaultWarehouse(f"{scratch}/wh")
    b1 = spark.createDataFrame(first, LOADS_SCHEMA)
    b2 = spark.createDataFrame(second, LOADS_SCHEMA)
    vs.run_vault_load(spark, b1, wh.root, "b1")

    mart_before = vs.read_mart(spark, wh)
    vs.run_vault_load(spark, b1, wh.root, "b1")            # same batch id: nothing happens
    assert same(vs.read_mart(spark, wh), mart_before)
    sat_rows = vs.read_sat(spark, wh).count()
    vs.run_vault_load(spark, b1, wh.root, "b1-again")      # same input, new batch id
    assert vs.read_sat(spark, wh).count() == sat_rows + 1  # only the NULL load time row again
    assert same(vs.read_hub(spark, wh), vault.hub_first_load(vault.vault_staging(b1)))
    assert same(vs.read_fact(spark, wh), vault.vault_fact(vault.vault_staging(b1)))

    untouched = sorted(os.listdir(f"{wh.fact}/event_month=202305"))
    vs.run_vault_load(spark, b2, wh.root, "b2")
    hub = {r.subscription_bk: r.load_dts for r in vs.read_hub(spark, wh).collect()}
    assert hub["SUB-2"] == t and "SUB-5" in hub           # insert-only: the late earlier load changes nothing
    fact = {(r.subscription_id, r.event_type) for r in vs.read_fact(spark, wh).collect()}
    assert ("SUB-1", "activated") in fact and ("SUB-1", "cancelled") in fact
    assert ("SUB-2", "activated") in fact and ("SUB-2", "trial_start") in fact
    assert sorted(os.listdir(f"{wh.fact}/event_month=202305")) == untouched  # month not in batch 2 kept as is


def test_star_build_writes_exports_and_rejects_empty_input(spark, scratch, sf0001):
    paths = {}
    for name in (RAW_SUBSCRIPTIONS, RAW_CUSTOMERS, RAW_PLANS):
        paths[name] = f"{scratch}/in/{name}"
        storage.write_csv_text(read_table(spark, sf0001, name), paths[name])
    result = run_star_build(spark, paths[RAW_SUBSCRIPTIONS], paths[RAW_CUSTOMERS], paths[RAW_PLANS],
                            f"{scratch}/wh", f"{scratch}/csv", loaded_at="2025-01-01 00:00:00")
    report = {r.check_name: r for r in result.report.collect()}
    assert len(report) == 16 and result.passed is False and not report["stg_id_unique"].passed
    assert len(result.tables) == 10
    fact = spark.read.parquet(result.tables["fct_subscription_events"])
    exported = storage.read_csv_text(spark, f"{scratch}/csv/fct_subscription_events", fact.columns)
    assert exported.count() == fact.count()
    assert exported.where(F.col("arr_amount") == "").count() == fact.where(F.col("arr_amount").isNull()).count()

    header_only = f"{scratch}/in/empty"
    storage.write_csv_text(read_table(spark, sf0001, RAW_PLANS).limit(0), header_only)
    with pytest.raises(storage.EmptyInputError):
        run_star_build(spark, paths[RAW_SUBSCRIPTIONS], paths[RAW_CUSTOMERS], header_only,
                       f"{scratch}/wh2", f"{scratch}/csv2")


def test_satellite_changes_only(spark, scratch):
    # made-up loads: the same state re-sent at later times, then a real change, then a late older state
    t = dt.datetime(2024, 3, 1, 8)
    b1 = [load_row("SUB-1", "active", 99.0, t, t), load_row("SUB-1", "active", 99.0, t, t)]
    b2 = [load_row("SUB-1", "active", 99.0, t + dt.timedelta(days=1), t + dt.timedelta(days=1)),
          load_row("SUB-1", "cancelled", 0.0, t + dt.timedelta(days=2), t + dt.timedelta(days=2)),
          load_row("SUB-1", "cancelled", 0.0, t - dt.timedelta(days=5), t + dt.timedelta(days=2))]
    plain, changes = vs.VaultWarehouse(f"{scratch}/plain"), vs.VaultWarehouse(f"{scratch}/changes")
    for batch_id, rows in (("b1", b1), ("b2", b2)):
        df = spark.createDataFrame(rows, LOADS_SCHEMA)
        vs.run_vault_load(spark, df, plain.root, batch_id)
        vs.run_vault_load(spark, df, changes.root, batch_id, sat_changes_only=True)
    assert vs.read_sat(spark, plain).count() == 5
    kept = sorted((r.load_dts, r.status) for r in vs.read_sat(spark, changes).collect())
    assert kept == [(t - dt.timedelta(days=5), "cancelled"), (t, "active"),
                    (t + dt.timedelta(days=2), "cancelled")]


def test_second_load_adds_only_rows_with_null_key_parts(spark, scratch, odd_dir):
    landing = read_table(spark, odd_dir, "raw_subscription_loads")
    wh = vs.VaultWarehouse(f"{scratch}/wh")
    vs.run_vault_load(spark, landing, wh.root, "one")
    hub, sat, fact, mart = (reader(spark, wh).collect() for reader in (vs.read_hub, vs.read_sat, vs.read_fact, vs.read_mart))
    # The second load stops behind the fact's write and resumes, which must not add its rows twice.
    with pytest.raises(vs.JobStopped):
        vs.run_vault_load(spark, landing, wh.root, "two", stop_at=("fact", "written"))
    vs.run_vault_load(spark, landing, wh.root, "two")
    rows = lambda found: Counter(map(tuple, found))
    assert rows(vs.read_hub(spark, wh).collect()) == rows(hub) and rows(vs.read_mart(spark, wh).collect()) == rows(mart)
    assert rows(vs.read_sat(spark, wh).collect()) - rows(sat) == rows(r for r in sat if r.load_dts is None)
    untyped = rows(r for r in fact if r.event_type is None)
    assert untyped and rows(vs.read_fact(spark, wh).collect()) == rows(fact) + untyped


def test_a_failed_replacement_leaves_the_old_mart(spark, scratch, odd_dir):
    landing = read_table(spark, odd_dir, "raw_subscription_loads")
    rows = vs.replace_mart_through_failure(spark, landing, f"{scratch}/wh", "2024-01-01 00:00:00").collect()
    phase = lambda name: Counter(tuple(r)[1:] for r in rows if r.phase == name)
    mart = lambda loads: Counter(map(tuple, vault.vault_mart_arr(vault.vault_fact(vault.vault_staging(loads))).collect()))
    assert phase("published") == phase("after_failure") == mart(landing.where("ingested_at < timestamp_ntz '2024-01-01'"))
    assert phase("after_retry") == mart(landing) != phase("published")
    nothing = vs.replace_mart_through_failure(spark, landing.limit(0), f"{scratch}/none", "2024-01-01 00:00:00")
    assert nothing.count() == 0


def test_readers_keep_their_version_and_types(spark, scratch):
    table = PublishedTable(spark, f"{scratch}/t").ensure(spark.createDataFrame([], "k string, v double, m int").schema, ["m"])
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([(1, "2.5", 7), (2, None, None)], "k int, v string, m int"), ["m"])
    before = table.read()
    table.replace(spark.createDataFrame([("x", 1, 8)], "k string, v int, m int"), ["m"])
    assert sorted(map(tuple, before.collect())) == [("1", 2.5, 7), ("2", None, None)]
    assert list(map(tuple, table.read().collect())) == [("x", 1.0, 8)]
    assert table.ensure(spark.createDataFrame([], "other int").schema).read().count() == 1


def test_raw_table_holds_the_last_reload_only(spark, scratch, odd_dir):
    landing = read_table(spark, odd_dir, "raw_subscription_loads")
    want = lambda loads: Counter(map(tuple, loads.select(*vault.STAGING_COLUMNS).collect()))
    for loads in (landing, landing, landing.where("hash(subscription_id) % 2 = 0")):
        stored = vs.reload_raw(spark, loads, f"{scratch}/wh")
        assert Counter(map(tuple, stored.collect())) == want(loads)
        assert dict(stored.dtypes)["mrr_amount"] == "double" and dict(stored.dtypes)["load_dts"] == "timestamp_ntz"


def test_only_valid_rows_are_staged(spark, scratch, odd_dir):
    landing = read_table(spark, odd_dir, "raw_subscription_loads")
    vs.validate_landing(spark, landing, f"{scratch}/wh", "b1")
    staged = spark.read.parquet(vs.VaultWarehouse(f"{scratch}/wh").staging)
    assert same(staged, vault.vault_staging(vault_reports.vault_valid_rows(landing))) and 0 < staged.count() < landing.count()


def test_daily_report_equals_loading_each_day(spark, scratch, odd_dir):
    landing = read_table(spark, odd_dir, "raw_subscription_loads")
    report = vs.run_daily_loads(spark, landing, f"{scratch}/wh").collect()
    wh = vs.VaultWarehouse(f"{scratch}/wh")
    rows = lambda found: Counter(map(tuple, found.collect()))
    stored = [reader(spark, wh) for reader in (vs.read_hub, vs.read_sat, vs.read_fact, vs.read_mart)]
    replayed = [replay(landing) for replay in (vault_replay.replay_hub, vault_replay.replay_satellite, vault_replay.replay_fact)]
    assert [rows(t) for t in stored] == [*map(rows, replayed), rows(vault.vault_mart_arr(replayed[2]))]

    # The same upserts, one day after another in plain Python.
    writes = vault_replay.fact_batches(vault_replay.staged_batches(landing)).collect()
    landed = Counter(r.ingested_at.date() for r in landing.collect())
    assert sorted(r.batch_date for r in report) == sorted(landed)
    fact, untyped = {}, Decimal(0)
    for r in sorted(report, key=lambda r: r.batch_date):
        added = replaced = 0
        for w in (w for w in writes if w.batch_date == r.batch_date):
            arr = w.arr_amount if w.is_churn is False and w.arr_amount is not None else Decimal(0)
            key = (w.subscription_id, w.event_date, w.event_type)
            if w.event_type is None:
                added, untyped = added + 1, untyped + arr
            else:
                added, replaced = added + (key not in fact), replaced + (key in fact)
                fact[key] = arr
        assert (r.landed_rows, r.fact_added, r.fact_replaced, r.mart_arr_usd) == (landed[r.batch_date], added, replaced, sum(fact.values()) + untyped)
    sums = [sum(r[name] for r in report) for name in ("hub_added", "satellite_added", "fact_added")]
    assert sums == [t.count() for t in stored[:3]]


def test_a_load_stores_each_satellite_row_once(spark, scratch):
    # made-up load records
    t = dt.datetime(2024, 1, 10, 8)
    wh = vs.VaultWarehouse(f"{scratch}/wh")
    vs.run_vault_load(spark, spark.createDataFrame([load_row("SUB-1", "active", 99.0, t, t)], LOADS_SCHEMA), wh.root, "b1")
    assert vs.read_sat(spark, wh).count() == 1
    assert not [name for name in os.listdir(f"{wh.root}/_scratch/b1") if "sat" in name]


def test_first_batches_are_found_with_one_shuffle_per_side(spark):
    t = dt.datetime(2024, 1, 10, 8)
    staged = vault_replay.staged_batches(spark.createDataFrame([load_row("SUB-1", "active", 99.0, t, t)], LOADS_SCHEMA))  # made-up
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = vault_replay.satellite_batches(staged)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2


def test_digests_tell_tables_apart(spark):
    digest = lambda *rows: vs._digest(spark.createDataFrame(rows, "a string, b string, n int"))
    rows = [("x", None, 1), (None, "x", 1), ("y", "", 2)]  # made-up rows
    assert digest(*rows) == digest(*reversed(rows))
    others = [[*rows, rows[0]], [rows[0], rows[0], rows[2]], rows[:2], [*rows[:2], ("y", None, 2)]]
    assert all(digest(*rows) != digest(*other) for other in others)


def test_a_resumed_load_keeps_its_fact_candidates(spark, scratch):
    # made-up load records
    t = dt.datetime(2024, 1, 10, 8)
    landing = spark.createDataFrame([load_row("SUB-1", "active", 99.0, t, t)], LOADS_SCHEMA)
    wh = vs.VaultWarehouse(f"{scratch}/wh")
    with pytest.raises(vs.JobStopped):
        vs.run_vault_load(spark, landing, wh.root, "b1", stop_at=("fact", "written"))
    written = sorted(os.listdir(wh.scratch("b1", "fact_candidates")))
    vs.run_vault_load(spark, landing, wh.root, "b1")
    assert sorted(os.listdir(wh.scratch("b1", "fact_candidates"))) == written and vs.read_fact(spark, wh).count() == 1


def test_columns_are_added_to_a_satellite_with_history(spark, scratch, odd_dir):
    landing = read_table(spark, odd_dir, "raw_subscription_loads")
    found = satellite_upgrade.upgrade_satellite(spark, landing, f"{scratch}/sat", "2024-03-01 00:00:00").collect()
    early = landing.where("ingested_at < timestamp_ntz '2024-03-01'")
    rows = lambda loads: vault.satellite_rows(vault.vault_staging(loads)).collect()
    want, stored = Counter(), set()
    for r in rows(early):
        text = "|".join(str(v) for v in (r.status, r.mrr_amount) if v is not None)
        want[(*r[:2], hashlib.sha256(text.encode()).hexdigest(), *r[3:7], None, None)] += 1
        stored.add((r.subscription_hk, r.load_dts))
    want.update(tuple(r) for r in rows(landing.exceptAll(early)) if r.load_dts is None or (r.subscription_hk, r.load_dts) not in stored)
    assert Counter(map(tuple, found)) == want and 0 < len(stored) < len(found)

    table = satellite_upgrade.GrowingSatellite(spark, f"{scratch}/sat")
    table.add_columns(satellite_upgrade.BILLING_COLUMNS)  # an upgraded table stays as it is
    assert Counter(map(tuple, table.read().select(*vault.SAT_COLUMNS).collect())) == want


def test_large_csv_files_are_shared_by_tasks(spark, scratch, sf0001):
    table = read_table(spark, sf0001, RAW_PLANS).crossJoin(spark.range(300).select()).coalesce(1)
    storage.write_csv_text(table, f"{scratch}/csv")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        whole, split = (storage.read_csv_text(spark, f"{scratch}/csv", table.columns, line_breaks=kept) for kept in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert same(whole, split) and split.count() == table.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
