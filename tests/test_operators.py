"""Operators against brute-force versions on small hand-built rows."""

from __future__ import annotations

import calendar
import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from revmart.operators.checks import duplicate_keys, orphans, report, row_checks
from revmart.plans import snapshots
from revmart.sources import storage

DIM_SCHEMA = ("subscription_id string, customer_id string, plan_id string, status string, billing_cycle string, "
              "annual_price_usd decimal(18,2), mrr_amount decimal(18,2), start_date date, cancelled_date date, "
              "country_code string")


def random_dim(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sid = None if rnd.random() < 0.05 else f"s{rnd.randrange(n // 2)}"  # repeated ids and NULL ids
        start = None if rnd.random() < 0.05 else dt.date(2020, 6, 1) + dt.timedelta(days=rnd.randrange(2200))
        cancel = None
        if start and rnd.random() < 0.5:
            cancel = start + dt.timedelta(days=rnd.randrange(-40, 900))  # some before start, some same month
        cycle = rnd.choice(["annual", "monthly", None, "Annual"])
        price = None if rnd.random() < 0.1 else Decimal(rnd.randrange(100, 99999)) / 100
        rows.append((sid, f"c{rnd.randrange(20)}", rnd.choice(["p1", "p2", None]), "active", cycle,
                     price, None if price is None else (price / 12).quantize(Decimal("0.01")), start, cancel, None))
    return rows


def active(row, e):
    return row[7] is not None and row[7] <= e and (row[8] is None or row[8] > e)


def month_end(y, m):
    return dt.date(y, m, calendar.monthrange(y, m)[1])


def test_mrr_month_end_matches_brute_force(spark):
    rows = random_dim(1)
    out = {r.month_key: r for r in snapshots.mrr_month_end(spark.createDataFrame(rows, DIM_SCHEMA)).collect()}
    assert len(out) == 60
    for y in range(2021, 2026):
        for m in range(1, 13):
            e = month_end(y, m)
            act = [r for r in rows if active(r, e)]
            got = out[f"{y:04d}-{m:02d}"]
            assert got.active_subscriptions == len({r[0] for r in act if r[0] is not None})
            assert got.mrr_usd == sum((r[6] for r in act if r[6] is not None), Decimal(0))
            assert got.arr_usd == sum((r[5] for r in act if r[5] is not None), Decimal(0))


def test_churn_and_cohorts_match_brute_force(spark):
    rows = random_dim(2)
    dim = spark.createDataFrame(rows, DIM_SCHEMA)
    ids = {r[0] for r in rows if r[0] is not None}

    def id_active(sid, e):
        return any(r[0] == sid and active(r, e) for r in rows)

    churn = {r.month_key: r for r in snapshots.churn_rate_monthly(dim).collect()}
    for y in range(2021, 2026):
        for m in range(1, 13):
            before = dt.date(y, m, 1) - dt.timedelta(days=1)
            at_start = {s for s in ids if id_active(s, before)}
            churned = {s for s in at_start if not id_active(s, month_end(y, m))}
            got = churn[f"{y:04d}-{m:02d}"]
            assert (got.active_at_start, got.churned) == (len(at_start), len(churned))

    cohorts = {(r.cohort_month, r.month_key): r for r in snapshots.cohort_retention(dim).collect()}
    members = {}
    for r in rows:
        if r[0] is not None and r[7] is not None:
            members.setdefault(r[7].strftime("%Y-%m"), set()).add(r[0])
    for c, mem in members.items():
        y, m = int(c[:4]), int(c[5:])
        while (y, m) <= (2025, 12):
            got = cohorts[(c, f"{y:04d}-{m:02d}")]
            assert got.cohort_size == len(mem)
            assert got.active_subscriptions == sum(id_active(s, month_end(y, m)) for s in mem)
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    assert len(cohorts) == sum(
        (2025 - int(c[:4])) * 12 + 12 - int(c[5:]) + 1 for c in members if c <= "2025-12")


def test_arr_year_end_matches_brute_force(spark):
    rows = random_dim(3)
    got = {(r.year_key, r.plan_id): r for r in snapshots.arr_year_end(spark.createDataFrame(rows, DIM_SCHEMA)).collect()}
    expected = {}
    for y in range(2021, 2026):
        e = dt.date(y, 12, 31)
        for r in rows:
            if r[4] == "annual" and r[5] is not None and active(r, e):
                ids, total = expected.setdefault((y, r[2]), (set(), Decimal(0)))
                if r[0] is not None:
                    ids.add(r[0])
                expected[(y, r[2])] = (ids, total + r[5])
    assert set(got) == set(expected)
    for k, (ids, total) in expected.items():
        assert (got[k].active_subscriptions, got[k].total_arr_usd) == (len(ids), total)


def test_checks_fail_on_bad_rows(spark):
    # made-up rows with a repeated key, a NULL key and an orphan
    df = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z"), (None, "w"), ("b", "q")], "k string, p string")
    parent = spark.createDataFrame([("x",), ("y",)], "p string")
    assert {tuple(r) for r in duplicate_keys(df, ["k"]).collect()} == {("a", 2), (None, 2)}
    assert {r.p for r in orphans(df, parent, "p").collect()} == {"z", "w", "q"}
    rep = report([row_checks(df, {"k_not_null": F.col("k").isNull(), "p_is_q": F.col("p") == "q"})])
    assert {(r.check_name, r.violations, r.passed) for r in rep.collect()} == {
        ("k_not_null", 2, False), ("p_is_q", 1, False)}


def test_merges_replay_and_month_scope(spark, scratch):
    target = f"{scratch}/t"
    schema = "k string, d string, v int, m int"
    storage.replace_table(spark.createDataFrame([("a", "1", 1, 1), ("b", "1", 1, 2)], schema), target, ["m"])
    batch = spark.createDataFrame([("a", "1", 5, 1), ("c", "1", 7, 1), (None, "1", 9, 1)], schema)
    storage.upsert_partitions(spark, target, batch, ["k", "d"], "m")
    storage.upsert_partitions(spark, target, batch, ["k", "d"], "m")
    rows = sorted((r.k or "", r.v, r.m) for r in spark.read.parquet(target).collect())
    # a replaced, c inserted once, NULL key never matches so it is inserted on each run, month 2 untouched
    assert rows == [("", 9, 1), ("", 9, 1), ("a", 5, 1), ("b", 1, 2), ("c", 7, 1)]

    hub = f"{scratch}/hub"
    storage.replace_table(spark.createDataFrame([("a", 1)], "k string, v int"), hub)
    src = spark.createDataFrame([("a", 2), ("b", 3)], "k string, v int")
    storage.insert_missing(spark, hub, src, ["k"])
    storage.insert_missing(spark, hub, src, ["k"])
    assert sorted(tuple(r) for r in spark.read.parquet(hub).collect()) == [("a", 1), ("b", 3)]


def test_csv_round_trip_keeps_text(spark, scratch):
    from revmart.jobs.star_build import csv_round_trip
    # made-up customer text with quotes, commas, spaces, line breaks, Unicode and blanks
    rows = [("c1", ' Acme, "Ltd" ', "", "SMB", "x\r\ny", "2024-01-01 00:00:00"),
            ("c2", "株式会社テスト", "jp", "", "", " 2024-01-02 00:00:00"),
            ("c3", "a" * 5000, "UK", "Mid Market", "Retail", "")]
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, country_code string, "
                                     "customer_segment string, industry string, created_at string")
    back = csv_round_trip(spark, df, scratch)
    assert back.columns == df.columns
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_sequence_operators_split_a_hot_key(spark):
    from revmart.operators.sequences import with_previous, with_running_max_before
    rnd = random.Random(7)
    rows = [("hot", i, rnd.randrange(5)) for i in range(400)]              # one key with most rows
    rows += [(f"k{j}", i, rnd.randrange(5)) for j in range(30) for i in range(rnd.randrange(1, 6))]
    rows += [(None, i, rnd.randrange(5)) for i in range(3)]                  # NULL key is a key too
    df = spark.createDataFrame(rows, "k string, t int, v int")

    prev = {(r.k, r.t): (r.has_prev, r.prev_v) for r in with_previous(df, ["k"], ["t"], ["v"], 9).collect()}
    run = {(r.k, r.t): r.m for r in with_running_max_before(df, ["k"], ["t"], "v", "m", 9).collect()}
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, seq in by_key.items():
        seq.sort()
        for i, (t, v) in enumerate(seq):
            assert prev[(k, t)] == ((True, seq[i - 1][1]) if i else (False, None))
            assert run[(k, t)] == (max(x[1] for x in seq[:i]) if i else None)
