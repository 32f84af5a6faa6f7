"""Revenue reports over the load history, worked out again subscription by subscription."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from revmart.jobs import vault
from revmart.plans.vault import SAT_COLUMNS, satellite_rows, staged_columns
from revmart.plans.vault_revenue import mrr_restatement
from revmart.sources.tables import LOADS_SCHEMA, read_table

MONTHS = [(year, month) for year in range(2021, 2026) for month in range(1, 13)]
CENT = Decimal("0.01")


@pytest.fixture(params=["odd_dir", "sf0001"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def cents(value) -> Decimal | None:
    return None if value is None else Decimal(repr(value)).quantize(CENT, ROUND_HALF_UP)


def lowest(*values) -> tuple:
    """Sort key with NULL below all values."""
    return tuple((v is not None, v if v is not None else 0) for v in values)


def closing(year: int, month: int) -> dt.datetime:
    """The first instant of the next month."""
    return dt.datetime(year + month // 12, month % 12 + 1, 1)


def key_of(month: tuple[int, int]) -> str:
    return f"{month[0]}-{month[1]:02d}"


def plan_of(row) -> str | None:
    return row.plan_code and "".join(c.upper() if "a" <= c <= "z" else c for c in row.plan_code)


def by_subscription(rows) -> list[list]:
    groups = defaultdict(list)
    for r in rows:
        if r.subscription_id is not None and r.load_dts is not None:
            groups[r.subscription_id].append(r)
    return list(groups.values())


def test_restatement(spark, folder):
    loads = vault.landing(spark, folder).where("subscription_id is not null and load_dts is not null")
    sat = satellite_rows(loads.select(*staged_columns(loads), "ingested_at"), carry=["ingested_at"]).collect()
    assert set(SAT_COLUMNS) < set(sat[0].asDict())
    groups = defaultdict(list)
    for r in sat:
        groups[r.subscription_hk].append(r)

    def amount(rows) -> Decimal:
        state = max(rows, key=lambda r: lowest(r.load_dts, r.hash_diff, r.cancelled_date, r.start_date), default=None)
        return (state.mrr_amount or Decimal(0)) if state and state.status == "active" else Decimal(0)

    want = {}
    for month in MONTHS:
        end = closing(*month)
        pairs = [(amount([r for r in g if r.load_dts < end and r.ingested_at < end]), amount([r for r in g if r.load_dts < end])) for g in groups.values()]
        reported, current = (sum(side) for side in zip(*pairs, strict=True))
        want[key_of(month)] = (reported, current, current - reported, sum(a != b for a, b in pairs))
    found = {r.month_key: tuple(r)[1:] for r in vault.vault_mrr_restatement(spark, folder).collect()}
    assert found == want and any(n for *_, n in want.values())


def test_changes_that_cancel_out_are_counted(spark):
    # Made-up loads: two late ones swap the amounts of two subscriptions.
    load = lambda sid, mrr, day, arrived: (sid, "USR-1", "PLAN-PRO", "active", "monthly", None, mrr, dt.date(2024, 1, 1), None, "US", "test", dt.datetime(2024, 1, day), arrived)
    on_time, late = dt.datetime(2024, 1, 20), dt.datetime(2024, 3, 2)
    rows = [load("A", 10.0, 5, on_time), load("B", 30.0, 5, on_time), load("A", 30.0, 6, late), load("B", 10.0, 6, late)]
    found = mrr_restatement(spark.createDataFrame(rows, LOADS_SCHEMA), "2024-01", "2024-03").orderBy("month_key").collect()
    assert [(r.reported_mrr_usd, r.current_mrr_usd, r.restated_subscriptions) for r in found] == [(40, 40, 2), (40, 40, 2), (40, 40, 0)]


def test_net_revenue_retention(spark, folder):
    cohorts = defaultdict(list)
    for group in by_subscription(vault.all_loads(spark, folder).collect()):
        series = []
        for month in MONTHS:
            state = max((r for r in group if r.load_dts < closing(*month)), key=lambda r: lowest(r.load_dts, r.ingested_at, cents(r.mrr_amount), r.status), default=None)
            series.append(max(cents(state.mrr_amount) or Decimal(0), Decimal(0)) if state and state.status == "active" else Decimal(0))
        start = next((k for k, mrr in enumerate(series) if mrr > 0), None)
        if start is not None:
            cohorts[start].append(series)
    want = {}
    for start, members in cohorts.items():
        opening = sum(s[start] for s in members)
        for k in range(start, len(MONTHS)):
            up = sum(max(s[k] - s[start], 0) for s in members)
            gone = sum(s[start] for s in members if s[k] == 0)
            down = sum(s[start] - s[k] for s in members if 0 < s[k] < s[start])
            want[key_of(MONTHS[start]), key_of(MONTHS[k])] = (len(members), opening, up, down, gone, pytest.approx(float((opening + up - down - gone) / opening)))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in vault.net_revenue_retention(spark, folder).collect()}
    assert found == want


def test_list_price_variance(spark, folder):
    prices = read_table(spark, folder, "plan_price_list").collect()
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for group in by_subscription(vault.all_loads(spark, folder).collect()):
        r = max(group, key=lambda r: lowest(r.load_dts, r.ingested_at, cents(r.mrr_amount), plan_of(r), r.billing_cycle, r.status))
        if r.status != "active":
            continue
        held = [p for p in prices if plan_of(p) == plan_of(r) and p.valid_from <= r.load_dts.date()]
        price = max(held, key=lambda p: lowest(p.valid_from, p.published_at, cents(p.monthly_price_usd), cents(p.annual_price_usd)), default=None)
        listed = price and cents(price.annual_price_usd if r.billing_cycle == "annual" else price.monthly_price_usd)
        if listed is not None and r.billing_cycle == "annual":
            listed = (listed / 12).quantize(CENT, ROUND_HALF_UP)
        line = want[plan_of(r), r.billing_cycle]
        if listed is None or r.mrr_amount is None:
            line[1] += 1
        else:
            line[0], line[2], line[3] = line[0] + 1, line[2] + cents(r.mrr_amount), line[3] + listed
    found = {tuple(r)[:2]: tuple(r)[2:] for r in vault.vault_list_price_variance(spark, folder).collect()}
    assert found == {key: (*line, line[2] - line[3]) for key, line in want.items()}


def test_plan_changes(spark, folder):
    want = []
    for group in by_subscription(vault.all_loads(spark, folder).collect()):
        states = {}
        for r in sorted(group, key=lambda r: lowest(r.load_dts, r.ingested_at, cents(r.mrr_amount), plan_of(r), r.status)):
            states[r.load_dts] = r
        kept = [r for r in states.values() if r.status == "active" and r.plan_code is not None and r.mrr_amount is not None]
        for old, new in zip(kept, kept[1:], strict=False):
            before, after = (plan_of(old), cents(old.mrr_amount)), (plan_of(new), cents(new.mrr_amount))
            if before != after:
                rise = (after[1] > before[1]) - (after[1] < before[1])
                kind = "price_change" if before[0] == after[0] else {1: "plan_upgrade", -1: "plan_downgrade", 0: "plan_change"}[rise]
                want.append((new.subscription_id, new.load_dts, kind, before[0], after[0], before[1], after[1]))
    assert sorted(map(tuple, vault.vault_plan_changes(spark, folder).collect())) == sorted(want) and want


def test_restatement_shuffles_no_hash_keys(spark):
    plan = mrr_restatement(spark.createDataFrame([], LOADS_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(subscription_id" in plan and "hashpartitioning(subscription_hk" not in plan
