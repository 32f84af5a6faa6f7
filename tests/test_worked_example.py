"""The star and vault tables of a small business whose figures are worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from revmart.plans import vault
from revmart.plans.quality import quality_report
from revmart.plans.star import StarModel
from revmart.sources.tables import LOADS_SCHEMA, RAW_CUSTOMER_COLUMNS, RAW_PLAN_COLUMNS, RAW_SUBSCRIPTION_COLUMNS

#: Plan: category, tier, monthly and annual list price, seats.
PLANS = {
    "starter": ("Self-Service", "Starter", "19", "190", "5"),
    "pro": ("Sales-Assisted", "Pro", "49", "490", "20"),
    "enterprise": ("Sales-Assisted", "Enterprise", "199", "1990", "999"),
}
#: Plan, cycle, annual price, start, country, segment, status, trial start and end, then the expected MRR and ARR.
SUBSCRIPTIONS = [
    ("pro", "monthly", "", "2024-01-15", "JP", "SMB", "active", "2024-01-01", "2024-01-14", "49.00", None),
    ("pro", "annual", "490", "2024-02-01", "US", "Mid-Market", "active", "", "", "40.83", "490"),
    ("starter", "monthly", "", "2024-01-20", "JP", "SMB", "active", "", "", "19.00", None),
    ("pro", "monthly", "", "2024-01-10", "US", "SMB", "cancelled", "", "", "49.00", None),
    ("enterprise", "annual", "1990", "2024-01-05", "US", "Enterprise", "active", "", "", "165.83", "1990"),
    ("starter", "monthly", "", "2024-02-10", "JP", "SMB", "active", "2024-01-27", "2024-02-09", "19.00", None),
    ("enterprise", "annual", "", "2023-12-01", "DE", "Enterprise", "active", "", "", "199.00", "2388"),
    ("pro", "monthly", "", "2024-03-01", "JP", "Mid-Market", "active", "", "", "49.00", None),
    ("pro", "annual", "490", "2024-01-20", "US", "Mid-Market", "cancelled", "", "", "40.83", "490"),
    ("starter", "annual", "190", "2024-03-05", "JP", "SMB", "active", "", "", "15.83", "190"),
]


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


@pytest.fixture()
def raw(spark):
    """The three raw tables, all text, with blanks for missing values."""
    subscriptions, customers = [], []
    for n, (plan, cycle, annual, start, country, segment, status, trial, trial_end, *_) in enumerate(SUBSCRIPTIONS, 1):
        subscriptions.append({
            "id": f"sub_{n}", "customer_id": f"cus_{n}", "plan_id": plan, "status": status, "billing_cycle": cycle,
            "monthly_price_usd": PLANS[plan][2], "annual_price_usd": annual, "start_date": start, "cancelled_date": "",
            "trial_start_date": trial, "trial_end_date": trial_end, "created_at": f" {start} 09:00:00", "updated_at": f"{start} 09:00:00",
        })
        customers.append({
            "customer_id": f"cus_{n}", "customer_name": f"Customer {n}", "country_code": country,
            "customer_segment": segment, "industry": "Retail", "created_at": "2023-11-01 00:00:00",
        })
    plans = [
        {"plan_id": plan, "plan_name": tier, "plan_tier": tier, "plan_category": category, "base_monthly_price_usd": monthly,
         "base_annual_price_usd": annual, "max_seats": seats, "created_at": "2023-11-01 00:00:00"}
        for plan, (category, tier, monthly, annual, seats) in PLANS.items()
    ]
    table = lambda rows, columns: spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))
    return table(subscriptions, RAW_SUBSCRIPTION_COLUMNS), table(customers, RAW_CUSTOMER_COLUMNS), table(plans, RAW_PLAN_COLUMNS)


def test_prices_of_each_subscription(raw):
    rows = {r.subscription_id: r for r in StarModel(*raw).fct_subscription_events.collect()}
    for n, (plan, *_, mrr, arr) in enumerate(SUBSCRIPTIONS, 1):
        row = rows[f"sub_{n}"]
        assert (row.mrr_amount, row.arr_amount, row.plan_tier) == (money(mrr), money(arr), PLANS[plan][1])


@pytest.mark.parametrize("blank_as_null,kinds,total", [
    (True, {"trial_conversion": 2, "new_subscription": 8}, "647.32"),
    # A blank read as text counts as a date that is there: every start is a conversion, every row is cancelled.
    (False, {"trial_conversion": 10, "cancellation": 10}, "0.00"),
])
def test_events_and_marts_in_both_blank_modes(raw, blank_as_null, kinds, total):
    star = StarModel(*raw, blank_as_null=blank_as_null)
    events = star.fct_subscription_events.collect()
    assert Counter(r.event_type for r in events) == kinds
    assert sum(r.mrr_delta for r in events) == Decimal(total)
    assert not any(r.event_date for r in events if r.event_type == "cancellation")
    booked = {(int(r.year_key), r.plan_id, r.country_code): tuple(r)[3:6] for r in star.mart_arr.collect()}
    assert booked == {
        (2023, "enterprise", "DE"): (1, 2388, 2388), (2024, "enterprise", "US"): (1, 1990, 1990),
        (2024, "pro", "US"): (2, 980, 490), (2024, "starter", "JP"): (1, 190, 190),
    }
    summary = star.mart_revenue_summary.collect()
    assert len(summary) == 10 and all(r.active_subscriptions == 1 for r in summary)
    assert (sum(r.total_mrr_usd for r in summary), sum(r.total_arr_usd for r in summary)) == (Decimal("647.32"), 5548)


def test_all_assertions_hold(raw):
    """The one missing annual price is filled from the monthly one in staging."""
    rows = quality_report(StarModel(*raw).tables()).collect()
    assert len(rows) == 16 and all(r.passed and r.violations == 0 for r in rows)


def test_vault_tables_of_one_load(spark):
    day, loaded = dt.date, dt.datetime(2024, 4, 2)
    loads = [
        ("10001", "starter", "active", None, "29", day(2024, 1, 15), None, "JP", "activated"),
        ("10002", "pro", "active", "1188", "99", day(2024, 2, 1), None, "US", "activated"),
        ("10003", "starter", "cancelled", None, "0", day(2024, 1, 20), day(2024, 3, 1), "JP", "cancelled"),
        ("10004", "pro", "active", "1188", "99", day(2024, 3, 15), None, "JP", "activated"),
        ("10005", "starter", "trialing", None, "0", day(2024, 4, 1), None, "US", "trial_start"),
    ]
    kinds = {f.name: f.dataType.simpleString() for f in LOADS_SCHEMA}
    number = lambda column, text: None if text is None else (float(text) if kinds[column] == "double" else Decimal(text))
    rows = [
        {"subscription_id": key, "user_id": f"u{key}", "plan_code": plan, "status": status, "billing_cycle": "annual" if annual else "monthly",
         "annual_price_usd": number("annual_price_usd", annual), "mrr_amount": number("mrr_amount", mrr), "start_date": start, "cancelled_date": end,
         "country_code": country, "record_source": "billing", "load_dts": loaded}
        for key, plan, status, annual, mrr, start, end, country, _ in loads
    ]
    staged = vault.vault_staging(spark.createDataFrame([tuple(r.get(c) for c in LOADS_SCHEMA.names) for r in rows], LOADS_SCHEMA))
    fact = vault.vault_fact(staged)
    assert {(r.subscription_id, r.event_date, r.event_type) for r in fact.collect()} == {(x[0], x[5], x[8]) for x in loads}
    assert staged.count() == vault.hub_first_load(staged).count() == vault.satellite_rows(staged).count() == 5
    assert [tuple(r) for r in vault.vault_mart_arr(fact).collect()] == [(2024, "pro", "JP", 1188, 1), (2024, "pro", "US", 1188, 1)]
