"""Dashboard feed and revenue by past attributes, counted again row by row."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from itertools import product

import pytest

from revmart.jobs import star
from revmart.plans.dashboard import FEED_COLUMNS, SLICES
from revmart.sources.tables import read_table


def bookings(spark, folder):
    rows = star.fct_subscription_events(spark, folder).collect()
    return [r for r in rows if r.event_type in ("new_subscription", "trial_conversion")]


def month_of(row) -> str | None:
    return row.event_date and row.event_date.strftime("%Y-%m")


def summed(groups: dict) -> dict:
    """Distinct ids, MRR and ARR of the rows of each group."""
    total = lambda rows, name: sum((getattr(r, name) or Decimal(0) for r in rows), Decimal("0.00"))
    ids = lambda rows: len({r.subscription_id for r in rows} - {None})
    return {key: (ids(rows), total(rows, "mrr_amount"), total(rows, "arr_amount")) for key, rows in groups.items()}


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_feed_equals_counting_every_way(spark, request, folder):
    folder = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in bookings(spark, folder):
        cell = (month_of(r), r.plan_tier, r.country_code, r.customer_segment)
        for totalled in product((False, True), repeat=4):
            key = [part for total, value in zip(totalled, cell, strict=True) for part in (total, None if total else value)]
            groups[r.event_date and r.event_date.strftime("%Y"), *key].append(r)
    feed = star.revenue_dashboard_feed(spark, folder)
    assert feed.columns == FEED_COLUMNS and len(SLICES) == 4
    found = [tuple(r) for r in feed.collect()]
    assert {r[:9]: r[9:] for r in found} == summed(groups) and len(found) == len(groups)


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_past_attributes_equal_a_search_of_all_changes(spark, request, folder):
    folder = request.getfixturevalue(folder)
    changes = defaultdict(list)
    lowest = lambda value: (value is not None, value or "")
    for u in read_table(spark, folder, "customer_updates").where("updated_at is not null").collect():
        order = [u.updated_at, *map(lowest, (u.change_source, u.country_code, u.customer_segment, u.industry, u.customer_name))]
        changes[u.customer_id].append((order, u))
    groups, changed = defaultdict(list), 0
    for r in bookings(spark, folder):
        known = [c for c in changes[r.customer_id] if r.event_date and c[0][0].date() <= r.event_date]
        source = max(known, key=lambda c: c[0])[1] if known else r
        changed += bool(known)
        groups[month_of(r), source.country_code, source.customer_segment].append(r)
    found = [tuple(r) for r in star.revenue_summary_as_was(spark, folder).collect()]
    assert changed and {r[:3]: r[3:] for r in found} == summed(groups) and len(found) == len(groups)
