"""Revenue recognition, listed bill by bill."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from revmart.jobs import star
from revmart.plans.recognition import revenue_recognition_monthly

CENT = Decimal("0.01")
DIM = "subscription_id string, billing_cycle string, annual_price_usd decimal(18,2), mrr_amount decimal(18,2), start_date date, cancelled_date date"


def bill_by_bill(rows, first: int, last: int) -> dict[str, tuple]:
    billed, earned, left = defaultdict(Decimal), defaultdict(Decimal), defaultdict(Decimal)
    for r in (r for r in rows if r.start_date):
        annual = r.billing_cycle == "annual"
        amount = (r.annual_price_usd if annual else r.mrr_amount) or Decimal(0)
        start = r.start_date.year * 12 + r.start_date.month - 1
        for month in range(start, last + 1, 12 if annual else 1):
            year, number = month // 12, month % 12 + 1
            date = dt.date(year, number, min(r.start_date.day, calendar.monthrange(year, number)[1]))
            if r.cancelled_date is not None and r.cancelled_date <= date:
                break
            billed[month] += amount
            so_far = Decimal(0)
            for k in range(1, 13 if annual else 2):
                total = (amount * k / 12).quantize(CENT, ROUND_HALF_UP) if annual else amount
                earned[month + k - 1] += total - so_far
                left[month + k - 1] += amount - total
                so_far = total
    return {f"{m // 12}-{m % 12 + 1:02d}": (billed[m], earned[m], left[m]) for m in range(first, last + 1)}


@pytest.mark.parametrize("folder", ["odd_dir", "sf0001"])
def test_recognition_equals_listing_each_bill(spark, request, folder):
    folder = request.getfixturevalue(folder)
    found = {r.month_key: tuple(r)[1:] for r in star.revenue_recognition_monthly(spark, folder).collect()}
    assert found == bill_by_bill(star.dim_subscriptions(spark, folder).collect(), 2021 * 12, 2025 * 12 + 11)
    months = [found[m] for m in sorted(found)]
    assert all(left == before[2] + billed - earned for before, (billed, earned, left) in zip(months, months[1:], strict=False))


def test_short_months_old_bills_and_cancellations(spark):
    # Made-up subscriptions: month ends, starts long before the report, cancellations on and after a billing date.
    day, usd = dt.date.fromisoformat, Decimal
    rows = [
        ("a", "monthly", None, usd("10.00"), day("2024-01-31"), day("2024-02-29")),
        ("b", "monthly", None, usd("10.00"), day("2024-01-31"), day("2024-03-01")),
        ("c", "annual", usd("100.01"), usd("8.33"), day("2020-02-29"), day("2023-02-28")),
        ("d", "annual", usd("-0.06"), None, day("2019-06-30"), None),
        ("e", "annual", usd("50.00"), None, day("2024-05-05"), day("2024-05-05")),
        ("f", "annual", usd("50.00"), None, day("2024-05-05"), day("2023-01-01")),
        ("g", None, None, usd("7.00"), day("2030-01-01"), None),
        ("h", "Annual", usd("9.00"), None, day("2022-01-01"), None),
        ("i", "annual", usd("9.00"), None, None, None),
    ]
    dim = spark.createDataFrame(rows * 2, DIM)
    found = {r.month_key: tuple(r)[1:] for r in revenue_recognition_monthly(dim, "2022-03", "2024-07").collect()}
    assert found == bill_by_bill(dim.collect(), 2022 * 12 + 2, 2024 * 12 + 6)
    empty = revenue_recognition_monthly(dim.limit(0), "2022-03", "2022-04").collect()
    assert sorted(map(tuple, empty)) == [("2022-03", 0, 0, 0), ("2022-04", 0, 0, 0)]
