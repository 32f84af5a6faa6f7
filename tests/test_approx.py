"""Approximate queries stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest

from revmart.jobs import star as star_jobs
from revmart.jobs import vault as vault_jobs
from revmart.plans import star_reports_sql, star_sql, vault_sql
from tests.compare import duck


def _within(estimate: int, exact: int) -> bool:
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_revenue_summary(spark, request, which):
    source = request.getfixturevalue(which)
    exact = {tuple(r[:6]): r[6:] for r in duck(source).execute(star_sql.MART_REVENUE_SUMMARY_SQL).fetchall()}
    got = {tuple(r[:6]): tuple(r[6:]) for r in star_jobs.approx_revenue_summary(spark, source).collect()}
    assert set(got) == set(exact)
    for key, (count, mrr, arr) in got.items():
        e_count, e_mrr, e_arr = exact[key]
        assert _within(count, e_count), key
        assert (mrr, arr) == (e_mrr, e_arr)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_subscriptions_by_country_month(spark, request, which):
    source = request.getfixturevalue(which)
    exact = {tuple(r[:2]): r[2] for r in
             duck(source).execute(vault_sql.SUBSCRIPTIONS_BY_COUNTRY_MONTH_EXACT_SQL).fetchall()}
    got = {tuple(r[:2]): r[2] for r in vault_jobs.approx_subscriptions_by_country_month(spark, source).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_arr_percentiles_by_plan(spark, request, which):
    source = request.getfixturevalue(which)
    prices = dict(duck(source).execute(star_reports_sql.ANNUAL_PRICES_BY_PLAN_SQL).fetchall())
    rows = star_jobs.arr_percentiles_by_plan(spark, source).collect()
    assert {r.plan_id for r in rows} == set(prices)
    for r in rows:
        values = prices[r.plan_id]
        n = len(values)
        assert r.annual_rows == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50_arr_usd), (0.9, r.p90_arr_usd)):
            target = math.ceil(q * n)
            allowed = {values[i - 1] for i in range(1, n + 1) if abs(i - target) <= slack}
            assert got in allowed, (r.plan_id, q, got)
