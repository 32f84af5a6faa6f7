"""Churn scores against what happened later, and against rows that must not matter."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from revmart.jobs import vault
from revmart.plans.churn_risk import churn_risk_scores

AS_OF = "2025-07-01 00:00:00"
KNOWN = f"load_dts < timestamp_ntz '{AS_OF}' AND ingested_at < timestamp_ntz '{AS_OF}'"


def test_scores_foresee_cancellations(spark, sf001):
    loads = vault.all_loads(spark, sf001)
    later = loads.where(f"status = 'cancelled' AND load_dts >= timestamp_ntz '{AS_OF}' AND load_dts < timestamp_ntz '{AS_OF}' + INTERVAL 90 DAYS")
    lost = {r.subscription_id for r in later.collect()}
    scores = [(r.churn_probability, r.subscription_id in lost) for r in vault.churn_risk_scores(spark, sf001).collect()]
    assert all(0 <= p <= 1 for p, _ in scores)
    at = defaultdict(lambda: [0, 0])
    for p, gone in scores:
        at[p][gone] += 1
    kept_below = right = 0
    for p in sorted(at):
        kept, gone = at[p]
        right += gone * (kept_below + kept / 2)
        kept_below += kept
    n_lost = sum(gone for _, gone in scores)
    assert n_lost >= 200 and right / (n_lost * kept_below) > 0.85
    assert sum(p for p, _ in scores) == pytest.approx(n_lost, rel=0.2)


def test_rows_and_states(spark, odd_dir):
    loads = vault.all_loads(spark, odd_dir)
    rank = lambda r: tuple((v is not None, v or 0) for v in (r.load_dts, r.ingested_at, r.mrr_amount)) + ((r.status is not None, r.status or ""),)
    states = {}
    for r in loads.where(KNOWN).where("subscription_id IS NOT NULL").collect():
        states[r.subscription_id] = max(r, states.get(r.subscription_id, r), key=rank)
    found = {r.subscription_id: r for r in churn_risk_scores(loads, AS_OF).collect()}
    assert set(found) == {k for k, r in states.items() if r.status == "active"} and found
    assert all((r.mrr_usd is None) == (states[k].mrr_amount is None) for k, r in found.items())
    # Made-up rows that land later, or report a later state, change no score.
    outside = loads.where(f"NOT ({KNOWN})").withColumn("status", F.lit("cancelled"))
    again = {r.subscription_id: r for r in churn_risk_scores(loads.where(KNOWN).unionByName(outside).unionByName(outside), AS_OF).collect()}
    assert again == found
    assert churn_risk_scores(loads.limit(0), AS_OF).count() == 0
