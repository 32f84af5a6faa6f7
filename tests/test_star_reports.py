"""Star reports and snapshots against brute-force expected-result SQL."""

from __future__ import annotations

import pytest

from revmart.jobs import star as jobs
from revmart.plans import star_reports_sql as sql
from tests.compare import assert_matches_sql

CASES = {
    "mart_mrr": sql.MART_MRR_SQL,
    "mrr_month_end": sql.MRR_MONTH_END_SQL,
    "arr_year_end": sql.ARR_YEAR_END_SQL,
    "cohort_retention": sql.COHORT_RETENTION_SQL,
    "churn_rate_monthly": sql.CHURN_RATE_MONTHLY_SQL,
    "customer_arr_rollup": sql.CUSTOMER_ARR_ROLLUP_SQL,
    "trial_conversion_monthly": sql.TRIAL_CONVERSION_MONTHLY_SQL,
    "mrr_bridge_monthly": sql.MRR_BRIDGE_MONTHLY_SQL,
    "cancelled_without_date": sql.CANCELLED_WITHOUT_DATE_SQL,
    "check_arr_amount": sql.CHECK_ARR_AMOUNT_SQL,
    "reconcile_arr": sql.RECONCILE_ARR_SQL,
    "fact_orphan_references": sql.FACT_ORPHAN_REFERENCES_SQL,
    "invalid_price_rows": sql.INVALID_PRICE_ROWS_SQL,
    "raw_subscriptions_profile": sql.RAW_SUBSCRIPTIONS_PROFILE_SQL,
    "mart_arr_yearly_rollup": sql.MART_ARR_YEARLY_ROLLUP_SQL,
    "dimension_duplicate_keys": sql.DIMENSION_DUPLICATE_KEYS_SQL,
    "summary_grain_conflicts": sql.SUMMARY_GRAIN_CONFLICTS_SQL,
    "dim_subscriptions_with_country": sql.DIM_SUBSCRIPTIONS_WITH_COUNTRY_SQL,
    "scd1_customer_merge": sql.SCD1_CUSTOMER_MERGE_SQL,
    "quality_report": sql.QUALITY_REPORT_SQL,
    "check_contract": sql.CHECK_CONTRACT_SQL,
    "mrr_churn_by_segment": sql.MRR_CHURN_BY_SEGMENT_SQL,
    "arr_waterfall_yearly": sql.ARR_WATERFALL_YEARLY_SQL,
    "customer_scd2_history": sql.CUSTOMER_SCD2_HISTORY_SQL,
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_expected_sql(spark, request, which, name):
    source = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, source), source, CASES[name], name)
