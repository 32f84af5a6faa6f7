"""Vault tables and reports against expected-result SQL."""

from __future__ import annotations

import pytest

from revmart.jobs import vault as jobs
from revmart.plans import vault_sql as sql
from tests.compare import assert_matches_sql

CASES = {
    "vault_staging": sql.VAULT_STAGING_SQL,
    "hub_subscription": sql.HUB_SUBSCRIPTION_SQL,
    "sat_subscription_status": sql.SAT_SUBSCRIPTION_STATUS_SQL,
    "vault_fct_subscription_events": sql.VAULT_FCT_SUBSCRIPTION_EVENTS_SQL,
    "vault_mart_arr": sql.VAULT_MART_ARR_SQL,
    "vault_replay_hub": sql.VAULT_REPLAY_HUB_SQL,
    "vault_replay_satellite": sql.VAULT_REPLAY_SATELLITE_SQL,
    "vault_replay_fact": sql.VAULT_REPLAY_FACT_SQL,
    "vault_current_status": sql.VAULT_CURRENT_STATUS_SQL,
    "vault_status_as_of": sql.VAULT_STATUS_AS_OF_SQL,
    "satellite_changes_only": sql.SATELLITE_CHANGES_ONLY_SQL,
    "vault_out_of_order_rows": sql.VAULT_OUT_OF_ORDER_ROWS_SQL,
    "vault_duplicate_merge_keys": sql.VAULT_DUPLICATE_MERGE_KEYS_SQL,
    "vault_invalid_rows": sql.VAULT_INVALID_ROWS_SQL,
    "vault_ingestion_profile": sql.VAULT_INGESTION_PROFILE_SQL,
    "vault_mrr_month_end": sql.VAULT_MRR_MONTH_END_SQL,
    "vault_arr_year_end": sql.VAULT_ARR_YEAR_END_SQL,
    "vault_user_rollup": sql.VAULT_USER_ROLLUP_SQL,
    "vault_churned_arr_still_counted": sql.VAULT_CHURNED_ARR_STILL_COUNTED_SQL,
    "vault_mrr_movements": sql.VAULT_MRR_MOVEMENTS_SQL,
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_vault_matches_expected_sql(spark, request, which, name):
    source = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, source), source, CASES[name], name)
