"""Vault tables and reports read from a folder holding the landing table.

The builders compute one load of the whole landing table into empty vault
tables; revmart.jobs.vault_store keeps tables on storage across loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.jobs import satellite_upgrade, vault_store
from revmart.plans import churn_risk, vault, vault_replay, vault_reports, vault_revenue
from revmart.sources import storage
from revmart.sources.tables import PLAN_CHANGE_LOADS, PLAN_PRICES, SUBSCRIPTION_LOADS, read_table


def landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing table of subscription load records."""
    return read_table(spark, source_dir, SUBSCRIPTION_LOADS)


def vault_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing rows with a subscription id, money in cents."""
    return vault.vault_staging(landing(spark, source_dir))


def hub_subscription(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription hub: one row per business key with hash key, first load time and source."""
    return vault.hub_first_load(vault_staging(spark, source_dir))


def sat_subscription_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status satellite: one row per staged row with hash key and hash diff."""
    return vault.satellite_rows(vault_staging(spark, source_dir))


def vault_fct_subscription_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vault event fact: one status event per subscription, start date and event type."""
    return vault.vault_fact(vault_staging(spark, source_dir))


def vault_mart_arr(spark: SparkSession, source_dir: str) -> DataFrame:
    """ARR by event year, plan and country over non-churn annual events."""
    return vault.vault_mart_arr(vault_fct_subscription_events(spark, source_dir))


def vault_replay_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hub after loading the landing rows day by day in arrival order."""
    return vault_replay.replay_hub(landing(spark, source_dir))


def vault_replay_satellite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Satellite after loading the landing rows day by day in arrival order."""
    return vault_replay.replay_satellite(landing(spark, source_dir))


def vault_replay_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact after upserting the landing rows day by day in arrival order."""
    return vault_replay.replay_fact(landing(spark, source_dir))


def vault_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest satellite state of every subscription, with its business key."""
    return vault_reports.vault_current_status(
        sat_subscription_status(spark, source_dir), hub_subscription(spark, source_dir)
    )


def vault_status_as_of(spark: SparkSession, source_dir: str, as_of: str = "2024-12-31 23:59:59") -> DataFrame:
    """State of every subscription as of a point in time."""
    return vault_reports.vault_status_as_of(
        sat_subscription_status(spark, source_dir), hub_subscription(spark, source_dir), as_of
    )


def satellite_changes_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Satellite history reduced to loads whose state really changed."""
    return vault_reports.satellite_changes_only(sat_subscription_status(spark, source_dir))


def vault_out_of_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing rows that arrived after a newer state of the same subscription."""
    return vault_reports.vault_out_of_order_rows(landing(spark, source_dir))


def vault_duplicate_merge_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact merge keys that several staged rows map to."""
    return vault_reports.vault_duplicate_merge_keys(vault_staging(spark, source_dir))


def vault_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of landing rows that break input rules, written beside the valid rows."""
    run = storage.new_run_dir(spark, "vault_quarantine")
    return vault_store.validate_landing(spark, landing(spark, source_dir), f"{run}/warehouse", "load-1")


def vault_ingestion_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival day: rows, rows without id, subscriptions seen, new ones and late rows."""
    return vault_reports.vault_ingestion_profile(landing(spark, source_dir))


def vault_mrr_month_end(
    spark: SparkSession, source_dir: str, first_month: str = "2021-01", last_month: str = "2025-12"
) -> DataFrame:
    """Active subscriptions, MRR and ARR at each month end from satellite history."""
    return vault_reports.vault_mrr_month_end(sat_subscription_status(spark, source_dir), first_month, last_month)


def vault_user_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per paying account: subscriptions, MRR and ARR at their latest state."""
    return vault_reports.vault_user_rollup(landing(spark, source_dir))


def vault_arr_year_end(spark: SparkSession, source_dir: str, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """Annual subscriptions active on 31 December and their ARR, from satellite history."""
    return vault_reports.vault_arr_year_end(sat_subscription_status(spark, source_dir), first_year, last_year)


def vault_churned_arr_still_counted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions whose ARR the vault mart counts although they were cancelled."""
    return vault_reports.vault_churned_arr_still_counted(vault_fct_subscription_events(spark, source_dir))


def approx_subscriptions_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct subscriptions per load month and country."""
    return vault_reports.approx_subscriptions_by_country_month(landing(spark, source_dir))


def vault_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the stored vault job once over the whole landing table; returns its mart.

    The warehouse is a fresh folder under the cluster's shared checkpoint
    folder, so every run starts from empty vault tables.
    """
    run = storage.new_run_dir(spark, "vault_build")
    return vault_store.run_vault_load(spark, landing(spark, source_dir), f"{run}/warehouse", "load-1")


def vault_mart_replace(spark: SparkSession, source_dir: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """What readers find in the ARR mart before, after a failed, and after a successful replacement."""
    run = storage.new_run_dir(spark, "vault_mart")
    return vault_store.replace_mart_through_failure(spark, landing(spark, source_dir), f"{run}/warehouse", cutoff)


def vault_daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the vault job once per landing day and reports what each run added, replaced and left."""
    run = storage.new_run_dir(spark, "vault_daily")
    return vault_store.run_daily_loads(spark, landing(spark, source_dir), f"{run}/warehouse")


def vault_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creates the vault's namespaces and typed tables and reloads the raw one from the landing rows."""
    run = storage.new_run_dir(spark, "vault_seed")
    return vault_store.reload_raw(spark, landing(spark, source_dir), f"{run}/warehouse")


def vault_satellite_upgrade(spark: SparkSession, source_dir: str, cutoff: str = "2024-03-01 00:00:00") -> DataFrame:
    """The satellite after billing columns were added to its stored history and later loads went on."""
    run = storage.new_run_dir(spark, "satellite_upgrade")
    return satellite_upgrade.upgrade_satellite(spark, landing(spark, source_dir), f"{run}/satellite", cutoff)


def vault_resume_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops the stored vault job at every step in turn, resumes it, and compares the tables."""
    run = storage.new_run_dir(spark, "vault_resume")
    return vault_store.resume_through_stops(spark, landing(spark, source_dir), run)


def vault_mrr_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, expansion, contraction and churned MRR per month from the satellite history."""
    return vault_reports.vault_mrr_movements(sat_subscription_status(spark, source_dir))


def all_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load records of billing and of the customer portal, which keep subscriptions of their own."""
    return landing(spark, source_dir).unionByName(read_table(spark, source_dir, PLAN_CHANGE_LOADS))


def vault_mrr_restatement(
    spark: SparkSession, source_dir: str, first_month: str = "2021-01", last_month: str = "2025-12"
) -> DataFrame:
    """Month-end MRR as known when each month closed, against the figure known now."""
    return vault_revenue.mrr_restatement(landing(spark, source_dir), first_month, last_month)


def net_revenue_retention(
    spark: SparkSession, source_dir: str, first_month: str = "2021-01", last_month: str = "2025-12"
) -> DataFrame:
    """Expansion, contraction and churn of each monthly cohort against its starting MRR."""
    return vault_revenue.net_revenue_retention(all_loads(spark, source_dir), first_month, last_month)


def vault_list_price_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR of active subscriptions against the list price in force, by plan and billing cycle."""
    return vault_revenue.list_price_variance(all_loads(spark, source_dir), read_table(spark, source_dir, PLAN_PRICES))


def vault_plan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan and price changes of every subscription, with plan and MRR before and after."""
    return vault_revenue.plan_changes(all_loads(spark, source_dir))


def churn_risk_scores(spark: SparkSession, source_dir: str, as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    """Probability that each active subscription is cancelled within 90 days, learned from the load history."""
    return churn_risk.churn_risk_scores(all_loads(spark, source_dir), as_of)
