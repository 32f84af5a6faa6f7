"""Star-model tables read from a folder of landing tables.

Each function takes a SparkSession and the folder holding the raw tables and
returns a lazy DataFrame; writing or collecting it runs the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from revmart.jobs import customers as customer_jobs
from revmart.jobs import star_build, star_clean
from revmart.plans import customers, dashboard, quality, recognition, snapshots, star_reports
from revmart.sources import storage
from revmart.plans.star import StarModel
from revmart.sources.tables import CUSTOMER_UPDATES, RAW_CUSTOMERS, RAW_PLANS, RAW_SUBSCRIPTIONS, read_table


def star_model(
    spark: SparkSession,
    source_dir: str,
    loaded_at: dt.datetime | str | None = None,
    blank_as_null: bool = True,
) -> StarModel:
    """The nine star tables over the raw tables in source_dir."""
    return StarModel(
        read_table(spark, source_dir, RAW_SUBSCRIPTIONS),
        read_table(spark, source_dir, RAW_CUSTOMERS),
        read_table(spark, source_dir, RAW_PLANS),
        loaded_at=loaded_at,
        blank_as_null=blank_as_null,
    )


def stg_billing_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription exports staged into typed rows; a blank annual price falls back to monthly x 12."""
    return star_model(spark, source_dir).stg_billing_subscriptions


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer exports staged as given ('' as NULL) with a parsed creation time and the load time."""
    return star_model(spark, source_dir).stg_customers


def stg_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan exports staged with parsed list prices and seat counts."""
    return star_model(spark, source_dir).stg_plans


def dim_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription dimension: one row per staged row with its MRR and ARR."""
    return star_model(spark, source_dir).dim_subscriptions


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension, rebuilt in full (type 1) from staging."""
    return star_model(spark, source_dir).dim_customers


def dim_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan dimension: tier, category and list prices."""
    return star_model(spark, source_dir).dim_plans


def fct_subscription_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start and cancellation events with revenue, customer and plan attributes."""
    return star_model(spark, source_dir).fct_subscription_events


def fct_subscription_events_blank_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event fact with '' treated as a present value, as first published."""
    return star_model(spark, source_dir, blank_as_null=False).fct_subscription_events


def mart_arr(spark: SparkSession, source_dir: str) -> DataFrame:
    """ARR booked by start year, plan and country."""
    return star_model(spark, source_dir).mart_arr


def mart_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR and ARR booked per month by tier, category, country and segment."""
    return star_model(spark, source_dir).mart_revenue_summary


# Reports over the star tables.

def dim_subscriptions_with_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription dimension with each row's country taken from its customer."""
    m = star_model(spark, source_dir)
    return star_reports.dim_subscriptions_with_country(m.dim_subscriptions, m.dim_customers)


def scd1_customer_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension after applying the change feed (type 1), stored as a new version."""
    m = star_model(spark, source_dir)
    base = f"{storage.new_run_dir(spark, 'dim_customers')}/versions"
    return customer_jobs.apply_customer_changes(
        spark, m.dim_customers, read_table(spark, source_dir, CUSTOMER_UPDATES), base
    )


def arr_year_end(spark: SparkSession, source_dir: str, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """ARR of annual subscriptions active on 31 December of each year, by plan."""
    return snapshots.arr_year_end(star_model(spark, source_dir).dim_subscriptions, first_year, last_year)


def mart_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR booked per month, plan and country, with MRR x 12 beside booked ARR."""
    return star_reports.mart_mrr(star_model(spark, source_dir).fct_subscription_events)


def mrr_month_end(
    spark: SparkSession, source_dir: str, first_month: str = "2021-01", last_month: str = "2025-12"
) -> DataFrame:
    """Active subscriptions, MRR and ARR at each month end."""
    return snapshots.mrr_month_end(star_model(spark, source_dir).dim_subscriptions, first_month, last_month)


def mrr_bridge_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, churned and net MRR per month."""
    return star_reports.mrr_bridge_monthly(star_model(spark, source_dir).fct_subscription_events)


def cohort_retention(spark: SparkSession, source_dir: str, last_month: str = "2025-12") -> DataFrame:
    """Share of each monthly start cohort still active at every later month end."""
    return snapshots.cohort_retention(star_model(spark, source_dir).dim_subscriptions, last_month)


def trial_conversion_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's starts that came through a trial."""
    return star_reports.trial_conversion_monthly(star_model(spark, source_dir).fct_subscription_events)


def churn_rate_monthly(
    spark: SparkSession, source_dir: str, first_month: str = "2021-01", last_month: str = "2025-12"
) -> DataFrame:
    """Share of subscriptions active at a month's start that are inactive at its end."""
    return snapshots.churn_rate_monthly(star_model(spark, source_dir).dim_subscriptions, first_month, last_month)


def customer_arr_rollup(spark: SparkSession, source_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Per customer: subscriptions active on a date with their MRR and ARR."""
    return snapshots.customer_arr_rollup(star_model(spark, source_dir).dim_subscriptions, as_of)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen star assertions over freshly built tables."""
    return quality.quality_report(star_model(spark, source_dir).tables())


def check_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary keys, value lists and the fact's references checked against the model."""
    return quality.check_contract(star_model(spark, source_dir).tables())


def cancelled_without_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged subscriptions marked cancelled that carry no cancellation date."""
    return star_reports.cancelled_without_date(star_model(spark, source_dir).stg_billing_subscriptions)


def check_arr_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual events whose ARR differs from the staged annual price of the same subscription."""
    m = star_model(spark, source_dir)
    return star_reports.check_arr_amount(m.fct_subscription_events, m.stg_billing_subscriptions)


def reconcile_arr(spark: SparkSession, source_dir: str, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """ARR booked per year against ARR active at that year end."""
    m = star_model(spark, source_dir)
    year_end = snapshots.arr_year_end(m.dim_subscriptions, first_year, last_year)
    return snapshots.reconcile_arr(m.mart_arr, year_end, first_year, last_year)


def fact_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact events whose customer or plan is missing from its dimension."""
    m = star_model(spark, source_dir)
    return star_reports.fact_orphan_references(m.fct_subscription_events, m.dim_customers, m.dim_plans)


def invalid_price_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw price fields that hold text but not a plain decimal number."""
    return star_reports.invalid_price_rows(read_table(spark, source_dir, RAW_SUBSCRIPTIONS))


def raw_subscriptions_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blanks, NULLs, distinct values and longest value of every raw subscription column."""
    return star_reports.raw_text_profile(read_table(spark, source_dir, RAW_SUBSCRIPTIONS))


def mart_arr_yearly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ARR mart per year, with the average recomputed from sums."""
    return star_reports.mart_arr_yearly_rollup(star_model(spark, source_dir).mart_arr)


def dimension_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated business keys in the three dimensions with row and version counts."""
    m = star_model(spark, source_dir)
    return star_reports.dimension_duplicate_keys({
        "dim_subscriptions": (m.dim_subscriptions, "subscription_id"),
        "dim_customers": (m.dim_customers, "customer_id"),
        "dim_plans": (m.dim_plans, "plan_id"),
    })


def summary_grain_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue-summary cells that split into several rows on the five-column grain."""
    return star_reports.summary_grain_conflicts(star_model(spark, source_dir).mart_revenue_summary)


def approx_revenue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue summary with HyperLogLog++ subscription counts."""
    return star_reports.approx_revenue_summary(star_model(spark, source_dir).fct_subscription_events)


def arr_percentiles_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of annual price per plan."""
    return star_reports.arr_percentiles_by_plan(star_model(spark, source_dir).dim_subscriptions)


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer text exported as headed CSV in the export dialect and read back."""
    work = storage.new_run_dir(spark, "csv_round_trip")
    return star_build.csv_round_trip(spark, read_table(spark, source_dir, RAW_CUSTOMERS), work)


def mrr_churn_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churned MRR per month, customer segment and plan tier."""
    return star_reports.mrr_churn_by_segment(star_model(spark, source_dir).fct_subscription_events)


def arr_waterfall_yearly(spark: SparkSession, source_dir: str, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """Opening, new, churned and closing ARR per year."""
    return snapshots.arr_waterfall_yearly(star_model(spark, source_dir).dim_subscriptions, first_year, last_year)


def customer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of the customer dimension from the change feed."""
    m = star_model(spark, source_dir)
    return customers.scd2_history(m.dim_customers, read_table(spark, source_dir, CUSTOMER_UPDATES))


def revenue_dashboard_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked subscriptions, MRR and ARR for every slice and subtotal that the dashboard shows."""
    return dashboard.revenue_dashboard_feed(star_model(spark, source_dir).fct_subscription_events)


def revenue_summary_as_was(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly booked revenue by the country and segment that customers had when they subscribed."""
    updates = read_table(spark, source_dir, CUSTOMER_UPDATES)
    return dashboard.revenue_summary_as_was(star_model(spark, source_dir).fct_subscription_events, updates)


def revenue_recognition_monthly(
    spark: SparkSession, source_dir: str, first_month: str = "2021-01", last_month: str = "2025-12"
) -> DataFrame:
    """Billed, recognised and deferred revenue per month; annual bills are earned over twelve months."""
    return recognition.revenue_recognition_monthly(star_model(spark, source_dir).dim_subscriptions, first_month, last_month)


def star_clean_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue from clean rows only, published once all sixteen assertions pass."""
    raw = [read_table(spark, source_dir, name) for name in (RAW_SUBSCRIPTIONS, RAW_CUSTOMERS, RAW_PLANS)]
    warehouse = f"{storage.new_run_dir(spark, 'star_clean')}/warehouse"
    star_clean.publish_clean_star(spark, *raw, warehouse)
    return star_clean.read_clean_star(spark, warehouse, "mart_revenue_summary")
