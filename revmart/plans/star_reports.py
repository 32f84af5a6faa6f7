"""Reports and audits over the star tables.

Booking views (monthly MRR, MRR movement, trial share), roll-ups that
recompute non-additive averages from sums, and audits that list the rows
behind a failed assertion.  Each takes star DataFrames and returns one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.parsing import MONEY, is_blank, is_plain_decimal
from revmart.functions.revenue import CANCELLATION, START_EVENTS, TRIAL_CONVERSION, is_annual
from revmart.operators.checks import with_reference_flags
from revmart.operators.joins import left_join_dimension

SUM28 = "decimal(28,2)"


def _month_key(c: str = "event_date"):
    return F.date_format(F.col(c), "yyyy-MM")


def mart_mrr(fct: DataFrame) -> DataFrame:
    """Booked MRR by month, plan and country, with MRR x 12 beside booked ARR."""
    starts = fct.where(F.col("event_type").isin(*START_EVENTS))
    agg = starts.groupBy(_month_key().alias("month_key"), "plan_id", "country_code").agg(
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.coalesce(F.sum("mrr_amount"), F.lit(0)).cast(SUM28).alias("total_mrr_usd"),
        F.sum(F.coalesce(F.col("arr_amount"), F.lit(0).cast(MONEY))).cast(SUM28).alias("booked_arr_usd"),
    )
    return agg.select(
        "month_key", "plan_id", "country_code", "subscriptions", "total_mrr_usd",
        (F.col("total_mrr_usd") * F.lit(12)).cast(SUM28).alias("arr_from_mrr_usd"),
        "booked_arr_usd",
    )


def mrr_bridge_monthly(fct: DataFrame) -> DataFrame:
    """New, churned and net MRR per month of the event date."""
    is_start = F.col("event_type").isin(*START_EVENTS)
    is_cancel = F.col("event_type") == CANCELLATION
    agg = fct.where(F.col("event_date").isNotNull()).groupBy(_month_key().alias("month_key")).agg(
        F.count_if(is_start).alias("new_events"),
        F.count_if(is_cancel).alias("cancellations"),
        F.coalesce(F.sum(F.when(is_start, F.col("mrr_delta"))), F.lit(0)).cast(SUM28).alias("new_mrr_usd"),
        F.coalesce(-F.sum(F.when(is_cancel, F.col("mrr_delta"))), F.lit(0)).cast(SUM28).alias("churned_mrr_usd"),
    )
    return agg.select(
        "month_key", "new_events", "cancellations", "new_mrr_usd", "churned_mrr_usd",
        (F.col("new_mrr_usd") - F.col("churned_mrr_usd")).cast(SUM28).alias("net_mrr_usd"),
    )


def trial_conversion_monthly(fct: DataFrame) -> DataFrame:
    """Share of each month's distinct starting subscriptions that came through a trial.

    Rows are first reduced per (month, id), with NULL ids as their own
    group so a month of only unidentified starts still appears, then
    counted per month: two distinct counts from one pass, no row expansion.
    """
    starts = fct.where(F.col("event_type").isin(*START_EVENTS) & F.col("event_date").isNotNull())
    per_id = starts.groupBy(_month_key().alias("month_key"), "subscription_id").agg(
        F.max((F.col("event_type") == TRIAL_CONVERSION).cast("int")).alias("trial")
    )
    known = F.col("subscription_id").isNotNull()
    agg = per_id.groupBy("month_key").agg(
        F.count_if(known).alias("starts"),
        F.count_if(known & (F.col("trial") == 1)).alias("trial_conversions"),
    )
    return agg.select(
        "month_key", "starts", "trial_conversions",
        F.when(F.col("starts") > 0, F.col("trial_conversions") / F.col("starts")).cast("double").alias("trial_share"),
    )


def mart_arr_yearly_rollup(mart_arr: DataFrame) -> DataFrame:
    """ARR mart per year; the average is recomputed from sums, never averaged."""
    agg = mart_arr.groupBy("year_key").agg(
        F.sum("active_subscription_count").cast("bigint").alias("subscription_count"),
        F.sum("total_arr_usd").cast(SUM28).alias("total_arr_usd"),
    )
    return agg.select(
        "year_key", "subscription_count", "total_arr_usd",
        F.round(F.try_divide(F.col("total_arr_usd"), F.col("subscription_count")), 2)
        .cast(SUM28).alias("avg_arr_per_subscription_usd"),
    )


def dim_subscriptions_with_country(dim_subs: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Subscription dimension with each row's country taken from its customer."""
    customers = dim_cust.select("customer_id", F.col("country_code").alias("customer_country"))
    j = left_join_dimension(dim_subs.drop("country_code"), customers, ["customer_id"])
    return j.select(*[c for c in dim_subs.columns if c != "country_code"],
                    F.col("customer_country").alias("country_code"))


def cancelled_without_date(stg: DataFrame) -> DataFrame:
    """Staged rows marked exactly 'cancelled' that have no usable cancellation date."""
    return stg.where((F.col("status") == "cancelled") & F.col("cancelled_date").isNull()).select(
        "subscription_id", "customer_id", "plan_id", "status", "start_date"
    )


def check_arr_amount(fct: DataFrame, stg: DataFrame) -> DataFrame:
    """Annual fact rows whose ARR differs from a staged annual price of the same id."""
    facts = fct.where(is_annual("billing_cycle") & F.col("subscription_id").isNotNull()).select(
        "event_id", "subscription_id", "event_type", "arr_amount"
    )
    prices = stg.where(F.col("subscription_id").isNotNull()).select("subscription_id", "annual_price_usd")
    return facts.join(prices, "subscription_id").where(
        ~F.col("arr_amount").eqNullSafe(F.col("annual_price_usd"))
    ).select("event_id", "subscription_id", "event_type", "arr_amount", "annual_price_usd")


def fact_orphan_references(fct: DataFrame, dim_cust: DataFrame, dim_plan: DataFrame) -> DataFrame:
    """One row per fact row and missing customer or plan reference.

    Both references are flagged in one pass over the fact (left joins to the
    distinct dimension keys), then each missing one becomes an output row.
    """
    cols = ["event_id", "subscription_id", "customer_id", "plan_id"]
    flagged = with_reference_flags(fct.select(*cols), {
        "has_customer": (dim_cust, "customer_id"), "has_plan": (dim_plan, "plan_id"),
    })
    missing = F.filter(F.array(
        F.when(~F.col("has_customer"), F.lit("customer")), F.when(~F.col("has_plan"), F.lit("plan")),
    ), lambda m: m.isNotNull())
    return flagged.select(*cols, F.explode(missing).alias("missing_ref"))


PRICE_FIELDS = ["monthly_price_usd", "annual_price_usd"]


def invalid_price_rows(raw: DataFrame) -> DataFrame:
    """Raw price fields that hold text but not a plain decimal number."""
    entries = [
        F.when(
            ~is_blank(F.col(f)) & ~is_plain_decimal(F.col(f)),
            F.struct(F.lit(f).alias("field_name"), F.col(f).alias("raw_value")),
        )
        for f in PRICE_FIELDS
    ]
    sid = F.when(F.col("id") != "", F.col("id")).alias("subscription_id")
    return raw.select(sid, F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))


def raw_text_profile(raw: DataFrame) -> DataFrame:
    """Blanks, NULLs, distinct values and longest value of every text column.

    Columns are unpivoted to (column_name, value) and counted per value first,
    so the distinct count is a plain count of groups and a frequent value
    (such as a blank) is collapsed map-side.  An empty table still gives a
    row for each column.
    """
    names = raw.columns
    cells = raw.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("value")) for n in names
    ])))
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & is_blank(F.col("value")), F.col("n"))), F.lit(0))
        .cast("bigint").alias("blank_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )
    columns = raw.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("column_name"))
    return columns.join(prof, "column_name", "left").na.fill(0, ["total_rows", "blank_rows", "null_rows", "distinct_values"])


def dimension_duplicate_keys(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated keys of each dimension with row and distinct-version counts.

    Rows are first counted per complete row, then per key, so exact repeats
    collapse before the key-level count and NULLs compare equal.
    """
    parts = []
    for table, (df, key) in dims.items():
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy(key).agg(
            F.sum("n").cast("bigint").alias("key_rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
        ).where(F.col("key_rows") > 1)
        parts.append(per_key.select(F.lit(table).alias("table_name"),
                                    F.col(key).cast("string").alias("key_value"),
                                    "key_rows", "distinct_versions"))
    return reduce(DataFrame.unionByName, parts)


def summary_grain_conflicts(summary: DataFrame) -> DataFrame:
    """Summary cells split into several rows on the five-column grain."""
    grain = ["year_key", "month_key", "plan_tier", "country_code", "customer_segment"]
    return summary.groupBy(*grain).agg(F.count(F.lit(1)).alias("summary_rows")).where(F.col("summary_rows") > 1)


def approx_revenue_summary(fct: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The revenue summary with HyperLogLog++ distinct counts (exact sums).

    The estimate keeps a fixed-size sketch per group instead of shuffling
    every (group, subscription) pair, which matters when groups are large.
    """
    starts = fct.where(F.col("event_type").isin(*START_EVENTS))
    return starts.groupBy(
        F.date_format("event_date", "yyyy").alias("year_key"),
        _month_key().alias("month_key"),
        "plan_tier", "plan_category", "country_code", "customer_segment",
    ).agg(
        F.approx_count_distinct("subscription_id", rsd).cast("bigint").alias("active_subscriptions"),
        F.sum("mrr_amount").cast(MONEY).alias("total_mrr_usd"),
        F.sum(F.coalesce(F.col("arr_amount"), F.lit(0).cast(MONEY))).cast(MONEY).alias("total_arr_usd"),
    )


def arr_percentiles_by_plan(dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of annual price per plan.

    percentile_approx keeps a bounded summary per group; with the default
    accuracy the rank error is at most n / 10000.
    """
    annual = dim.where(is_annual("billing_cycle") & F.col("annual_price_usd").isNotNull())
    return annual.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("annual_rows"),
        F.percentile_approx("annual_price_usd", 0.5, accuracy).cast(MONEY).alias("p50_arr_usd"),
        F.percentile_approx("annual_price_usd", 0.9, accuracy).cast(MONEY).alias("p90_arr_usd"),
    )


def mrr_churn_by_segment(fct: DataFrame) -> DataFrame:
    """Churned MRR and ARR per month of cancellation, customer segment and plan tier."""
    cancels = fct.where((F.col("event_type") == CANCELLATION) & F.col("event_date").isNotNull())
    return cancels.groupBy(_month_key().alias("month_key"), "customer_segment", "plan_tier").agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.coalesce(-F.sum("mrr_delta"), F.lit(0)).cast(SUM28).alias("churned_mrr_usd"),
        F.coalesce(F.sum("arr_amount"), F.lit(0)).cast(SUM28).alias("churned_arr_usd"),
    )
