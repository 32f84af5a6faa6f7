"""Star model: staging, dimensions, the subscription event fact and two marts.

Each builder takes and returns DataFrames, so Catalyst sees the whole chain
from the raw scan to a mart as one plan: only the columns a mart needs are
read, and filters reach the scan.

Blank handling.  Exports write a missing value as ''.  By default ('blank as
NULL') staging turns '' into NULL and parses dates strictly.  With
``blank_as_null=False`` the job reproduces the historical event fact in which
'' counted as a present value: dates stay text, every subscription looks like
a trial conversion and every one gets a cancellation.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.parsing import (
    MONEY,
    blank_to_null,
    parse_date,
    parse_int,
    parse_money,
    parse_timestamp,
)
from revmart.functions.revenue import (
    CANCELLATION,
    NEW_SUBSCRIPTION,
    START_EVENTS,
    TRIAL_CONVERSION,
    annual_price,
    arr,
    is_annual,
    mrr,
)
from revmart.operators.joins import left_join_dimension

DATE_COLUMNS = ["start_date", "cancelled_date", "trial_start_date", "trial_end_date"]

#: Parts that the rows with a blank id are dealt into where a blank id counts as a value.
BLANK_ID_PARTS = 256


def loaded_at_literal(loaded_at: dt.datetime | str | None = None) -> Column:
    """One run-wide load time as timestamp_ntz (now, in UTC, when omitted)."""
    if loaded_at is None:
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    if isinstance(loaded_at, dt.datetime):
        loaded_at = loaded_at.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(loaded_at).cast("timestamp_ntz")


def _text(c: str, blank_as_null: bool) -> Column:
    return blank_to_null(c) if blank_as_null else F.col(c)


def stg_billing_subscriptions(
    raw: DataFrame, loaded_at: dt.datetime | str | None = None, blank_as_null: bool = True
) -> DataFrame:
    """Typed subscription rows; repeated rows and ids stay.

    The annual price falls back to monthly x 12 when its field is blank or
    white space, for every billing cycle.  With ``blank_as_null=False`` a
    blank monthly price reads as 0.00 and the four dates stay raw text.
    """
    if blank_as_null:
        monthly = parse_money(blank_to_null("monthly_price_usd"))
        dates = [parse_date(blank_to_null(c)).alias(c) for c in DATE_COLUMNS]
    else:
        m = F.col("monthly_price_usd")
        monthly = F.when(m == F.lit(""), F.lit(0).cast(MONEY)).otherwise(parse_money(m))
        dates = [F.col(c) for c in DATE_COLUMNS]
    return raw.select(
        _text("id", blank_as_null).alias("subscription_id"),
        *[_text(c, blank_as_null).alias(c) for c in ("customer_id", "plan_id", "status", "billing_cycle")],
        monthly.alias("monthly_price_usd"),
        annual_price("annual_price_usd", monthly).alias("annual_price_usd"),
        *dates,
        loaded_at_literal(loaded_at).alias("loaded_at"),
    )


def stg_customers(
    raw: DataFrame, loaded_at: dt.datetime | str | None = None, blank_as_null: bool = True
) -> DataFrame:
    """Customer rows as given ('' as NULL), creation time parsed, load time added."""
    created = parse_timestamp(blank_to_null("created_at")) if blank_as_null else F.col("created_at")
    return raw.select(
        *[_text(c, blank_as_null).alias(c)
          for c in ("customer_id", "customer_name", "country_code", "customer_segment", "industry")],
        created.alias("created_at"),
        loaded_at_literal(loaded_at).alias("loaded_at"),
    )


def stg_plans(
    raw: DataFrame, loaded_at: dt.datetime | str | None = None, blank_as_null: bool = True
) -> DataFrame:
    """Plan rows with list prices and seat counts parsed ('unlimited' is NULL)."""
    created = parse_timestamp(blank_to_null("created_at")) if blank_as_null else F.col("created_at")
    return raw.select(
        *[_text(c, blank_as_null).alias(c) for c in ("plan_id", "plan_name", "plan_tier", "plan_category")],
        parse_money(blank_to_null("base_monthly_price_usd")).alias("base_monthly_price_usd"),
        parse_money(blank_to_null("base_annual_price_usd")).alias("base_annual_price_usd"),
        parse_int(blank_to_null("max_seats")).alias("max_seats"),
        created.alias("created_at"),
        loaded_at_literal(loaded_at).alias("loaded_at"),
    )


def dim_subscriptions(stg: DataFrame) -> DataFrame:
    """One row per staged row with MRR and ARR; country is filled later."""
    return stg.select(
        "subscription_id", "customer_id", "plan_id", "status", "billing_cycle",
        arr("billing_cycle", "annual_price_usd").alias("annual_price_usd"),
        mrr("billing_cycle", "annual_price_usd", "monthly_price_usd").alias("mrr_amount"),
        "start_date", "cancelled_date",
        F.lit(None).cast("string").alias("country_code"),
    )


def dim_customers(stg: DataFrame) -> DataFrame:
    """Type-1 customer dimension rebuilt in full from staging."""
    return stg.drop("loaded_at")


def dim_plans(stg: DataFrame) -> DataFrame:
    """Plan dimension: names, tier, category and list prices."""
    return stg.drop("max_seats", "created_at", "loaded_at")


def _subscription_fanout(dim_subs: DataFrame) -> DataFrame:
    """Subscription ids whose dimension join does more than attach NULL.

    Joining staged rows to the subscription dimension multiplies a row by the
    number of dimension rows with its id and brings the dimension's country.
    For an id with a single dimension row and no country that join is a
    no-op, so only the other ids are kept: (subscription_id, dim_country,
    copies).  The result is small (repeated ids only), reads one or two
    columns of the dimension, and the per-id window sees one row per
    (id, country), never a raw row.
    """
    groups = (
        dim_subs.where(F.col("subscription_id").isNotNull())
        .groupBy("subscription_id", F.col("country_code").alias("dim_country"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_id = Window.partitionBy("subscription_id")
    return (
        groups.withColumn("id_rows", F.sum("copies").over(per_id))
        .withColumn("with_country", F.count("dim_country").over(per_id))
        .where((F.col("id_rows") > 1) | (F.col("with_country") > 0))
        .select("subscription_id", "dim_country", "copies")
    )


def fct_subscription_events(
    stg: DataFrame,
    dim_subs: DataFrame,
    dim_cust: DataFrame,
    dim_plan: DataFrame,
    blank_ids: bool = False,
) -> DataFrame:
    """Start and cancellation events enriched with customer and plan attributes.

    Every staged row is joined to all dimension rows with equal keys (repeated
    keys multiply rows; NULL keys never match).  The staged rows are scanned
    and joined once, and each joined row emits one or two events through a
    generator instead of a union of two join trees.

    With blank_ids, rows may share the id ''.  Each of them matches all of them, so they are dealt into parts
    that meet the same dimension rows, and many tasks make their events.
    """
    fanout, keys, staged = _subscription_fanout(dim_subs), ["subscription_id"], stg
    if blank_ids:
        keys, blank = ["subscription_id", "part"], F.col("subscription_id") == F.lit("")
        part = F.when(blank, F.pmod(F.xxhash64(*stg.columns), F.lit(BLANK_ID_PARTS)).cast("int")).otherwise(F.lit(0))
        parts = F.when(blank, F.sequence(F.lit(0), F.lit(BLANK_ID_PARTS - 1))).otherwise(F.array(F.lit(0)))
        staged, fanout = stg.withColumn("part", part), fanout.withColumn("part", F.explode(parts))
    rows = staged.join(fanout, keys, "left").select(
        *stg.columns,
        F.col("dim_country"),
        F.coalesce(F.col("copies"), F.lit(1)).alias("copies"),
    )
    rows = left_join_dimension(
        rows,
        dim_cust.select("customer_id", F.col("country_code").alias("customer_country"), "customer_segment"),
        ["customer_id"],
    )
    rows = left_join_dimension(
        rows, dim_plan.select("plan_id", "plan_tier", "plan_category"), ["plan_id"],
    )

    sid = F.col("subscription_id")
    mrr_amount = mrr("billing_cycle", "annual_price_usd", "monthly_price_usd")
    start = F.struct(
        F.concat(sid, F.lit("_new")).alias("event_id"),
        F.col("start_date").alias("event_date"),
        F.when(F.col("trial_end_date").isNotNull(), F.lit(TRIAL_CONVERSION))
        .otherwise(F.lit(NEW_SUBSCRIPTION)).alias("event_type"),
        F.col("mrr_amount").alias("mrr_delta"),
    )
    cancel = F.when(
        F.col("cancelled_date").isNotNull(),
        F.struct(
            F.concat(sid, F.lit("_cancel")).alias("event_id"),
            F.col("cancelled_date").alias("event_date"),
            F.lit(CANCELLATION).alias("event_type"),
            (-F.col("mrr_amount")).cast(MONEY).alias("mrr_delta"),
        ),
    )
    events = F.filter(F.array(start, cancel), lambda e: e.isNotNull())
    events = rows.withColumn("mrr_amount", mrr_amount).select("*", F.inline(events)).select(
        "event_id", "subscription_id", "customer_id", "plan_id", "event_date", "event_type",
        "billing_cycle", "mrr_amount",
        arr("billing_cycle", "annual_price_usd").alias("arr_amount"),
        "mrr_delta",
        F.coalesce(F.col("customer_country"), F.col("dim_country")).alias("country_code"),
        "customer_segment", "plan_tier", "plan_category", "copies",
    )
    # Finished events are repeated last, by a list of numbers, so a very frequent id costs little work and memory per row.
    return events.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies", "col")


def _year_key(c: str = "event_date") -> Column:
    return F.date_format(F.col(c), "yyyy")


def mart_arr(fct: DataFrame) -> DataFrame:
    """ARR booked by start year, plan and country (bookings, not a snapshot)."""
    booked = fct.where(
        is_annual("billing_cycle")
        & F.col("event_type").isin(*START_EVENTS)
        & F.col("arr_amount").isNotNull()
    )
    agg = booked.groupBy(
        _year_key().alias("year_key"), "plan_id", "country_code"
    ).agg(
        F.count_distinct("subscription_id").alias("active_subscription_count"),
        F.sum("arr_amount").alias("total_arr"),
    )
    return agg.select(
        "year_key", "plan_id", "country_code", "active_subscription_count",
        F.col("total_arr").cast(MONEY).alias("total_arr_usd"),
        F.round(F.try_divide(F.col("total_arr"), F.col("active_subscription_count")), 2)
        .cast(MONEY).alias("avg_arr_per_subscription_usd"),
        F.make_date(F.col("year_key").cast("int"), F.lit(12), F.lit(31)).alias("snapshot_date"),
    )


def mart_revenue_summary(fct: DataFrame) -> DataFrame:
    """Monthly MRR and ARR booked by tier, category, country and segment."""
    starts = fct.where(F.col("event_type").isin(*START_EVENTS))
    return (
        starts.groupBy(
            _year_key().alias("year_key"),
            F.date_format("event_date", "yyyy-MM").alias("month_key"),
            "plan_tier", "plan_category", "country_code", "customer_segment",
        )
        .agg(
            F.count_distinct("subscription_id").alias("active_subscriptions"),
            F.sum("mrr_amount").cast(MONEY).alias("total_mrr_usd"),
            F.sum(F.coalesce(F.col("arr_amount"), F.lit(0).cast(MONEY))).cast(MONEY).alias("total_arr_usd"),
        )
    )


class StarModel:
    """The nine star tables over three raw DataFrames, built lazily.

    Attributes are DataFrames sharing one plan, each defined on first use,
    so a report that needs only a dimension never plans (or size-checks)
    the fact.  Nothing runs until a caller writes or collects a table.
    """

    TABLES = (
        "stg_billing_subscriptions", "stg_customers", "stg_plans", "dim_subscriptions",
        "dim_customers", "dim_plans", "fct_subscription_events", "mart_arr", "mart_revenue_summary",
    )

    def __init__(
        self,
        raw_subscriptions: DataFrame,
        raw_customers: DataFrame,
        raw_plans: DataFrame,
        loaded_at: dt.datetime | str | None = None,
        blank_as_null: bool = True,
    ) -> None:
        if loaded_at is None:
            loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self._raw = (raw_subscriptions, raw_customers, raw_plans)
        self._loaded_at = loaded_at
        self._blank_as_null = blank_as_null

    @cached_property
    def stg_billing_subscriptions(self) -> DataFrame:
        return stg_billing_subscriptions(self._raw[0], self._loaded_at, self._blank_as_null)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return stg_customers(self._raw[1], self._loaded_at, self._blank_as_null)

    @cached_property
    def stg_plans(self) -> DataFrame:
        return stg_plans(self._raw[2], self._loaded_at, self._blank_as_null)

    @cached_property
    def dim_subscriptions(self) -> DataFrame:
        return dim_subscriptions(self.stg_billing_subscriptions)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(self.stg_customers)

    @cached_property
    def dim_plans(self) -> DataFrame:
        return dim_plans(self.stg_plans)

    @cached_property
    def fct_subscription_events(self) -> DataFrame:
        return fct_subscription_events(
            self.stg_billing_subscriptions, self.dim_subscriptions, self.dim_customers, self.dim_plans,
            blank_ids=not self._blank_as_null,
        )

    @cached_property
    def mart_arr(self) -> DataFrame:
        return mart_arr(self.fct_subscription_events)

    @cached_property
    def mart_revenue_summary(self) -> DataFrame:
        return mart_revenue_summary(self.fct_subscription_events)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.TABLES}
