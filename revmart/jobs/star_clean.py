"""The star built from clean rows only, and published only when all its assertions pass.

Layout under a warehouse folder, one version per run:

    versions/<name>/kept/<raw table>        the raw rows that the star is built from, one per id
    versions/<name>/set_aside/<raw table>   every other raw row, with the reason and its number of copies
    versions/<name>/star/<table>            the nine star tables and the quality report
    published/<n>-<name>                    names the version in force

All tables of a version take effect in one step.  When an assertion fails, the version before stays in force.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.functions.parsing import blank_to_null, parse_money, trim_ws
from revmart.functions.revenue import annual_price, is_annual
from revmart.jobs.star_build import store_star
from revmart.operators.checks import duplicate_keys, with_reference_flags
from revmart.plans import quality, star
from revmart.sources import published, storage
from revmart.sources.tables import RAW_CUSTOMERS, RAW_PLANS, RAW_SUBSCRIPTIONS

REPLACED = "another row of this id is newer"


class AssertionsFailed(RuntimeError):
    """The clean tables break an assertion and were not published."""


def _missing(column: str) -> Column:
    return blank_to_null(column).isNull()


def _problems(**found: Column) -> Column:
    """Name of the first problem that a row has, in words; NULL for a clean row."""
    return F.coalesce(*[F.when(where, F.lit(name.replace("_", " "))) for name, where in found.items()])


def _subscription_problem() -> Column:
    monthly = parse_money(blank_to_null("monthly_price_usd"))
    return _problems(
        no_id=_missing("id"),
        unknown_billing_cycle=~_missing("billing_cycle") & ~F.col("billing_cycle").isin(*quality.ACCEPTED_CYCLES),
        annual_without_price=is_annual("billing_cycle") & annual_price("annual_price_usd", monthly).isNull(),
        no_such_customer=~F.col("has_customer"),
        no_such_plan=~F.col("has_plan"),
    )


def judged(raw: DataFrame, problem: Column, references: dict[str, tuple[DataFrame, str]] | None = None) -> DataFrame:
    """The raw rows with a reason, which names what is wrong with a row and is NULL for a clean one.

    references adds flags for problem to read.
    """
    return with_reference_flags(raw, references or {}).select(*raw.columns, problem.alias("reason"))


def newest_rows(rows: DataFrame, key: str, changed: str) -> DataFrame:
    """Of the judged rows without a problem, the one per id that stays.

    That is the one with the greatest trimmed change time, ties to the greatest values in column order.  Only ids with
    several rows are compared; their rows are reduced before they are shuffled.
    """
    fields = [c for c in rows.columns if c != "reason"]
    newest = F.max(F.struct(trim_ws(changed).alias("changed_at"), F.struct(*fields).alias("row"))).alias("newest")
    clean, repeated = rows.where(F.col("reason").isNull()), _repeated(rows, key)
    several = clean.join(repeated, key, "left_semi").groupBy(F.col(key).alias("kept_key")).agg(newest)
    return clean.join(repeated, key, "left_anti").select(*fields).unionByName(several.select("newest.row.*"))


def other_rows(rows: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """The judged rows that don't stay, with their reason.

    Equal rows are set aside as one row with their number of copies, so a row that repeats very often costs no more
    than others.
    """
    fields, repeated = kept.columns, _repeated(rows, key)
    one = lambda copies: F.lit(copies).cast("long").alias("copies")
    poor = rows.where(F.col("reason").isNotNull()).select("*", one(1))
    several = rows.where(F.col("reason").isNull()).join(repeated, key, "left_semi").select("*", one(1))
    taken = kept.join(repeated, key, "left_semi").select("*", F.lit(None).cast("string").alias("reason"), one(-1))
    aside = poor.unionByName(several).unionByName(taken).groupBy(*fields, "reason").agg(F.sum("copies").alias("copies"))
    return aside.where(F.col("copies") > 0).select(*fields, "copies", F.coalesce("reason", F.lit(REPLACED)).alias("reason"))


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """Ids that several rows without a problem have."""
    return duplicate_keys(rows.where(F.col("reason").isNull()), [key]).select(key)


def revenue_by_tier(fct: DataFrame) -> DataFrame:
    """The monthly revenue summary without the plan category, so that each cell is a single row."""
    return star.mart_revenue_summary(fct.withColumn("plan_category", F.lit(None).cast("string"))).drop("plan_category")


def publish_clean_star(
    spark: SparkSession,
    raw_subscriptions: DataFrame,
    raw_customers: DataFrame,
    raw_plans: DataFrame,
    warehouse: str,
    loaded_at: dt.datetime | str | None = None,
) -> dict[str, DataFrame]:
    """Builds, checks and publishes the clean star; returns its tables."""
    name = uuid.uuid4().hex
    version = f"{warehouse.rstrip('/')}/versions/{name}"
    work = storage.new_run_dir(spark, "judged-rows")

    def divide(table: str, raw: DataFrame, key: str, changed: str, *judge) -> DataFrame:
        storage.replace_table(judged(raw, *judge), f"{work}/{table}")
        rows = spark.read.parquet(f"{work}/{table}")
        storage.replace_table(newest_rows(rows, key, changed), f"{version}/kept/{table}")
        kept = spark.read.parquet(f"{version}/kept/{table}")
        storage.replace_table(other_rows(rows, kept, key), f"{version}/set_aside/{table}")
        return kept

    customers = divide(RAW_CUSTOMERS, raw_customers, "customer_id", "created_at",
                       _problems(no_id=_missing("customer_id"), no_country=_missing("country_code")))
    plans = divide(RAW_PLANS, raw_plans, "plan_id", "created_at",
                   _problems(no_id=_missing("plan_id"), no_tier=_missing("plan_tier")))
    references = {"has_customer": (customers, "customer_id"), "has_plan": (plans, "plan_id")}
    subscriptions = divide(RAW_SUBSCRIPTIONS, raw_subscriptions, "id", "updated_at", _subscription_problem(), references)

    tables = store_star(spark, subscriptions, customers, plans, f"{version}/star", loaded_at, summarise=revenue_by_tier)
    storage.replace_table(quality.quality_report(tables), f"{version}/star/quality_report")
    failed = [r.check_name for r in spark.read.parquet(f"{version}/star/quality_report").where("NOT passed").collect()]
    if failed:
        raise AssertionsFailed(", ".join(sorted(failed)))
    published.put_in_force(spark, warehouse, name)
    return tables


def read_clean_star(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A star table of the version in force."""
    name = published.in_force(spark, warehouse)
    if name is None:
        raise FileNotFoundError(f"{warehouse} holds no published star")
    return spark.read.parquet(f"{warehouse.rstrip('/')}/versions/{name}/star/{table}")
