"""Reading the landing tables and naming the stored ones.

Landing tables are Parquet; the star side holds CSV exports read as text and
the vault side holds typed load records.  All paths are ordinary Spark URIs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SUBSCRIPTIONS = "raw_billing_subscriptions"
RAW_CUSTOMERS = "raw_customers"
RAW_PLANS = "raw_plans"
SUBSCRIPTION_LOADS = "raw_subscription_loads"
PLAN_CHANGE_LOADS = "raw_plan_change_loads"
PLAN_PRICES = "plan_price_list"
CUSTOMER_UPDATES = "customer_updates"

# Column lists of the three star exports, in file order.
RAW_SUBSCRIPTION_COLUMNS = [
    "id", "customer_id", "plan_id", "status", "billing_cycle", "monthly_price_usd",
    "annual_price_usd", "start_date", "cancelled_date", "trial_start_date", "trial_end_date",
    "created_at", "updated_at",
]
RAW_CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "country_code", "customer_segment", "industry", "created_at",
]
RAW_PLAN_COLUMNS = [
    "plan_id", "plan_name", "plan_tier", "plan_category", "base_monthly_price_usd",
    "base_annual_price_usd", "max_seats", "created_at",
]

LOADS_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("plan_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("billing_cycle", T.StringType()),
    T.StructField("annual_price_usd", T.DoubleType()),
    T.StructField("mrr_amount", T.DoubleType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("cancelled_date", T.DateType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("record_source", T.StringType()),
    T.StructField("load_dts", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


def table_path(base_dir: str, name: str) -> str:
    """Path of a landing table inside a folder of landing tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scans one Parquet landing table; filters and projections push down."""
    return spark.read.parquet(table_path(base_dir, name))


def landing_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Typed load records from literal rows (seeding a landing table by hand)."""
    return spark.createDataFrame(rows, LOADS_SCHEMA)
