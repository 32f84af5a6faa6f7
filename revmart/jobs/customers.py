"""Stored type-1 maintenance of the customer dimension.

Each application of the change feed writes the merged dimension as a new
version folder beside the earlier ones; readers take the newest complete
version.  Nothing is deleted, so a failed run leaves the previous version in
place and every customer stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revmart.plans.customers import scd1_merge
from revmart.sources import storage


def apply_customer_changes(spark: SparkSession, dim: DataFrame, updates: DataFrame, base: str) -> DataFrame:
    """Merges the feed into the dimension, stores it as a new version and returns it."""
    path = storage.write_version(scd1_merge(dim, updates), base)
    return spark.read.parquet(path)


def current_customers(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest stored version of the dimension, if any."""
    path = storage.latest_version(spark, base)
    return spark.read.parquet(path) if path else None
