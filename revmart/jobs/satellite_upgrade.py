"""A stored satellite whose columns can grow without rewriting its history.

A table is a folder with ``rows/`` by load month and ``definition/``, which holds one empty Parquet table per version
of the columns.  Adding columns writes a new definition only.  Files from before lack the columns and read as NULL there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmart.functions.revenue import hash_diff
from revmart.jobs.vault_store import BATCH_COL, SAT_SCHEMA
from revmart.plans import vault
from revmart.sources import storage

MONTH_COL = "load_month"
KEYS = [MONTH_COL, "subscription_hk", "load_dts"]  # the month follows from the load time and spares other months' files
BILLING_COLUMNS = [SAT_SCHEMA["billing_cycle"], SAT_SCHEMA["annual_price_usd"]]
STATUS_SCHEMA = T.StructType([f for f in SAT_SCHEMA if f.name != BATCH_COL and f not in BILLING_COLUMNS])


class GrowingSatellite:
    """Insert-only status history by hash key and load time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.rows, self.definition = spark, f"{path.rstrip('/')}/rows", f"{path.rstrip('/')}/definition"

    def ensure(self, schema: T.StructType) -> GrowingSatellite:
        """Creates the empty table if it is missing."""
        if storage.latest_version(self.spark, self.definition) is None:
            storage.write_version(self.spark.createDataFrame([], schema), self.definition)
        storage.ensure_table(self.spark, self.rows, schema, [MONTH_COL])
        return self

    @property
    def schema(self) -> T.StructType:
        return self.spark.read.parquet(storage.latest_version(self.spark, self.definition)).schema

    def add_columns(self, columns: list[T.StructField]) -> None:
        """Adds those columns that the table lacks; stored rows keep their values and have NULL there."""
        known = self.schema
        new = [f for f in columns if f.name not in known.names]
        if new:
            storage.write_version(self.spark.createDataFrame([], T.StructType([*known.fields, *new])), self.definition)

    def load(self, rows: DataFrame) -> None:
        """Adds the rows whose hash key and load time aren't stored yet; a NULL load time never counts as stored."""
        schema = self.schema
        typed = rows.withColumn(MONTH_COL, storage.month_of("load_dts")).select(*schema.names)
        storage.insert_missing(self.spark, self.rows, typed, KEYS, [MONTH_COL], schema)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.rows).drop(MONTH_COL)


def upgrade_satellite(spark: SparkSession, landing: DataFrame, path: str, cutoff: str) -> DataFrame:
    """Loads what landed before cutoff without billing columns, adds these, and loads the rest with them."""
    early = F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    satellite = lambda loads: vault.satellite_rows(vault.vault_staging(loads))
    table = GrowingSatellite(spark, path).ensure(STATUS_SCHEMA)
    table.load(satellite(landing.where(early)).withColumn("hash_diff", hash_diff("status", "mrr_amount")))
    table.add_columns(BILLING_COLUMNS)
    table.load(satellite(landing.where(~early)))
    return table.read().select(*vault.SAT_COLUMNS)
