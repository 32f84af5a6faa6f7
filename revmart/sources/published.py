"""Typed tables that are replaced as a whole, in one step.

A table is a folder:

    definition/            an empty Parquet table that holds the column types; written once
    versions/<name>/       complete sets of rows, each written once and never changed
    published/<n>-<name>   empty files; the one with the highest number names the version in force

A replacement writes a new version first and then creates its ``published`` file.  Creating a file is a
single step on every store, so readers find the old rows or the new ones, and never a mixture.  When
a write fails, no file is created and the old version stays in force.  A reader keeps the version that it
opened, whatever is published later.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmart.sources import storage


def in_force(spark: SparkSession, path: str) -> str | None:
    """Name of the version that readers of a folder follow."""
    last = max(storage.list_files(spark, f"{path.rstrip('/')}/published"), default=None)
    return last and last.split("-")[1]


def put_in_force(spark: SparkSession, path: str, name: str) -> None:
    """Makes readers follow a complete version from now on."""
    markers = f"{path.rstrip('/')}/published"
    last = max(storage.list_files(spark, markers), default="0-")
    storage.write_marker(spark, f"{markers}/{int(last.split('-')[0]) + 1:012d}-{name}")


class PublishedTable:
    """A table whose definition outlives every reload of its rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def ensure(self, schema: T.StructType, partition_by: Iterable[str] = ()) -> PublishedTable:
        """Creates the empty table if it is missing; an existing one keeps its definition and rows."""
        if not storage.path_exists(self.spark, f"{self.path}/definition/_SUCCESS"):
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.path}/definition")
        if in_force(self.spark, self.path) is None:
            self.replace(self.spark.createDataFrame([], self.schema), partition_by)
        return self

    @property
    def schema(self) -> T.StructType:
        return self.spark.read.parquet(f"{self.path}/definition").schema

    def replace(self, rows: DataFrame, partition_by: Iterable[str] = ()) -> None:
        """Puts rows, cast to the table's types by column name, in the place of all earlier ones."""
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        name = uuid.uuid4().hex
        storage.replace_table(typed, f"{self.path}/versions/{name}", partition_by)
        put_in_force(self.spark, self.path, name)

    def read(self) -> DataFrame:
        """The rows in force now."""
        name = in_force(self.spark, self.path)
        if name is None:
            raise FileNotFoundError(f"{self.path} holds no published table")
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/versions/{name}")
