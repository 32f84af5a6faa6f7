"""Work tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from revmart.sources.storage import new_run_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Python workers get their rows in batches of about this many bytes, whatever the length of the texts."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, str(size))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def stored(df: DataFrame, name: str, compression: str | None = None, batch_bytes: int | None = None) -> DataFrame:
    """df written once as Parquet in the shared checkpoint folder and read back.

    It cuts the lineage: a lost executor costs a re-read, not the steps before, and a result that
    several steps use is computed once.  The files stay until the folder is cleaned.  With batch_bytes
    Python workers get their rows in batches of about that size.
    """
    path = new_run_dir(df.sparkSession, name)
    with batches_of(df.sparkSession, batch_bytes) if batch_bytes else nullcontext():
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
