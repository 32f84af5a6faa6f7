"""Keyed streaming aggregates written as an exactly-once change log.

A streaming aggregation keeps one state per key in Spark's state store
(checkpointed with the stream's offsets).  In update mode each micro-batch
emits only the keys whose state it touched; foreachBatch writes them to
``<out>/changes/batch_id=<n>`` with an overwrite of that folder.  A batch that
is re-run after a failure carries the same id and the same input, so it
rewrites the same folder: nothing is lost or written twice, and the stream's
result does not depend on how rows fall into batches.

The current table is the newest logged version of every key.  Reading it is
an ordinary aggregate over the log (partial per map task), and the log can
be compacted by writing that result as a new base and starting a new log.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revmart.sources import storage
from revmart.sources.tables import LOADS_SCHEMA

BATCH_ID = "batch_id"
#: Column of logs whose rows don't replace each other by batch: of a key's rows, the one with the greatest version counts.
VERSION = "version"


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder read as a stream of typed load records.

    New Parquet files dropped into the folder are picked up in arrival
    order; max_files_per_trigger bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(LOADS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def changes_path(out_dir: str) -> str:
    """Folder of the per-batch change log."""
    return f"{out_dir.rstrip('/')}/changes"


def batch_path(out_dir: str, batch_id: int) -> str:
    """Folder of one batch's changes."""
    return f"{changes_path(out_dir)}/{BATCH_ID}={batch_id}"


def checkpoint_path(out_dir: str) -> str:
    """Folder of the stream's checkpoint."""
    return f"{out_dir.rstrip('/')}/_checkpoint"


def run_until_caught_up(
    stream: DataFrame,
    out_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    continuous: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Starts the stream with its checkpoint under out_dir.

    By default it processes everything available now (in as many batches as
    the source allows) and stops; with continuous=True it keeps running and
    the caller owns the returned query.  state_partitions sets how many
    partitions the stream's state is spread over; it is fixed when the
    checkpoint is created (later values are ignored on restart), and applies
    to this stream only, since a stream runs in its own copy of the session.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path(out_dir))
    )
    if not continuous:
        writer = writer.trigger(availableNow=True)
    conf = stream.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)
    if not continuous:
        query.awaitTermination()
    return query


def log_writer(out_dir: str, partition_by: Iterable[str] = ()) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing a batch's changed keys to its own folder."""
    parts = list(partition_by)

    def write(batch: DataFrame, batch_id: int) -> None:
        path = batch_path(out_dir, batch_id)
        writer = storage.for_partitioned_write(batch, parts).write.mode("overwrite")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)

    return write


def bases_path(out_dir: str) -> str:
    """Folder of the compacted base snapshots."""
    return f"{out_dir.rstrip('/')}/bases"


def _latest_base(spark: SparkSession, out_dir: str) -> int | None:
    """Batch id up to which the newest base snapshot is complete, if any."""
    done = [d for d in storage.list_dirs(spark, bases_path(out_dir)) if d.startswith("upto=")]
    marked = [int(d.split("=", 1)[1]) for d in done
              if storage.path_exists(spark, f"{bases_path(out_dir)}/{d}/_SUCCESS")]
    return max(marked) if marked else None


def read_log(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Logged changes still needed to rebuild the current table, with batch ids.

    That is the newest complete base snapshot (its rows carry the batch id it
    covers) plus every batch logged after it; older batches are not read.
    """
    path = changes_path(out_dir)
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    base_upto = _latest_base(spark, out_dir)
    parts = []
    if base_upto is not None:
        base = spark.read.schema(schema).parquet(f"{bases_path(out_dir)}/upto={base_upto}")
        parts.append(base.withColumn(BATCH_ID, F.lit(base_upto).cast("long")))
    if storage.list_dirs(spark, path):
        log = spark.read.schema(full).parquet(path)
        parts.append(log if base_upto is None else log.where(F.col(BATCH_ID) > base_upto))
    if not parts:
        return spark.createDataFrame([], full)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact(spark: SparkSession, out_dir: str, schema: T.StructType, keys: list[str]) -> int | None:
    """Writes the current table as a base snapshot so reads skip older batches.

    The snapshot covers every batch logged so far; it is written to a new
    folder and only counts once complete, so a failed compaction changes
    nothing.  No logged batch is removed.  Returns the batch id covered.
    """
    path = changes_path(out_dir)
    if not storage.list_dirs(spark, path):
        return None
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    upto = spark.read.schema(full).parquet(path).agg(F.max(BATCH_ID)).first()[0]
    if upto is None or upto == _latest_base(spark, out_dir):
        return upto
    current = latest_per_key(read_log(spark, out_dir, schema).where(F.col(BATCH_ID) <= upto), keys)
    current.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{bases_path(out_dir)}/upto={upto}")
    return upto


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Newest logged version of every key (NULL key parts equal): by the version column if there is one, else by batch."""
    values = [c for c in log.columns if c not in keys and c != BATCH_ID]
    newest = F.col(VERSION if VERSION in values else BATCH_ID)
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), newest).alias("v")).select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in values]
    )
