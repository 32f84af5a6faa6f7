"""Stored tables: shared work folders, CSV text, replaces, versions and merges.

Tables are Parquet folders addressed by path (any Spark URI).  Without a
transactional table format, merges are written so that each step is either
an append of new files or an overwrite of whole partitions that were first
staged elsewhere, and every step can be repeated after a failure without
changing its result.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class EmptyInputError(ValueError):
    """An input file held a header but no data rows."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    Work tables and stream checkpoints live there so that any executor can
    read them after another one is lost.  The setting is read from the
    session; a job never invents a machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A single-machine session (tests, a laptop) has no cluster folder;
        # only there do we pick our own, and only when none is set.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revmart-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/revmart-work/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of path, sorted; [] when path is missing."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in path; [] when path is missing."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()]


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Creates a folder, such as a namespace of tables, if it is missing."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Creates a small marker file (progress records for resumable jobs)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


# CSV dialect of the billing exports: header row, fields quoted with '"',
# quotes doubled inside values, CRLF line ends, no trimming, '' kept apart
# from NULL on read.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "encoding": "UTF-8",
}


def read_csv_text(spark: SparkSession, path: str, columns: list[str], require_rows: bool = True, line_breaks: bool = True) -> DataFrame:
    """Reads headed CSV with a fixed column list, every column as text.

    A blank field reads as '' (the exports never hold NULL).  With
    require_rows, a file holding only a header is rejected.  One task reads a whole
    file, as fields may hold line breaks; where none does, line_breaks=False lets many tasks share a large file.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", line_breaks).schema(schema).csv(path)
    df = df.na.fill("", subset=columns)
    if require_rows and df.isEmpty():
        raise EmptyInputError(f"{path} has no data rows")
    return df


def export_csv(df: DataFrame, path: str) -> None:
    """Writes headed CSV (a folder of part files); NULL and '' both print empty."""
    text = df.select(*[
        (F.col(c).cast("string") if not isinstance(t, T.StringType) else F.col(c)).alias(c)
        for c, t in ((f.name, f.dataType) for f in df.schema.fields)
    ])
    opts = dict(CSV_WRITE_OPTIONS, emptyValue="")
    text.write.mode("overwrite").options(**opts).csv(path)


def write_csv_text(df: DataFrame, path: str) -> None:
    """Writes text columns as headed CSV that reads back exactly ('' stays '')."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def for_partitioned_write(df: DataFrame, partition_by: Iterable[str]) -> DataFrame:
    """Groups rows by the partition columns before a partitioned write.

    The rebalance hint lets adaptive execution coalesce small partitions and
    split a hot one, so each folder gets a few well-sized files instead of
    one small file per task, and no single task writes a huge month.
    """
    cols = list(partition_by)
    return df.hint("rebalance", *cols) if cols else df


# Stored tables hold hashes as hex text, which the default codec keeps at nearly full length; this one halves it.
COMPRESSION = "zstd"


def write_rows(df: DataFrame, path: str, partition_by: Iterable[str] = (), mode: str = "append") -> None:
    """Writes rows as they are laid out, in folders by the partition columns if there are any."""
    df.write.mode(mode).option("compression", COMPRESSION).parquet(path, partitionBy=list(partition_by) or None)


def replace_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Rebuilds a table from a query, replacing earlier contents."""
    write_rows(for_partitioned_write(df, partition_by), path, partition_by, "overwrite")


def reload_table(df: DataFrame, path: str, schema: T.StructType, partition_by: Iterable[str] = ()) -> None:
    """Replaces all rows of a table while keeping its declared column types.

    The new rows are cast to the table's schema by column name, so a reload
    never changes the table definition.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    replace_table(typed, path, partition_by)


def month_of(c: "F.Column | str") -> F.Column:
    """Calendar month of a date or timestamp as yyyymm (an integer partition value)."""
    return (F.year(c) * F.lit(100) + F.month(c)).cast("int")


def write_by_month(df: DataFrame, path: str, time_col: str, month_col: str, mode: str = "append") -> None:
    """Stores rows in folders by the calendar month of time_col (NULL in its own folder)."""
    out = df.withColumn(month_col, month_of(time_col))
    for_partitioned_write(out, [month_col]).write.mode(mode).partitionBy(month_col).parquet(path)


def stored_months(spark: SparkSession, path: str, month_col: str) -> list[int]:
    """Months that a table stored by month has folders for (rows without a month aside)."""
    values = [name.removeprefix(f"{month_col}=") for name in list_dirs(spark, path)]
    return [int(v) for v in values if v.isdecimal()]


def replace_months(df: DataFrame, path: str, month_col: str) -> None:
    """Replaces the months that df has rows of, and leaves the other months' files alone."""
    (for_partitioned_write(df, [month_col]).write.mode("overwrite").option("compression", COMPRESSION)
     .option("partitionOverwriteMode", "dynamic").partitionBy(month_col).parquet(path))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: Iterable[str] = ()) -> None:
    """Creates an empty typed table when none exists (namespaces are folders)."""
    if path_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a stored Parquet table, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_version(df: DataFrame, base: str) -> str:
    """Writes df as a new version folder under base and returns its path.

    Earlier versions are kept, so a rebuild never deletes rows anyone reads.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{base.rstrip('/')}/version={stamp}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest complete version folder under base, if any.

    A version whose write never finished has no _SUCCESS marker and is passed over.
    """
    for name in reversed(list_dirs(spark, base)):
        path = f"{base.rstrip('/')}/{name}"
        if name.startswith("version=") and path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def existing_keys(
    target: DataFrame, source: DataFrame, keys: list[str]
) -> DataFrame:
    """Keys of the source that the target already holds (SQL equality).

    Where Spark knows the source's distinct keys to be few it broadcasts them,
    and the target is only scanned (key columns) and filtered.
    """
    not_null = F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    batch_keys = source.select(*keys).where(not_null).distinct()
    return target.select(*keys).where(not_null).join(batch_keys, keys, "left_semi")


def without_stored_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key the target lacks; with a target that has no rows nothing is compared."""
    return source if target.isEmpty() else source.join(existing_keys(target, source, keys), keys, "left_anti")


def insert_missing(
    spark: SparkSession,
    target_path: str,
    source: DataFrame,
    keys: list[str],
    partition_by: Iterable[str] = (),
    target_schema: T.StructType | None = None,
) -> None:
    """Insert-only merge: appends source rows whose key the target lacks.

    Key equality is SQL equality, so a NULL key part never matches and such
    rows are appended on every run.  Repeating a run after it committed adds
    nothing else; a run that failed before its commit left no files.
    """
    target = read_stored(spark, target_path, target_schema)
    write_rows(for_partitioned_write(without_stored_keys(target, source, keys), partition_by), target_path, partition_by)


# Most partition values a batch may touch for the target to be pruned by a
# literal list; month partitions of a few centuries stay far below it.
MAX_PRUNING_VALUES = 10_000


def touched_partitions(source: DataFrame, partition_col: str, limit: int = MAX_PRUNING_VALUES) -> list | None:
    """Distinct partition values of a batch, or None when there are more than `limit`.

    The list is small by construction (calendar months), so filtering the
    target with it prunes partition folders before any file is opened.
    """
    rows = source.select(partition_col).distinct().limit(limit + 1).collect()
    return None if len(rows) > limit else [r[0] for r in rows]


def upsert_partitions(
    spark: SparkSession,
    target_path: str,
    source: DataFrame,
    keys: list[str],
    partition_col: str,
    target_schema: T.StructType | None = None,
    batch: tuple[str, str] | None = None,
) -> None:
    """Replaces target rows that match source keys and inserts the rest.

    Only the partitions the source touches are read and rewritten: their
    unmatched target rows plus the source rows, written with a dynamic
    partition overwrite.  The touched values are listed first so the target
    scan is pruned to those folders.  Spark writes the new files to a job
    staging folder and swaps the touched partitions in only when the job
    commits, after every read of the old files has finished, so a failed run
    leaves the table as it was.  Where no other rows are stored, the source is written
    without any comparison.  Keys match with SQL equality, so a row whose key
    has a NULL part is added by every batch.  batch (column, value) names the
    batch that the source rows carry: rows that an earlier attempt of the same batch
    stored are replaced, so a repeated attempt gives the same result.  The partition value must be a function of the key, so a row never
    moves between partitions.  The source is read several times; pass a
    stored table, not an expensive query.
    """
    target = read_stored(spark, target_path, target_schema)
    others = target.where(~F.col(batch[0]).eqNullSafe(F.lit(batch[1]))) if batch else target
    if others.isEmpty():
        replace_months(source.select(*target.columns), target_path, partition_col)
        return
    values = touched_partitions(source, partition_col)
    if values is None:
        touched = source.select(partition_col).distinct()
        in_touched = others.join(touched, partition_col, "left_semi")
    else:
        present = [v for v in values if v is not None]
        cond = F.col(partition_col).isin(*present) if present else F.lit(False)
        if len(present) < len(values):
            cond = cond | F.col(partition_col).isNull()
        in_touched = others.where(cond)
    src_keys = source.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [in_touched[k] == src_keys[f"_k_{k}"] for k in keys])
    kept = in_touched.join(src_keys, cond, "left_anti")
    merged = kept.unionByName(source.select(*target.columns))
    replace_months(merged, target_path, partition_col)
