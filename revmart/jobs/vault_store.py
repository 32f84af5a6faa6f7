"""The stored vault job: one load of the landing table into persistent tables.

Layout under a warehouse folder (namespaces are folders):

    staging/stg_billing__subscriptions     replaced on every load
    vault/hub_subscription                 insert-only on subscription_hk
    vault/sat_subscription_status          insert-only on (hash key, load time),
                                           stored by load month
    vault/fct_subscription_events          upserted on (id, event date, event
                                           type), stored by event month; only
                                           months the batch touches are rewritten
    mart/mart_arr                          replaced from the fact in one step
    raw/billing_subscriptions              load records, stored by load month and
                                           reloaded in one step

Every step reads the tables the previous steps wrote, so lineage is cut at
each table and a lost executor only repeats the current step.  Steps record
a progress marker when done; running the job again with the same batch id
skips finished steps and safely repeats an unfinished one, reaching the state
of one uninterrupted run.  Hub and satellite run concurrently; the fact
waits for both.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmart.functions.revenue import hash_key
from revmart.operators.sequences import with_previous
from revmart.plans import vault, vault_replay, vault_reports
from revmart.sources import storage
from revmart.sources.published import PublishedTable
from revmart.sources.tables import LOADS_SCHEMA

BATCH_COL = "load_batch"

HUB_SCHEMA = T.StructType([
    T.StructField("subscription_hk", T.StringType()),
    T.StructField("subscription_bk", T.StringType()),
    T.StructField("load_dts", T.TimestampNTZType()),
    T.StructField("record_source", T.StringType()),
])
SAT_SCHEMA = T.StructType([
    T.StructField("subscription_hk", T.StringType()),
    T.StructField("load_dts", T.TimestampNTZType()),
    T.StructField("hash_diff", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("cancelled_date", T.DateType()),
    T.StructField("mrr_amount", T.DecimalType(18, 2)),
    T.StructField("billing_cycle", T.StringType()),
    T.StructField("annual_price_usd", T.DecimalType(18, 2)),
    T.StructField(BATCH_COL, T.StringType()),
    T.StructField("load_month", T.IntegerType()),
])
FACT_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("plan_code", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("mrr_amount", T.DecimalType(18, 2)),
    T.StructField("mrr_delta", T.DecimalType(18, 2)),
    T.StructField("arr_amount", T.DecimalType(18, 2)),
    T.StructField("is_churn", T.BooleanType()),
    T.StructField("is_new_business", T.BooleanType()),
    T.StructField(BATCH_COL, T.StringType()),
    T.StructField("event_month", T.IntegerType()),
])
MART_SCHEMA = T.StructType([
    T.StructField("year_key", T.IntegerType()),
    T.StructField("plan_key", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("arr", T.DecimalType(28, 2)),
    T.StructField("active_annual_subscriptions", T.LongType()),
])
RAW_SCHEMA = T.StructType([*[LOADS_SCHEMA[c] for c in vault.STAGING_COLUMNS], T.StructField("load_month", T.IntegerType())])


class JobStopped(RuntimeError):
    """Raised when a run is told to stop at a given point (used to rehearse resumes)."""


class VaultWarehouse:
    """Paths of the stored vault tables under one warehouse folder."""

    def __init__(self, root: str) -> None:
        self.root = root.rstrip("/")
        self.staging = f"{self.root}/staging/stg_billing__subscriptions"
        self.hub = f"{self.root}/vault/hub_subscription"
        self.sat = f"{self.root}/vault/sat_subscription_status"
        self.fact = f"{self.root}/vault/fct_subscription_events"
        self.mart = f"{self.root}/mart/mart_arr"
        self.raw = f"{self.root}/raw/billing_subscriptions"

    def progress(self, batch_id: str, step: str) -> str:
        return f"{self.root}/_progress/{batch_id}/{step}.done"

    def scratch(self, batch_id: str, name: str) -> str:
        return f"{self.root}/_scratch/{batch_id}/{name}"


def ensure_tables(spark: SparkSession, wh: VaultWarehouse) -> None:
    """Creates the namespaces and empty typed tables that are missing."""
    for namespace in ("raw", "vault", "mart"):
        storage.ensure_folder(spark, f"{wh.root}/{namespace}")
    storage.ensure_table(spark, wh.hub, HUB_SCHEMA)
    storage.ensure_table(spark, wh.sat, SAT_SCHEMA, ["load_month"])
    storage.ensure_table(spark, wh.fact, FACT_SCHEMA, ["event_month"])
    PublishedTable(spark, wh.raw).ensure(RAW_SCHEMA, ["load_month"])
    PublishedTable(spark, wh.mart).ensure(MART_SCHEMA)


def reload_raw(spark: SparkSession, landing: DataFrame, warehouse: str) -> DataFrame:
    """Replaces all rows of the raw table by the landing rows and returns them as stored.

    Values pass unchanged, without the arrival time.  The table is created if it is missing; its columns
    and types never follow the input.
    """
    wh = VaultWarehouse(warehouse)
    ensure_tables(spark, wh)
    raw = PublishedTable(spark, wh.raw)
    raw.replace(landing.withColumn("load_month", storage.month_of("load_dts")), ["load_month"])
    return raw.read().select(*vault.STAGING_COLUMNS)


def read_hub(spark: SparkSession, wh: VaultWarehouse) -> DataFrame:
    """The stored hub."""
    return spark.read.schema(HUB_SCHEMA).parquet(wh.hub).select(*vault.HUB_COLUMNS)


def read_sat(spark: SparkSession, wh: VaultWarehouse) -> DataFrame:
    """The stored satellite (without bookkeeping columns)."""
    return spark.read.schema(SAT_SCHEMA).parquet(wh.sat).select(*vault.SAT_COLUMNS)


def read_fact(spark: SparkSession, wh: VaultWarehouse) -> DataFrame:
    """The stored event fact."""
    return spark.read.schema(FACT_SCHEMA).parquet(wh.fact).select(*vault.FACT_COLUMNS)


def read_mart(spark: SparkSession, wh: VaultWarehouse) -> DataFrame:
    """The stored ARR mart."""
    return PublishedTable(spark, wh.mart).read()


def _load_staging(spark: SparkSession, wh: VaultWarehouse, landing: DataFrame, batch_id: str) -> None:
    storage.replace_table(vault.vault_staging(landing), wh.staging)


def _load_hub(spark: SparkSession, wh: VaultWarehouse, batch_id: str) -> None:
    stg = spark.read.parquet(wh.staging)
    storage.insert_missing(spark, wh.hub, vault.hub_first_load(stg), ["subscription_hk"], target_schema=HUB_SCHEMA)


def _real_changes(history: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates whose hash differs from the previous state of their hash key.

    The previous state is taken over the stored history and the candidates
    together, ordered by load time then hash, so a late row is compared with
    the state just before it.  Each (hash key, load time, hash) is kept once;
    rows without a load time cannot be placed and are kept as they are.
    """
    keys = ["subscription_hk", "load_dts", "hash_diff"]
    timed = candidates.where(F.col("load_dts").isNotNull())
    one_per_state = timed.groupBy(*keys).agg(
        F.max(F.struct(*[c for c in timed.columns if c not in keys])).alias("r")
    ).select(*keys, "r.*")
    hks = one_per_state.select("subscription_hk").distinct()
    past = history.where(F.col("load_dts").isNotNull()).select(*keys).join(hks, "subscription_hk", "left_semi")
    both = past.withColumn("_new", F.lit(False)).unionByName(one_per_state.select(*keys, F.lit(True).alias("_new")))
    seq = with_previous(both, ["subscription_hk"], ["load_dts", "hash_diff"], ["hash_diff"])
    changed = seq.where(F.col("_new") & (~F.col("has_prev") | ~F.col("prev_hash_diff").eqNullSafe(F.col("hash_diff"))))
    kept = one_per_state.join(changed.select(*keys), keys, "left_semi")
    return kept.select(*candidates.columns).unionByName(candidates.where(F.col("load_dts").isNull()))


def _load_sat(spark: SparkSession, wh: VaultWarehouse, batch_id: str, changes_only: bool = False) -> None:
    """Insert-only on (hash key, load time); the batch tag makes a repeat a no-op.

    With changes_only, a row is inserted only when its hash differs from the
    previous state of its subscription (stored or in the batch).
    """
    sat = spark.read.schema(SAT_SCHEMA).parquet(wh.sat)
    if not sat.where(F.col(BATCH_COL) == F.lit(batch_id)).isEmpty():
        return  # an append commits all its files or none
    stg = spark.read.parquet(wh.staging)
    staged = stg.withColumns({"subscription_hk": hash_key("subscription_id"), "load_month": storage.month_of("load_dts")})
    stored = sat
    months = None if sat.isEmpty() else storage.touched_partitions(staged.where(F.col("load_month").isNotNull()), "load_month")
    if months is not None:
        # a key holds its load time, so a stored match can only sit in one of the batch's load months
        stored = sat.where(F.col("load_month").isin(*months))
    staged = storage.without_stored_keys(stored, staged, ["subscription_hk", "load_dts"])
    if changes_only:
        rows = storage.for_partitioned_write(_real_changes(sat, vault.satellite_rows(staged, carry=["load_month"])), ["load_month"])
    else:
        rows = _satellite_by_month(staged)
    storage.write_rows(rows.withColumn(BATCH_COL, F.lit(batch_id)), wh.sat, ["load_month"])


def _satellite_by_month(staged: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Satellite rows laid out by load month; the long hashes are worked out behind the shuffle, not carried through it."""
    dated = staged.withColumn("load_month", storage.month_of("load_dts"))
    return vault.satellite_rows(storage.for_partitioned_write(dated, ["load_month"]), carry=["load_month", *carry])


def _load_fact(spark: SparkSession, wh: VaultWarehouse, batch_id: str) -> None:
    """Upsert by plain key equality, rewriting only the event months touched."""
    candidates = wh.scratch(batch_id, "fact_candidates")
    if not storage.path_exists(spark, f"{candidates}/_SUCCESS"):  # else an earlier attempt of this batch has written them
        rows = vault.vault_fact(spark.read.parquet(wh.staging))
        rows = rows.withColumns({BATCH_COL: F.lit(batch_id), "event_month": storage.month_of("event_date")})
        storage.replace_table(rows, candidates)
    source = spark.read.parquet(candidates)
    storage.upsert_partitions(
        spark, wh.fact, source, vault.FACT_KEYS, "event_month", target_schema=FACT_SCHEMA, batch=(BATCH_COL, batch_id),
    )


def _load_mart(spark: SparkSession, wh: VaultWarehouse, batch_id: str) -> None:
    PublishedTable(spark, wh.mart).replace(vault.vault_mart_arr(read_fact(spark, wh)))


WRITE_BROKEN_OFF = "the write of the mart was broken off"


def _breaking_off(rows: DataFrame) -> DataFrame:
    """The rows, and behind them one that makes the task fail that has written them."""
    first, *rest = rows.schema.fields
    broken = rows.sparkSession.range(1).select(
        F.raise_error(F.lit(WRITE_BROKEN_OFF)).cast(first.dataType).alias(first.name),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rest],
    )
    return rows.unionByName(broken).coalesce(1)  # a mart has one row per year, plan and country


def replace_mart_through_failure(spark: SparkSession, landing: DataFrame, warehouse: str, cutoff: str) -> DataFrame:
    """Publishes the mart of the rows that arrived before cutoff, then replaces it by that of all rows.

    The first attempt to replace it fails in the middle of its write, the second one succeeds.  Returns what
    readers find after each phase: 'published', 'after_failure' and 'after_retry'.
    """
    wh = VaultWarehouse(warehouse)
    table = PublishedTable(spark, wh.mart).ensure(MART_SCHEMA)
    mart = lambda loads: vault.vault_mart_arr(vault.vault_fact(vault.vault_staging(loads)))
    table.replace(mart(landing.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))))
    found = {"published": table.read()}
    try:
        table.replace(_breaking_off(mart(landing)))
    except Exception as failure:
        if WRITE_BROKEN_OFF not in str(failure):
            raise
    else:
        raise RuntimeError("the rehearsed failure didn't occur")
    found["after_failure"] = table.read()
    table.replace(mart(landing))
    found["after_retry"] = table.read()
    return reduce(DataFrame.unionByName, [rows.select(F.lit(phase).alias("phase"), "*") for phase, rows in found.items()])


def run_vault_load(
    spark: SparkSession,
    landing: DataFrame,
    warehouse: str,
    batch_id: str,
    stop_at: tuple[str, str] | None = None,
    sat_changes_only: bool = False,
) -> DataFrame:
    """Loads one landing batch into the stored vault and returns the ARR mart.

    stop_at=(step, phase) raises JobStopped after that step has written its
    output ('written') or also recorded its progress ('recorded'); running
    again with the same batch_id resumes from there.  sat_changes_only
    stores a satellite row only when the subscription's state really changed.
    """
    wh = VaultWarehouse(warehouse)
    ensure_tables(spark, wh)

    def done(step: str) -> bool:
        return storage.path_exists(spark, wh.progress(batch_id, step))

    def finish(step: str) -> None:
        if stop_at == (step, "written"):
            raise JobStopped(f"stopped after writing {step}")
        storage.write_marker(spark, wh.progress(batch_id, step), step)
        if stop_at == (step, "recorded"):
            raise JobStopped(f"stopped after {step}")

    if not done("staging"):
        _load_staging(spark, wh, landing, batch_id)
        finish("staging")

    pending = [s for s in ("hub", "satellite") if not done(s)]
    loaders = {"hub": _load_hub, "satellite": lambda *a: _load_sat(*a, changes_only=sat_changes_only)}
    if pending:
        with ThreadPoolExecutor(max_workers=len(pending)) as pool:
            futures = {s: pool.submit(loaders[s], spark, wh, batch_id) for s in pending}
            for s in pending:
                futures[s].result()
        for s in pending:
            finish(s)

    if not done("fact"):
        _load_fact(spark, wh, batch_id)
        finish("fact")
    if not done("mart"):
        _load_mart(spark, wh, batch_id)
        finish("mart")
    return read_mart(spark, wh)


def run_daily_loads(spark: SparkSession, landing: DataFrame, warehouse: str) -> DataFrame:
    """Loads the landing rows day by day into a new warehouse and returns one report row per day.

    The tables are written once, as they stand after the last day; each row carries the day that wrote it
    as its batch.  So later loads can go on from there, and the report counts what is stored.
    """
    wh = VaultWarehouse(warehouse)
    ensure_tables(spark, wh)
    staged_path, writes_path = wh.scratch("daily", "staged"), wh.scratch("daily", "fact_writes")
    storage.replace_table(vault_replay.staged_batches(landing), staged_path)
    staged = spark.read.parquet(staged_path)
    storage.replace_table(vault_replay.fact_batches(staged), writes_path)
    writes = spark.read.parquet(writes_path)

    batch = F.col(vault_replay.BATCH).cast("string")
    added_by = lambda rows: rows.withColumn(BATCH_COL, batch).drop(vault_replay.BATCH)
    storage.replace_table(added_by(vault_replay.hub_batches(staged)), wh.hub)
    satellite = _satellite_by_month(vault_replay.satellite_batches(staged), carry=[vault_replay.BATCH])
    storage.write_rows(added_by(satellite), wh.sat, ["load_month"], "overwrite")
    fact = added_by(vault_replay.fact_after_last(writes)).withColumn("event_month", storage.month_of("event_date"))
    storage.replace_table(fact, wh.fact, ["event_month"])
    _load_mart(spark, wh, "daily")

    added = lambda path: spark.read.schema(f"{BATCH_COL} string").parquet(path).select(F.col(BATCH_COL).cast("date").alias(vault_replay.BATCH))
    report = PublishedTable(spark, f"{wh.root}/mart/load_report")
    rows = vault_replay.daily_report(landing, added(wh.hub), added(wh.sat), writes)
    report.ensure(rows.schema).replace(rows)
    return report.read()


def _digest(rows: DataFrame) -> tuple:
    """Number of rows and the sums of two independent 64-bit hashes of every row.

    Tables with the same rows, repeats included, have the same sums in whatever order and files they are stored.
    Every value of every row counts, and no row is moved.
    """
    values = [c for name in rows.columns for c in (F.isnull(name), F.col(name))]  # a hash alone passes over NULL
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in ("first", "second")]
    return tuple(rows.agg(F.count("*"), *sums).first())


READERS = {
    "hub_subscription": read_hub, "sat_subscription_status": read_sat,
    "fct_subscription_events": read_fact, "mart_arr": read_mart,
}


def _compare(spark: SparkSession, label: str, resumed: VaultWarehouse, expected: dict[str, tuple]) -> list[tuple]:
    """One row per table: its number of rows, the expected one, and whether all rows are the same."""
    found = {table: _digest(reader(spark, resumed)) for table, reader in READERS.items()}
    return [(label, table, got[0], expected[table][0], got == expected[table]) for table, got in found.items()]


STOP_POINTS = [
    ("staging", "written"), ("hub", "recorded"), ("satellite", "written"),
    ("satellite", "recorded"), ("fact", "written"), ("mart", "written"),
]


def resume_after_stop(spark: SparkSession, landing: DataFrame, work_dir: str) -> DataFrame:
    """Stops the job at each point, resumes it, and compares with one clean run.

    Returns one row per stop point and table with the row counts of the
    resumed and the uninterrupted warehouse and whether they are identical.
    """
    clean = VaultWarehouse(f"{work_dir}/uninterrupted")
    run_vault_load(spark, landing, clean.root, "batch-1")
    expected = {table: _digest(reader(spark, clean)) for table, reader in READERS.items()}
    rows = []
    for step, phase in STOP_POINTS:
        wh = VaultWarehouse(f"{work_dir}/stop-{step}-{phase}")
        try:
            run_vault_load(spark, landing, wh.root, "batch-1", stop_at=(step, phase))
        except JobStopped:
            pass
        run_vault_load(spark, landing, wh.root, "batch-1")
        rows += _compare(spark, f"{step}:{phase}", wh, expected)
    return spark.createDataFrame(
        rows, "stop_point string, table_name string, resumed_rows bigint, expected_rows bigint, identical boolean"
    )


def validate_landing(spark: SparkSession, landing: DataFrame, warehouse: str, batch_id: str) -> DataFrame:
    """Splits a landing batch into a quarantine table and the rows passed on.

    Broken rows go to quarantine/batch=<id> with one row per broken rule, replaced when
    the same batch runs again; rows that break none are staged.  Returns the quarantine rows.
    """
    wh = VaultWarehouse(warehouse)
    quarantine = f"{wh.root}/quarantine/batch={batch_id}"
    storage.replace_table(vault_reports.vault_invalid_rows(landing), quarantine)
    storage.replace_table(vault.vault_staging(vault_reports.vault_valid_rows(landing)), wh.staging)
    return spark.read.parquet(quarantine)


def resume_through_stops(spark: SparkSession, landing: DataFrame, work_dir: str) -> DataFrame:
    """Stops one run at every stop point in turn, resuming each time, then compares.

    Each rerun picks up after the previous stop and stops at the next point,
    so every step is both interrupted and repeated once; the final tables must
    equal those of one uninterrupted run.  Returns one row per table.
    """
    clean = VaultWarehouse(f"{work_dir}/uninterrupted")
    run_vault_load(spark, landing, clean.root, "batch-1")
    wh = VaultWarehouse(f"{work_dir}/stopped")
    for step, phase in STOP_POINTS:
        try:
            run_vault_load(spark, landing, wh.root, "batch-1", stop_at=(step, phase))
        except JobStopped:
            pass
    run_vault_load(spark, landing, wh.root, "batch-1")
    expected = {table: _digest(reader(spark, clean)) for table, reader in READERS.items()}
    rows = _compare(spark, " > ".join(f"{s}:{p}" for s, p in STOP_POINTS), wh, expected)
    return spark.createDataFrame(
        rows, "stop_point string, table_name string, resumed_rows bigint, expected_rows bigint, identical boolean"
    )
