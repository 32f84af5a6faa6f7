"""Vault tables and landing reports kept current from the landing stream.

Each job reads the landing folder as a stream, keeps its progress in a
checkpoint under its output folder, and can be stopped and restarted at any
point.  Results never depend on batch boundaries or arrival order: keyed
states are associative picks (min or max over an ordering struct), so a late
row with an older load time can never overwrite a newer state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmart.functions.parsing import epoch_micros, money
from revmart.functions.revenue import hash_key
from revmart.plans import vault, vault_reports
from revmart.sources import storage
from revmart.sources.tables import LOADS_SCHEMA
from revmart.streaming import changelog

SUM28 = "decimal(28,2)"


def _staged(stream: DataFrame) -> DataFrame:
    """Landing rows with an id, money in cents, arrival time kept."""
    return stream.where(F.col("subscription_id").isNotNull()).select(
        *vault.staged_columns(stream), "ingested_at"
    )


# Hub: earliest load of every id, however late that load arrives.

HUB_STATE_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("no_load", T.BooleanType()),
    T.StructField("load_dts", T.TimestampNTZType()),
    T.StructField("record_source", T.StringType()),
])


def run_hub_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
):
    """Keeps the hub current: the earliest load of every id, however late it arrives."""
    stream = _staged(changelog.landing_stream(spark, landing_dir, max_files_per_trigger))
    state = stream.groupBy("subscription_id").agg(F.min(F.struct(
        F.col("load_dts").isNull().alias("no_load"), "load_dts", "record_source"
    )).alias("s")).select("subscription_id", "s.no_load", "s.load_dts", "s.record_source")
    changelog.run_until_caught_up(
        state, out_dir, changelog.log_writer(out_dir), state_partitions=state_partitions
    )


def read_hub(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hub as the stream has built it so far."""
    cur = changelog.latest_per_key(changelog.read_log(spark, out_dir, HUB_STATE_SCHEMA), ["subscription_id"])
    return cur.select(
        hash_key("subscription_id").alias("subscription_hk"),
        F.col("subscription_id").alias("subscription_bk"), "load_dts", "record_source",
    )


# Satellite: one row per (hash key, load time), the earliest arrival winning.

SAT_STATE_SCHEMA = T.StructType([
    T.StructField("subscription_hk", T.StringType()),
    T.StructField("load_dts", T.TimestampNTZType()),
    T.StructField("hash_diff", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("cancelled_date", T.DateType()),
    T.StructField("mrr_amount", T.DecimalType(18, 2)),
    T.StructField("billing_cycle", T.StringType()),
    T.StructField("annual_price_usd", T.DecimalType(18, 2)),
    T.StructField("load_month", T.IntegerType()),
])


def run_satellite_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
):
    """Satellite rows stored by load month; a later re-send of a known key never wins.

    The pick is the earliest arrival, then the greatest hash, cancellation
    and start date, expressed as a max over (minus arrival time, ...).
    """
    stream = _staged(changelog.landing_stream(spark, landing_dir, max_files_per_trigger)).where(
        F.col("load_dts").isNotNull()
    )
    rows = vault.satellite_rows(stream, carry=["ingested_at"])
    payload = ["status", "mrr_amount", "billing_cycle", "annual_price_usd"]
    state = rows.groupBy("subscription_hk", "load_dts").agg(F.max(F.struct(
        (-epoch_micros("ingested_at")).alias("first_arrival"), "hash_diff", "cancelled_date", "start_date", *payload
    )).alias("s")).select(
        "subscription_hk", "load_dts", "s.hash_diff", "s.status", "s.start_date", "s.cancelled_date",
        "s.mrr_amount", "s.billing_cycle", "s.annual_price_usd",
        storage.month_of("load_dts").alias("load_month"),
    )
    changelog.run_until_caught_up(
        state, out_dir, changelog.log_writer(out_dir, ["load_month"]), state_partitions=state_partitions
    )


def read_satellite(spark: SparkSession, out_dir: str) -> DataFrame:
    """The satellite as the stream has built it so far."""
    log = changelog.read_log(spark, out_dir, SAT_STATE_SCHEMA)
    return changelog.latest_per_key(log, ["subscription_hk", "load_dts"]).select(*vault.SAT_COLUMNS)


# Fact: newest load per (id, event date, event type).

FACT_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("plan_code", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("mrr_amount", T.DecimalType(18, 2)),
    T.StructField("mrr_delta", T.DecimalType(18, 2)),
    T.StructField("arr_amount", T.DecimalType(18, 2)),
    T.StructField("is_churn", T.BooleanType()),
    T.StructField("is_new_business", T.BooleanType()),
    T.StructField("event_month", T.IntegerType()),
])
#: Logged candidates; version holds what decides between them, in the order of vault.CANDIDATE_ORDER.
FACT_STATE_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField(changelog.VERSION, T.StructType([
        T.StructField("load_dts", T.TimestampNTZType()),
        T.StructField("mrr_amount", T.DecimalType(18, 2)),
        T.StructField("annual_price_usd", T.DecimalType(18, 2)),
        T.StructField("billing_cycle", T.StringType()),
        T.StructField("plan_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("status", T.StringType()),
    ])),
    T.StructField("event_month", T.IntegerType()),
])


def run_fact_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
):
    """The fact, stored by event month; the newest load time wins whenever it arrives.

    Each batch logs its candidates and then rebuilds the months that they touch from the log.  So a batch that
    is repeated after a failure, even in the middle of a write, leaves the same table.  The log holds what decides
    between candidates, so the stream itself keeps no state.
    """
    log = changelog.log_writer(out_dir, ["event_month"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        log(batch, batch_id)
        months = storage.stored_months(spark, changelog.batch_path(out_dir, batch_id), "event_month")
        if months:
            logged = changelog.read_log(spark, out_dir, FACT_STATE_SCHEMA).where(F.col("event_month").isin(*months))
            keys = [*vault.FACT_KEYS, "event_month"]
            fact = vault.latest_candidate(logged.select(*keys, f"{changelog.VERSION}.*"), keys)
            storage.replace_months(fact, fact_path(out_dir), "event_month")

    stream = _staged(changelog.landing_stream(spark, landing_dir, max_files_per_trigger))
    candidates = vault.fact_candidates(stream).select(
        *vault.FACT_KEYS, F.struct(*vault.CANDIDATE_ORDER).alias(changelog.VERSION),
        storage.month_of("event_date").alias("event_month"),
    )
    changelog.run_until_caught_up(candidates, out_dir, merge, output_mode="append", state_partitions=state_partitions)


def fact_path(out_dir: str) -> str:
    """Folder of the stored fact."""
    return f"{out_dir.rstrip('/')}/fact"


def read_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The event fact as the stream has built it so far."""
    if not storage.list_dirs(spark, fact_path(out_dir)):
        return spark.createDataFrame([], FACT_SCHEMA).select(*vault.FACT_COLUMNS)
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path(out_dir)).select(*vault.FACT_COLUMNS)


# De-duplicated landing records: first arrival of each distinct record.

RECORD_COLUMNS = [f.name for f in LOADS_SCHEMA.fields if f.name != "ingested_at"]


def run_dedup_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
):
    """Keeps the first arrival of every distinct landing record."""
    stream = changelog.landing_stream(spark, landing_dir, max_files_per_trigger)
    state = stream.groupBy(*RECORD_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))
    changelog.run_until_caught_up(
        state, out_dir, changelog.log_writer(out_dir), state_partitions=state_partitions
    )


def read_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    """De-duplicated landing records with their first arrival time."""
    log = changelog.read_log(spark, out_dir, LOADS_SCHEMA)
    return log.groupBy(*RECORD_COLUMNS).agg(F.min("ingested_at").alias("ingested_at"))


# Quarantine: stateless routing of each batch.

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("load_dts", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("record_source", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def run_quarantine_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
):
    """Routes broken rows (with reasons) to quarantine and the rest to valid."""
    base = out_dir.rstrip("/")

    def route(batch: DataFrame, batch_id: int) -> None:
        vault_reports.vault_invalid_rows(batch).write.mode("overwrite").parquet(
            f"{base}/quarantine/{changelog.BATCH_ID}={batch_id}"
        )
        vault_reports.vault_valid_rows(batch).write.mode("overwrite").parquet(
            f"{base}/valid/{changelog.BATCH_ID}={batch_id}"
        )

    stream = changelog.landing_stream(spark, landing_dir, max_files_per_trigger)
    changelog.run_until_caught_up(
        stream, out_dir, route, output_mode="append", state_partitions=state_partitions
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows the quarantine stream has routed out, with reasons."""
    path = f"{out_dir.rstrip('/')}/quarantine"
    if not storage.list_dirs(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_SCHEMA.fieldNames())


def read_valid(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows the quarantine stream has passed on."""
    path = f"{out_dir.rstrip('/')}/valid"
    if not storage.list_dirs(spark, path):
        return spark.createDataFrame([], LOADS_SCHEMA)
    return spark.read.schema(LOADS_SCHEMA).parquet(path).select(*LOADS_SCHEMA.fieldNames())


# Daily totals by load date, refreshed for the months each batch touches.

TOTALS_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()),
    T.StructField("records", T.LongType()),
    T.StructField("subscriptions", T.LongType()),
    T.StructField("mrr_usd", T.DoubleType()),
    T.StructField("load_month", T.IntegerType()),
])


def run_load_day_totals_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
):
    """Distinct records per load date, however late they arrive.

    The stream drops re-delivered records with a state-store
    de-duplication and stores each batch's new records by load month.  It
    then recomputes the daily totals of only the months the batch touched
    and replaces those month partitions of the totals table, so a late row
    rewrites one month, not the history.
    """
    base = out_dir.rstrip("/")
    records_path, totals_path = f"{base}/records", f"{base}/totals"
    record_schema = T.StructType([
        *LOADS_SCHEMA.fields, T.StructField("load_month", T.IntegerType()),
        T.StructField(changelog.BATCH_ID, T.LongType()),
    ])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        new_path = f"{records_path}/{changelog.BATCH_ID}={batch_id}"
        storage.replace_table(batch.withColumn("load_month", storage.month_of("load_dts")), new_path, ["load_month"])
        months = storage.stored_months(spark, new_path, "load_month")
        if not months:
            return
        month_rows = spark.read.schema(record_schema).parquet(records_path).where(F.col("load_month").isin(*months))
        totals = month_rows.groupBy(F.to_date("load_dts").alias("load_date"), "load_month").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("subscription_id").alias("subscriptions"),
            F.sum("mrr_amount").alias("mrr_usd"),
        ).select(*TOTALS_SCHEMA.fieldNames())
        storage.replace_months(totals, totals_path, "load_month")

    stream = changelog.landing_stream(spark, landing_dir, max_files_per_trigger).where(
        F.col("load_dts").isNotNull()
    ).dropDuplicates(RECORD_COLUMNS)
    changelog.run_until_caught_up(
        stream, out_dir, refresh, output_mode="append", state_partitions=state_partitions
    )


def read_load_day_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily totals by load date as the stream has built them so far."""
    path = f"{out_dir.rstrip('/')}/totals"
    cols = ["load_date", "records", "subscriptions", "mrr_usd"]
    if not storage.list_dirs(spark, path):
        return spark.createDataFrame([], TOTALS_SCHEMA).select(*cols)
    return spark.read.schema(TOTALS_SCHEMA).parquet(path).select(*cols)


# Latest landing state per subscription, and the per-account roll-up over it.

CURRENT_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("load_dts", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("mrr_amount", T.DoubleType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("plan_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("billing_cycle", T.StringType()),
    T.StructField("annual_price_usd", T.DoubleType()),
    T.StructField("country_code", T.StringType()),
])
CURRENT_ORDER = ["load_dts", "ingested_at", "mrr_amount", "user_id", "plan_code", "status", "billing_cycle",
                 "annual_price_usd", "country_code"]


def run_current_status_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
):
    """Newest state of every subscription: greatest load time, then arrival, then MRR."""
    stream = changelog.landing_stream(spark, landing_dir, max_files_per_trigger).where(
        F.col("subscription_id").isNotNull() & F.col("load_dts").isNotNull()
    )
    state = stream.groupBy("subscription_id").agg(F.max(F.struct(*CURRENT_ORDER)).alias("s")).select(
        "subscription_id", *[F.col(f"s.{c}").alias(c) for c in CURRENT_ORDER]
    )
    changelog.run_until_caught_up(
        state, out_dir, changelog.log_writer(out_dir), state_partitions=state_partitions
    )


def read_current_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest known state of every subscription."""
    cur = changelog.latest_per_key(changelog.read_log(spark, out_dir, CURRENT_SCHEMA), ["subscription_id"])
    return cur.select("subscription_id", "user_id", "plan_code", "status", "billing_cycle", "annual_price_usd",
                      "mrr_amount", "country_code", "load_dts")


ROLLUP_STATE_SCHEMA = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    *[T.StructField(c, t) for c, t in (
        ("load_dts", T.TimestampNTZType()), ("ingested_at", T.TimestampNTZType()),
        ("mrr_amount", T.DoubleType()), ("annual_price_usd", T.DoubleType()),
        ("status", T.StringType()), ("billing_cycle", T.StringType()), ("user_id", T.StringType()),
        ("plan_code", T.StringType()), ("country_code", T.StringType()),
    )],
])


def run_user_rollup_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
):
    """Keeps every subscription's newest state for the account roll-up.

    The state is keyed by subscription, not by account, so the large
    reseller account is spread over many keys; the roll-up is an ordinary
    aggregate over current states and so counts each subscription once,
    under its current account.
    """
    stream = changelog.landing_stream(spark, landing_dir, max_files_per_trigger).where(
        F.col("subscription_id").isNotNull() & F.col("load_dts").isNotNull()
    )
    order = [f.name for f in ROLLUP_STATE_SCHEMA.fields if f.name != "subscription_id"]
    rows = stream.select("subscription_id", *[f.name for f in ROLLUP_STATE_SCHEMA.fields[1:]])
    state = rows.groupBy("subscription_id").agg(F.max(F.struct(*order)).alias("s")).select(
        "subscription_id", *[F.col(f"s.{c}").alias(c) for c in order]
    )
    changelog.run_until_caught_up(
        state, out_dir, changelog.log_writer(out_dir), state_partitions=state_partitions
    )


def read_user_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-account subscriptions, MRR and ARR over current states."""
    cur = changelog.latest_per_key(changelog.read_log(spark, out_dir, ROLLUP_STATE_SCHEMA), ["subscription_id"])
    return vault_reports.user_rollup(cur.withColumns({
        "mrr_amount": money(F.col("mrr_amount")), "annual_price_usd": money(F.col("annual_price_usd")),
    }))
