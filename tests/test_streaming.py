"""Stream jobs equal the batch results, across batch sizes, late rows and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from revmart.plans import vault, vault_reports
from revmart.sources.tables import LOADS_SCHEMA
from revmart.streaming import vault_streams as vs

T0 = dt.datetime(2024, 1, 1)


def made_up_loads():
    """Made-up landing rows: repeats, re-sends, late arrivals, NULL keys, a busy account."""
    rows = []
    for i in range(40):
        sid = f"SUB-{i % 12:03d}"
        load = T0 + dt.timedelta(days=i)
        arrive = load + dt.timedelta(hours=1 if i % 7 else 24 * 40)  # some arrive weeks late
        status = ["active", "trialing", "cancelled", "Active", None][i % 5]
        cycle = "annual" if i % 3 == 0 else "monthly"
        rows.append((sid, "USR-000" if i % 2 else f"USR-{i:03d}", "PLAN-PRO-STD", status, cycle,
                     1188.0 if cycle == "annual" else None, 99.0 + (i % 4) * 0.005,
                     dt.date(2023, 12, 1 + i % 20), None, "US", "billing.subscriptions", load, arrive))
    rows.append(rows[3])  # exact repeat
    rows.append(rows[5][:-1] + (rows[5][-1] + dt.timedelta(days=3),))  # re-sent later
    rows.append((None,) + rows[6][1:])  # no id
    rows.append(rows[8][:11] + (None, rows[8][12]))  # no load time
    return rows


@pytest.fixture()
def landing(spark, scratch):
    rows = sorted(made_up_loads(), key=lambda r: r[12])
    df = spark.createDataFrame(rows, LOADS_SCHEMA)
    path = f"{scratch}/landing"
    # four arrival files, written one at a time so they are picked up in order
    chunks = [rows[i::4] for i in range(4)]
    return df, path, chunks


def write_files(spark, path, chunks):
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


JOBS = [
    ("hub", vs.run_hub_stream, vs.read_hub, lambda df: vault.hub_first_load(vault.vault_staging(df))),
    ("fact", vs.run_fact_stream, vs.read_fact, lambda df: vault.vault_fact(vault.vault_staging(df))),
    ("quarantine", vs.run_quarantine_stream, vs.read_quarantine, vault_reports.vault_invalid_rows),
    ("user_rollup", vs.run_user_rollup_stream, vs.read_user_rollup, vault_reports.vault_user_rollup),
]


@pytest.mark.parametrize("name,run,read,batch", JOBS, ids=[j[0] for j in JOBS])
def test_stream_equals_batch_after_restart(spark, scratch, landing, name, run, read, batch):
    df, path, chunks = landing
    out = f"{scratch}/out"
    write_files(spark, path, chunks[:2])
    run(spark, path, out, 1)            # first two files, one per micro-batch, then stop
    write_files(spark, path, chunks[2:])
    run(spark, path, out, 1)            # restart from the checkpoint: only new files are read
    run(spark, path, out, 1)            # a restart with nothing new changes nothing
    assert same(read(spark, out), batch(df))


def test_satellite_dedup_and_totals_streams(spark, scratch, landing):
    df, path, chunks = landing
    write_files(spark, path, chunks)
    vs.run_satellite_stream(spark, path, f"{scratch}/sat", 1)
    sat = vs.read_satellite(spark, f"{scratch}/sat")
    staged = vault.vault_staging(df).where(F.col("load_dts").isNotNull())
    assert sat.count() == staged.select("subscription_id", "load_dts").distinct().count()

    vs.run_dedup_stream(spark, path, f"{scratch}/dedup", 2)
    dedup = vs.read_dedup(spark, f"{scratch}/dedup")
    assert dedup.count() == df.drop("ingested_at").distinct().count()

    vs.run_load_day_totals_stream(spark, path, f"{scratch}/totals", 1)
    totals = vs.read_load_day_totals(spark, f"{scratch}/totals")
    expected = df.where(F.col("load_dts").isNotNull()).drop("ingested_at").distinct().groupBy(
        F.to_date("load_dts").alias("load_date")).agg(F.count(F.lit(1)).alias("records"))
    assert same(totals.select("load_date", "records"), expected)


def test_compaction_keeps_the_current_table(spark, scratch, landing):
    from revmart.streaming import changelog
    df, path, chunks = landing
    out = f"{scratch}/fact"
    write_files(spark, path, chunks[:2])
    vs.run_fact_stream(spark, path, out, 1)
    assert changelog.compact(spark, out, vs.FACT_STATE_SCHEMA, vault.FACT_KEYS) is not None
    write_files(spark, path, chunks[2:])
    vs.run_fact_stream(spark, path, out, 1)
    assert same(vs.read_fact(spark, out), vault.vault_fact(vault.vault_staging(df)))
    changelog.compact(spark, out, vs.FACT_STATE_SCHEMA, vault.FACT_KEYS)
    assert same(vs.read_fact(spark, out), vault.vault_fact(vault.vault_staging(df)))


def test_a_damaged_month_is_rebuilt_when_its_batch_runs_again(spark, scratch, landing):
    df, path, chunks = landing
    out = f"{scratch}/fact"
    write_files(spark, path, chunks)
    vs.run_fact_stream(spark, path, out, 4)
    stored = spark.read.parquet(vs.fact_path(out))
    assert stored.count() == vault.vault_fact(vault.vault_staging(df)).count()
    # A stop in the middle of the write: the month is empty and the batch isn't committed yet.
    shutil.rmtree(f"{vs.fact_path(out)}/event_month=202312")
    for name in ("0", ".0.crc"):
        os.remove(f"{out}/_checkpoint/commits/{name}")
    vs.run_fact_stream(spark, path, out, 4)
    assert same(vs.read_fact(spark, out), vault.vault_fact(vault.vault_staging(df)))


def test_fact_stream_keeps_no_state_and_late_older_loads_lose(spark, scratch):
    from revmart.streaming import changelog
    newer, older = (list(made_up_loads()[0]) for _ in range(2))
    newer[11], newer[6], older[6] = T0 + dt.timedelta(days=9), 50.0, 70.0
    path, out = f"{scratch}/landing", f"{scratch}/out"
    for row in (newer, older):
        write_files(spark, path, [[tuple(row)]])
        vs.run_fact_stream(spark, path, out, 1)
        assert [float(r.mrr_amount) for r in vs.read_fact(spark, out).collect()] == [50.0]
    assert not os.path.exists(f"{out}/_checkpoint/state")
    changelog.compact(spark, out, vs.FACT_STATE_SCHEMA, vault.FACT_KEYS)
    log = changelog.read_log(spark, out, vs.FACT_STATE_SCHEMA).collect()
    assert [float(r.version.mrr_amount) for r in log] == [50.0]
