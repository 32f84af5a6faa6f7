"""The command line runs the CSV star job and reports failed assertions by exit status."""

from __future__ import annotations

from revmart import cli
from revmart.sources import storage
from revmart.sources.tables import RAW_CUSTOMERS, RAW_PLANS, RAW_SUBSCRIPTIONS, read_table


def test_star_build_exit_status_and_query_output(spark, scratch, sf0001):
    paths = {}
    for name in (RAW_SUBSCRIPTIONS, RAW_CUSTOMERS, RAW_PLANS):
        paths[name] = f"{scratch}/in/{name}"
        storage.write_csv_text(read_table(spark, sf0001, name), paths[name])
    status = cli.main([
        "star-build", "--subscriptions", paths[RAW_SUBSCRIPTIONS], "--customers", paths[RAW_CUSTOMERS],
        "--plans", paths[RAW_PLANS], "--warehouse", f"{scratch}/wh", "--export", f"{scratch}/csv",
        "--loaded-at", "2025-01-01 00:00:00",
    ])
    assert status == 1  # the shipped tables repeat ids, so the uniqueness assertions fail
    assert spark.read.parquet(f"{scratch}/wh/mart_arr").count() > 0

    assert cli.main(["query", "mart_arr", "--source", sf0001, "--output", f"{scratch}/q"]) == 0
    assert spark.read.parquet(f"{scratch}/q").count() == spark.read.parquet(f"{scratch}/wh/mart_arr").count()
