"""The whole star job: CSV exports in, nine stored tables and CSV exports out.

Reads the three billing exports as headed CSV text, builds staging,
dimensions, the event fact and both marts with one run-wide load time,
stores each table (each step reads the stored output of the previous one, so
lineage is cut at every table), exports each as headed CSV, and finally runs
the sixteen assertions over the stored tables.  Outputs are written before
the checks run; the caller decides what a failed check means (the command
line exits with status 1).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from revmart.plans import quality, star
from revmart.sources import storage
from revmart.sources.tables import RAW_CUSTOMER_COLUMNS, RAW_PLAN_COLUMNS, RAW_SUBSCRIPTION_COLUMNS


@dataclass
class StarBuild:
    tables: dict[str, str]
    report: DataFrame
    passed: bool


def store_star(
    spark: SparkSession,
    raw_subscriptions: DataFrame,
    raw_customers: DataFrame,
    raw_plans: DataFrame,
    warehouse: str,
    loaded_at: dt.datetime | str | None = None,
    summarise: Callable[[DataFrame], DataFrame] = star.mart_revenue_summary,
) -> dict[str, DataFrame]:
    """Writes the nine star tables, each from the stored ones before it; independent tables at the same time."""
    if loaded_at is None:
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{warehouse.rstrip('/')}/{name}"
        storage.replace_table(df, path)
        return spark.read.parquet(path)

    with ThreadPoolExecutor(max_workers=4) as pool:
        def store_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
            futures = {name: pool.submit(store, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

        stored = store_all({
            "stg_billing_subscriptions": star.stg_billing_subscriptions(raw_subscriptions, loaded_at),
            "stg_customers": star.stg_customers(raw_customers, loaded_at),
            "stg_plans": star.stg_plans(raw_plans, loaded_at),
        })
        stored |= store_all({
            "dim_subscriptions": star.dim_subscriptions(stored["stg_billing_subscriptions"]),
            "dim_customers": star.dim_customers(stored["stg_customers"]),
            "dim_plans": star.dim_plans(stored["stg_plans"]),
        })
        fct = stored["fct_subscription_events"] = store("fct_subscription_events", star.fct_subscription_events(
            stored["stg_billing_subscriptions"], stored["dim_subscriptions"],
            stored["dim_customers"], stored["dim_plans"],
        ))
        return stored | store_all({"mart_arr": star.mart_arr(fct), "mart_revenue_summary": summarise(fct)})


def run_star_build(
    spark: SparkSession,
    subscriptions_csv: str,
    customers_csv: str,
    plans_csv: str,
    warehouse: str,
    export_dir: str,
    loaded_at: dt.datetime | str | None = None,
    line_breaks: bool = True,
) -> StarBuild:
    """Runs the whole CSV star job; see the module docstring.

    With line_breaks=False no field may hold a line break, and many tasks share each large file.
    """
    raw = [storage.read_csv_text(spark, path, columns, line_breaks=line_breaks) for path, columns in (
        (subscriptions_csv, RAW_SUBSCRIPTION_COLUMNS), (customers_csv, RAW_CUSTOMER_COLUMNS), (plans_csv, RAW_PLAN_COLUMNS),
    )]
    stored = store_star(spark, *raw, warehouse, loaded_at)
    with ThreadPoolExecutor(max_workers=4) as pool:
        exports = [pool.submit(storage.export_csv, df, f"{export_dir.rstrip('/')}/{name}") for name, df in stored.items()]
        for f in exports:
            f.result()

    paths = {name: f"{warehouse.rstrip('/')}/{name}" for name in [*stored, "quality_report"]}
    storage.replace_table(quality.quality_report(stored), paths["quality_report"])
    report = spark.read.parquet(paths["quality_report"])
    return StarBuild(paths, report, report.where("NOT passed").isEmpty())


def csv_round_trip(spark: SparkSession, table: DataFrame, work_dir: str) -> DataFrame:
    """Writes text columns as headed CSV and reads them back unchanged."""
    path = f"{work_dir.rstrip('/')}/csv"
    storage.write_csv_text(table, path)
    return storage.read_csv_text(spark, path, table.columns, require_rows=False)
