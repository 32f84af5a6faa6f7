"""Command line for the stored jobs and for writing any query's result.

    python -m revmart.cli star-build --subscriptions S --customers C --plans P --warehouse W --export E
    python -m revmart.cli vault-load --landing L --warehouse W --batch-id B
    python -m revmart.cli query NAME --source DIR --output OUT

star-build exits with status 1 when any of the sixteen assertions fails
(after every table has been written and exported).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from revmart.jobs import star, vault, vault_store
from revmart.jobs.star_build import run_star_build
from revmart.sources.tables import LOADS_SCHEMA


def _queries() -> dict:
    names = {}
    for module in (star, vault):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                names[name] = fn
    for helper in ("star_model", "landing"):
        names.pop(helper, None)
    return names


def main(argv: list[str] | None = None) -> int:
    """Parses the command line and runs one command; returns the exit status."""
    parser = argparse.ArgumentParser(prog="revmart")
    sub = parser.add_subparsers(dest="command", required=True)

    sb = sub.add_parser("star-build", help="CSV exports to star tables, CSV exports and assertions")
    sb.add_argument("--subscriptions", required=True)
    sb.add_argument("--customers", required=True)
    sb.add_argument("--plans", required=True)
    sb.add_argument("--warehouse", required=True)
    sb.add_argument("--export", required=True)
    sb.add_argument("--loaded-at", default=None, help="run-wide load time, YYYY-MM-DD HH:MM:SS")

    sb.add_argument("--no-line-breaks", action="store_true", help="no field holds a line break, so large files can be split")

    vl = sub.add_parser("vault-load", help="load a landing folder into the stored vault")
    vl.add_argument("--landing", required=True)
    vl.add_argument("--warehouse", required=True)
    vl.add_argument("--batch-id", required=True)

    q = sub.add_parser("query", help="write one query's result as Parquet")
    q.add_argument("name", choices=sorted(_queries()))
    q.add_argument("--source", required=True, help="folder holding the landing tables")
    q.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"revmart-{args.command}").getOrCreate()

    if args.command == "star-build":
        result = run_star_build(spark, args.subscriptions, args.customers, args.plans,
                                args.warehouse, args.export, args.loaded_at, not args.no_line_breaks)
        result.report.show(truncate=False)
        return 0 if result.passed else 1
    if args.command == "vault-load":
        landing = spark.read.schema(LOADS_SCHEMA).parquet(args.landing)
        vault_store.run_vault_load(spark, landing, args.warehouse, args.batch_id)
        return 0
    _queries()[args.name](spark, args.source).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
