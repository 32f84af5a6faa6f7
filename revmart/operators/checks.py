"""Data-quality checks as DataFrame operators.

A check returns its violating rows (or keys) and passes when there are none.
For reports, row-level checks on one table run as a single aggregation with
one count_if per check, and key checks as one grouped count each, so a whole
report is one Spark job with a handful of scans instead of one job per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


REPORT_COLUMNS = ["check_name", "violations", "passed"]


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring in more than one row, with their row counts.

    NULL is a key value like any other, so repeated NULLs are reported.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def rows_outside(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Rows whose value is not in the list; NULL passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def missing_when(df: DataFrame, col: str, condition: Column) -> DataFrame:
    """Rows that meet a condition but lack a value."""
    return df.where(condition & F.col(col).isNull())


def present_when(df: DataFrame, col: str, condition: Column) -> DataFrame:
    """Rows that meet a condition but have a value."""
    return df.where(condition & F.col(col).isNotNull())


def orphans(
    child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Child rows whose key is NULL or has no parent row (exact match)."""
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return child.join(parent_keys, key, "left_anti")


def with_reference_flags(
    child: DataFrame,
    references: dict[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Adds one boolean column per reference: true when the key has a parent row.

    Parents are reduced to their distinct non-NULL keys, so the left joins
    never multiply child rows, and several reference checks plus row checks
    can then run as one aggregation over a single pass of the child.
    """
    out = child
    for flag, (parent, key) in references.items():
        keys = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
        out = out.join(keys, key, "left")
    return out.withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in references})


def count_rows(name: str, violating: DataFrame) -> DataFrame:
    """(check_name, violations) for a DataFrame of violating rows."""
    return violating.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def row_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Several row-level checks of one table in one aggregation.

    checks maps a check name to a condition that is true on violating rows.
    Returns one (check_name, violations) row per check.
    """
    counts = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"c{i}") for i, c in enumerate(checks.values())])
    pairs = [F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("violations"))
             for i, name in enumerate(checks)]
    return counts.select(F.inline(F.array(*pairs)))


def repeated_key_count(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """(check_name, number of key values occurring more than once)."""
    return count_rows(name, duplicate_keys(df, keys))


def report(parts: list[DataFrame]) -> DataFrame:
    """Union of (check_name, violations) parts with the pass flag."""
    union = reduce(DataFrame.unionByName, parts)
    return union.select(
        "check_name", F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )
