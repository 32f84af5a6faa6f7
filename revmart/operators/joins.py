"""Joins to dimensions.

No join is forced: Spark broadcasts a side whose known size is small and otherwise plans a shuffle
join, whose skewed partitions adaptive execution splits at run time (a hot customer or account never
lands whole in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def left_join_dimension(fact: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    """Left equi-join; every matching dimension row yields an output row.

    NULL keys never match, so their rows keep NULL attributes.  Repeated
    dimension keys multiply rows, as a relational join does.
    """
    return fact.join(dim, keys, "left")
