"""Type-1 maintenance of the customer dimension from a change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.parsing import epoch_micros
from revmart.operators.sequences import with_previous

ATTRIBUTES = ["customer_name", "country_code", "customer_segment", "industry"]
MERGED_COLUMNS = ["customer_id", *ATTRIBUTES, "updated_at"]


def latest_changes(updates: DataFrame, keys: tuple[str, ...] | list[str] = ("customer_id",)) -> DataFrame:
    """Per customer (or other keys), the newest change (a full image of the attributes).

    Newest is the greatest updated_at, ties to the greatest change_source,
    then country, segment, industry and name (NULL lowest).  Changes without
    a time are ignored.  The pick is a max over a struct, an aggregate that
    is partially applied on every map task, so a customer with a flood of
    changes is never gathered in one place.
    """
    order = ["updated_at", "change_source", "country_code", "customer_segment", "industry", "customer_name"]
    return updates.where(F.col("updated_at").isNotNull()).groupBy(*keys).agg(
        F.max(F.struct(*order)).alias("c")
    ).select(*keys, *[F.col(f"c.{a}").alias(a) for a in ATTRIBUTES], F.col("c.updated_at").alias("updated_at"))


def scd1_merge(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrites dimension rows by customer id with the latest change.

    Changed ids collapse to one row holding the change (NULLs overwrite);
    ids only in the feed are inserted; every other row passes unchanged,
    repeats included, with a NULL updated_at.  Applying the same feed again
    gives the same result.  No customer is ever deleted.
    """
    changes = latest_changes(updates)
    untouched = dim.join(changes.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", *ATTRIBUTES, F.lit(None).cast("timestamp_ntz").alias("updated_at")
    )
    return untouched.unionByName(changes.select(*MERGED_COLUMNS))


HISTORY_COLUMNS = ["customer_id", *ATTRIBUTES, "valid_from", "valid_to", "is_current", "source"]


def scd2_history(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Type-2 history of every customer: one row per version with its validity.

    Versions of a customer (exact-text id, NULL ids left out) are its
    dimension row (the newest one when the id repeats), and each change of
    the feed, valid from its update time (one change per time, picked as the
    type-1 merge picks).  Changes overwrite the dimension, so its row comes
    before all of them; it is valid from its creation time, or from NULL when
    the first change is older than that.  A version is valid until the next
    one starts; the last is current and equals the type-1 row.  Finding
    the next version is an ordered scan that splits a customer with a huge
    change history across tasks.
    """
    initial = dim.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.struct("created_at", *ATTRIBUTES)).alias("v")
    ).select("customer_id", *[F.col(f"v.{a}").alias(a) for a in ATTRIBUTES],
             F.col("v.created_at").alias("valid_from"), F.lit(0).alias("kind"), F.lit("dimension").alias("source"))
    order = ["change_source", "country_code", "customer_segment", "industry", "customer_name"]
    changes = updates.where(F.col("updated_at").isNotNull()).groupBy("customer_id", "updated_at").agg(
        F.max(F.struct(*order)).alias("c")
    ).select("customer_id", *[F.col(f"c.{a}").alias(a) for a in ATTRIBUTES],
             F.col("updated_at").alias("valid_from"), F.lit(1).alias("kind"), F.col("c.change_source").alias("source"))
    versions = initial.unionByName(changes).withColumns({
        # descending position: later versions first, a missing start time last
        "_rev_from": F.coalesce(-epoch_micros("valid_from"), F.lit(2 ** 62).cast("long")),
        "_rev_kind": -F.col("kind"),
    })
    seq = with_previous(versions, ["customer_id"], ["_rev_kind", "_rev_from"], ["valid_from"])
    return seq.select(
        "customer_id", *ATTRIBUTES,
        F.when((F.col("kind") == 1) | ~F.col("has_prev") | (F.col("valid_from") <= F.col("prev_valid_from")), F.col("valid_from"))
        .alias("valid_from"),
        F.when(F.col("has_prev"), F.col("prev_valid_from")).alias("valid_to"),
        (~F.col("has_prev")).alias("is_current"), "source",
    )
