"""Exact de-duplication with a heavy-hitter split.

Texts are equal when they are identical after lower-casing A-Z.  Misra-Gries summaries of each task
find the digests that hold more than a small share of all rows; one exact, pre-aggregated count
verifies them and picks their surviving row.  Those few winners are broadcast, and the losing rows
of the heavy groups are settled where they are read.  Only the other digests are shuffled.  Their
groups are reduced to one row per task first and joined back, so none has to fit into one task.

Of equal texts the row with the largest id stays; a null id is smaller than any other.  Rows that
repeat an id and a text are copies like any others, and exactly one of them stays.  A null text
equals the empty text.  An empty table gives an empty result.  Other columns are never read by name,
so they may have any names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmart.llm.work import stored

#: Counters of a Misra-Gries summary, and so the most winners that are ever broadcast.
HEAVY_SLOTS = 1024


@F.arrow_udf(T.BinaryType())
def text_digest(text: pa.Array) -> pa.Array:
    """SHA-256 of each text in UTF-8 after lower-casing A-Z."""
    lowered = pc.ascii_lower(pc.fill_null(text, "")).cast(pa.binary())
    return pa.array([hashlib.sha256(t).digest() for t in lowered.to_pylist()], pa.binary())


def misra_gries(counts: dict[bytes, int], slots: int) -> dict[bytes, int]:
    """Shrinks a summary to the given number of counters; each count loses the same amount."""
    if len(counts) <= slots:
        return counts
    cut = sorted(counts.values(), reverse=True)[slots]
    return {key: n - cut for key, n in counts.items() if n > cut}


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, digest and row, a number that tells rows with equal ids apart."""
    digest = text_digest(F.col(text_col)).alias("digest")
    return stored(docs.select(F.col(id_col).alias("id"), digest, F.monotonically_increasing_id().alias("row")), "text-digests")


def _groups(rows: DataFrame) -> DataFrame:
    """digest, winner (id and row of the one that stays) and copies."""
    return rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("winner"), F.count("*").alias("copies"))


def heavy_groups(rows: DataFrame, slots: int = HEAVY_SLOTS) -> DataFrame:
    """The groups of the most frequent digests of rows (id, digest, row), at most slots.

    Any digest on more than 2 / slots of the rows is among them.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            found = pc.value_counts(batch.column(0))
            for key, n in zip(found.field(0).to_pylist(), found.field(1).to_pylist(), strict=True):
                counts[key] = counts.get(key, 0) + n
            counts = misra_gries(counts, slots)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["digest", "seen"])

    candidates = (
        rows.select("digest").mapInArrow(summaries, "digest binary, seen long")
        .groupBy("digest").agg(F.sum("seen").alias("seen"))
        .filter("seen > 1").orderBy(F.desc("seen"), "digest").limit(slots).select("digest")
    )
    return stored(_groups(rows.join(F.broadcast(candidates), "digest", "left_semi")), "heavy-copies")


def _placed(rows: DataFrame) -> DataFrame:
    """rows with the winner and copies of their groups, in the columns of find_copies."""
    alone = F.col("copies").isNull()
    return rows.select(
        "id",
        F.when(alone, F.col("id")).otherwise(F.col("winner.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("winner.row"))).alias("kept"),
        "digest",
    )


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = HEAVY_SLOTS) -> DataFrame:
    """One row per document: id, keep_id (the row that stays), group_size, kept and the text's digest."""
    rows = _digests(docs, id_col, text_col)
    heavy = heavy_groups(rows, slots)
    rest = rows.join(F.broadcast(heavy), "digest", "left_anti")
    several = _groups(rest).filter("copies > 1")
    return _placed(rows.join(F.broadcast(heavy), "digest")).unionByName(_placed(rest.join(several, "digest", "left")))


def _loses() -> Column:
    """True for the rows of a heavy group whose id stands behind its winner's."""
    return F.coalesce(F.col("id") < F.col("winner.id"), F.col("id").isNull() & F.col("winner.id").isNotNull())


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = HEAVY_SLOTS) -> DataFrame:
    """The documents that stay, with all their columns."""
    heavy = heavy_groups(_digests(docs, id_col, text_col), slots)
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    left = rows.join(F.broadcast(heavy), "digest", "left").filter(~_loses())
    # The order by a struct lets a null id win where all are null.
    return left.groupBy("digest").agg(F.max_by("doc", F.struct("id")).alias("doc")).select("doc.*")
