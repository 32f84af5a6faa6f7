"""Near-duplicate groups by an exact Jaccard join on word shingles (universe-partition pigeonhole).

A document is the set of its distinct five-word shingles, after lower-casing A-Z.  Two documents link
when their sets have a Jaccard similarity of at least 0.75; groups are what links connect.

Sets are dealt into bands by size.  Every band cuts the universe of shingles into segments by hash, so
many that two similar sets, which differ in few shingles, must agree in a segment in which they have
shingles at all.  A set's content in one segment is one signature.  Allocation follows cost: a set
whose filled segments outnumber its possible differences gives one signature for each; only a set
that falls short also gives the signatures with one shingle deleted, and if need be single shingles.

The count of filled segments less the possible differences is also the least number of signatures that
a set shares with any partner.  Most documents share fewer with all others together and are settled by
one pass.  Only the rest are compared, by their full sets: first with a few sets of their signatures'
groups, which joins large groups of copies with few comparisons, then across the groups still apart that
share signatures, where two sets must also have one of their rarest shingles in common.

Shingles count as equal when their 54-bit hashes do.  Equal sets are one node and are compared once.
A null or blank text has no shingles and links with nothing.  Rows that repeat an id share its group.
An empty table gives an empty result, and only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmart.llm.blocks import first_of_equal, mixed, text_blocks
from revmart.llm.components import connected_components
from revmart.llm.work import stored

#: Documents link when 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: First size of each band; a partner is in the same band or in the next.
BANDS = np.unique(np.ceil(2.5 ** np.arange(0, 40))).astype(np.int64)
#: Shingles in an average segment for the largest sets that a band meets.
FILL = 2.6
LEAST_SEGMENTS = 64
#: Sets from which on a signature counts as popular; such signatures are only used where they must be.
POPULAR_SETS = 16
#: Size classes for each factor of e in size; a set is only paired with classes that can hold partners.
SIZE_CLASSES = 16
#: Texts whose signatures are counted together before the shuffle.
SIGNED_TEXTS = 2500
#: Bytes of texts or shingles that a Python worker gets at a time, and rows of signatures that it returns at a time.
BATCH_BYTES = 4 << 20
RETURNED_ROWS = 1 << 16
#: Bits of the filter that picks the texts of comparable sets (16 MB for every executor, whatever the corpus).
FILTER_BITS = 1 << 27
#: Where the filter takes its two places from in a key, which is a hash.
FILTER_SHIFTS = (0, 32)
#: Masks that put keys, which are hashes, into different orders.
ORDERS = [int(x) >> 1 for x in mixed(np.arange(1, 3, dtype=np.uint64))]


def _differences(size: np.ndarray) -> np.ndarray:
    """The most shingles in which a set of this size can differ from a similar one."""
    return size * (100 - SIMILAR) // SIMILAR


def signatures(values: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of sets that lie behind one another in rising order (size of each): the signatures,
    the number of each one's set, and the fewest that each set shares with a similar one."""
    found, owners = [], []
    least = np.full(len(size), np.iinfo(np.int64).max)
    band = np.searchsorted(BANDS, size, "right") - 1
    reaches_down = (band > 0) & (100 * (BANDS[np.maximum(band, 0)] - 1) >= SIMILAR * size)
    for chosen, lower in ((size > 0, 0), (reaches_down, 1)):
        sets = np.flatnonzero(chosen)
        if not len(sets):
            continue
        token = values[np.repeat(chosen, size)]
        owner = np.repeat(sets, size[sets])
        own = band[sets] - lower
        segments = np.maximum(LEAST_SEGMENTS, np.ceil((BANDS[own + 1] - 1) * 100 / SIMILAR / FILL)).astype(np.uint64)
        segment = (token >> np.uint64(22)) * np.repeat(segments, size[sets]) >> np.uint64(32)
        place = mixed(segment + np.repeat(own.astype(np.uint64) << np.uint64(40), size[sets]))
        new = np.append(True, (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1]))
        start = np.flatnonzero(new)
        weight = mixed(token)
        total = np.add.reduceat(weight, start)
        filled = np.bincount(owner[start], minlength=len(size))
        spare = filled - _differences(size)
        least[sets] = np.minimum(least[sets], np.maximum(spare[sets], 1))
        found.append(mixed(total + place[start]))
        owners.append(owner[start])
        many = np.diff(start, append=len(token))
        credit = np.bincount(owner[start], np.minimum(many, 2), len(size)) - _differences(size)
        group = np.cumsum(new) - 1
        deleted = (spare[owner] < 1) & (many[group] > 1)
        single = (credit[owner] < 1) & (many[group] > 2)
        found += [mixed(total[group[deleted]] - weight[deleted] + place[deleted]), mixed(weight[single] + place[single])]
        owners += [owner[deleted], owner[single]]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), least
    return np.concatenate(found), np.concatenate(owners), least


def _keys(values: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set."""
    total = np.append(np.uint64(0), np.cumsum(mixed(values + np.uint64(1)), dtype=np.uint64))
    end = np.cumsum(size)
    return mixed(total[end] - total[end - size] + size.astype(np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles and key of every document's set; without shingles the key is null."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column(1), lower=True):
                values, size = block.shingle_sets()
                key = pa.array(_keys(values, size), mask=size == 0)
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(size), key], ["id", "n_shingles", "key"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(described, f"id {kind}, n_shingles long, key long")


def _may_link(docs: DataFrame, text_col: str) -> DataFrame:
    """key of the sets that share enough signatures with other sets to have a partner.

    Signatures that several sets of one batch share are counted there; one nameless row stands for
    them in the shuffle.  So a group of any size adds a row for each batch at most.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part.slice(k, SIGNED_TEXTS) for part in batches for k in range(0, len(part), SIGNED_TEXTS)):
            parts = []
            for _, block in text_blocks(batch.column(0), lower=True):
                values, size = block.shingle_sets()
                signature, owner, least = signatures(values, size)
                parts.append((signature, _keys(values, size)[owner], least[owner]))
            if not parts:
                continue
            signature, key, least = map(np.concatenate, zip(*parts, strict=True))
            parts.clear()
            once = first_of_equal(signature + mixed(key.view(np.uint64)))
            signature, key, least = signature[once], key[once], least[once]
            alone, first = first_of_equal(signature, both=True), first_of_equal(signature)
            own, place, owner = np.unique(key, return_index=True, return_inverse=True)
            met = np.bincount(owner, ~alone).astype(np.int32)
            group = first & ~alone
            yield from _signed(signature[alone], key[alone], np.ones(alone.sum(), np.int32), None)
            yield from _signed(signature[group], np.zeros(group.sum(), np.int64), np.zeros(group.sum(), np.int32), None)
            yield from _signed(mixed(own.view(np.uint64)), own, -1 - met, np.minimum(least[place], 2**31 - 1))

    def _signed(signature, key, count, least) -> Iterator[pa.RecordBatch]:
        least = np.zeros(len(key), np.int32) if least is None else least.astype(np.int32)
        rows = pa.RecordBatch.from_arrays([*map(pa.array, (signature.view(np.int64), key, count, least))], ["signature", "key", "count", "least"])
        return (rows.slice(k, RETURNED_ROWS) for k in range(0, len(rows), RETURNED_ROWS))

    rows = docs.select(text_col).mapInArrow(signed, "signature long, key long, count int, least int")
    group = "over (partition by signature)"
    shared = rows.selectExpr("key", "count", "least", f"min(key) {group} <> max(key) {group} as shared")
    # Counts below zero sum up a set's batch, less one, and hold whatever other rows there are.
    counted = shared.filter("count < 0 or count > 0 and shared").groupBy("key")
    counted = counted.agg(F.sum(F.expr("if(count < 0, -1 - count, count)")).alias("n"), F.max("least").alias("least"))
    return counted.filter("n >= least").select("key", "n")


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of keys: every key has its two bits set, most other keys don't.

    The bits are combined on the executors; the driver gets FILTER_BITS at most.
    """
    bit = F.explode(F.array(*[F.shiftrightunsigned("key", shift).bitwiseAND(FILTER_BITS - 1) for shift in FILTER_SHIFTS]))
    words = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
    words = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    found = np.zeros(FILTER_BITS >> 6, np.int64)
    found[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return found


def _maybe_in(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Marks the keys that the filter can't rule out."""
    out = np.ones(len(keys), bool)
    for shift in FILTER_SHIFTS:
        bit = (keys.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & (FILTER_BITS - 1)
        out &= found[bit >> 6] >> (bit & 63) & 1 > 0
    return out


def _comparable(docs: DataFrame, text_col: str) -> DataFrame:
    """key, n (shared signatures) and shingles of each distinct set that may have a partner.

    Shingles are made again where the texts are read and leave there for keys in the filter only, once
    for each batch; the join by key then drops the few that the filter let through.
    """
    few = stored(_may_link(docs, text_col), "shared-signatures", batch_bytes=BATCH_BYTES)
    wanted = docs.sparkSession.sparkContext.broadcast(_key_filter(few))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.int64)
            for _, block in text_blocks(batch.column(0), lower=True):
                values, size = block.shingle_sets()
                keys = _keys(values, size)
                chosen = (size > 0) & _maybe_in(wanted.value, keys) & first_of_equal(keys.view(np.uint64)) & ~np.isin(keys, seen)
                seen = np.append(seen, keys[chosen])
                ends = np.append(0, np.cumsum(size[chosen])).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, values[np.repeat(chosen, size)].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(keys[chosen]), lists], ["key", "shingles"])

    found = docs.select(text_col).mapInArrow(listed, "key long, shingles array<long>")
    return stored(found.join(few, "key").dropDuplicates(["key"]).select("key", "n", "shingles"), "comparable-sets", batch_bytes=BATCH_BYTES)


def _members(comparable: DataFrame) -> DataFrame:
    """signature, key, n, size and least (signatures shared with any partner) of the comparable sets."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                rows = batch.slice(begin, 1000)
                size = rows.column(2).value_lengths().to_numpy().astype(np.int64)
                signature, owner, least = signatures(rows.column(2).flatten().to_numpy().view(np.uint64), size)
                of_set = [rows.column(0).take(pa.array(owner)), rows.column(1).take(pa.array(owner)), pa.array(size[owner]), pa.array(least[owner])]
                yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), *of_set], ["signature", "key", "n", "size", "least"])

    return comparable.select("key", "n", "shingles").mapInArrow(signed, "signature long, key long, n long, size long, least long")


def _telling(members: DataFrame) -> DataFrame:
    """The members without signatures of one set, and without the popular signatures of the sets that
    can spare them: those that share others with any partner even so.

    needs is the least number of the remaining signatures that a set shares with a partner.
    """
    sets = members.groupBy("signature").agg(F.count("*").alias("sets")).filter("sets > 1")
    met = stored(members.join(sets, "signature"), "met-signatures")
    popular = met.filter(F.col("sets") > POPULAR_SETS).groupBy("key").agg(F.count("*").alias("popular"))
    met = met.join(popular, "key", "left").withColumn("needs", F.col("least") - F.coalesce("popular", F.lit(0)))
    return met.filter((F.col("sets") <= POPULAR_SETS) | (F.col("needs") < 1)).select("signature", "key", "n", "size", "needs")


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of a set and a hub, at most two for each set, which join large groups of copies.

    Hubs of a signature are the set that shares most signatures overall and the first ones in some
    orders of the keys that are the same everywhere.  A set is compared with the hub that shares most
    overall, which is the same for most of a large group, and with the one nearest to it.
    """
    orders = [F.min(F.struct(F.col("key").bitwiseXOR(F.lit(mask)), "n", "key")) for mask in ORDERS]
    hubs = F.array(*[F.struct(x["n"].alias("n"), x["key"].alias("key")) for x in (F.max(F.struct("n", "key")), *orders)])
    group = members.groupBy("signature").agg(hubs.alias("hubs"), F.min("key").alias("low"), F.max("key").alias("high"))
    hubs = group.filter("low <> high").select("signature", F.explode(F.array_distinct("hubs")).alias("hub"))
    met = members.join(hubs, "signature").filter("key <> hub.key").groupBy("key", "hub").agg(F.count("*").alias("common"), F.first("needs").alias("needs"))
    chosen = met.filter("common >= needs").groupBy("key").agg(F.max("hub")["key"].alias("widest"), F.max(F.struct("common", "hub"))["hub"]["key"].alias("nearest"))
    pairs = chosen.select("key", F.explode(F.array_distinct(F.array("widest", "nearest"))).alias("hub"))
    return pairs.select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct()


def _linked(pairs: DataFrame, comparable: DataFrame) -> DataFrame:
    """The pairs (a, b) of keys whose sets are similar."""
    side = lambda name: comparable.select(F.col("key").alias(name), F.col("shingles").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * common >= SIMILAR * union).select("a", "b")


def _sets_apart(members: DataFrame, grouped: DataFrame, comparable: DataFrame) -> DataFrame:
    """key, component, size and shingles of the sets that share enough signatures with other groups."""
    placed = members.join(grouped.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    placed = stored(placed.select("signature", "key", "component", "size", "needs"), "placed-signatures")
    several = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    met = placed.join(several.select("signature"), "signature").groupBy("key", "component", "size", "needs").agg(F.count("*").alias("met"))
    return stored(met.filter("met >= needs").select("key", "component", "size").join(comparable.select("key", "shingles"), "key"), "sets-apart")


def _pairs_apart(apart: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets in different groups that may be similar.

    Every set's shingles are put in one order: first those that a single group holds, then by
    rising number of sets.  The first shingle that two similar sets have in common is followed by all
    others that they share, so it stands early in both.  A copy whose own edits fill these early
    places meets no other copy at all, however many there are.
    """
    shingles = apart.select("key", "component", "size", F.explode("shingles").alias("shingle"))
    known = shingles.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("component").alias("low"), F.max("component").alias("high"))
    known = known.filter("low <> high").select("shingle", "sets")
    # rest counts a set's shingles from this one on: the most that it can share with a set it first meets here.
    rest = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("sets"), F.desc("shingle")))
    early = shingles.join(known, "shingle").withColumn("rest", rest.cast("long")).filter(f"100 * rest >= {SIMILAR} * size")
    early = stored(early.select("shingle", "key", "component", "size", "rest"), "early-shingles")

    # Of two groups that meet in a shingle one isn't the largest there, so the largest isn't paired with itself.
    held = early.groupBy("shingle", "component").agg(F.count("*").alias("sets")).groupBy("shingle")
    held = held.agg(F.max(F.struct("sets", "component"))["component"].alias("largest"), F.count("*").alias("groups")).filter("groups > 1")
    size_class = lambda size: F.floor(F.log(size) * SIZE_CLASSES)
    fewest, most = F.expr(f"({SIMILAR} * size + 99) div 100"), F.expr(f"{100 + SIMILAR} * rest div {SIMILAR} - size")
    reached = F.explode(F.sequence(size_class(fewest), size_class(most))).alias("size_class")
    minor = early.join(held, "shingle").filter("component <> largest")
    minor = minor.select("shingle", reached, F.col("key").alias("a"), F.col("component").alias("component_a"), F.col("size").alias("size_a"), F.col("rest").alias("rest_a"))
    met = minor.join(early.withColumn("size_class", size_class(F.col("size"))), ["shingle", "size_class"])
    met = met.filter(f"component <> component_a and {100 + SIMILAR} * least(rest, rest_a) >= {SIMILAR} * (size + size_a)")
    return met.select(F.least("a", "key").alias("a"), F.greatest("a", "key").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest id that links reach."""
    sets = stored(shingle_sets(docs, id_col, text_col), "shingle-sets", batch_bytes=BATCH_BYTES)
    comparable = _comparable(docs, text_col)
    members = stored(_telling(stored(_members(comparable), "signature-members", batch_bytes=BATCH_BYTES)), "telling-members")

    links = stored(_linked(_hub_pairs(members), comparable), "links")
    grouped = connected_components(links)

    apart = _sets_apart(members, grouped, comparable)
    grouped = connected_components(links.unionByName(_linked(_pairs_apart(apart), comparable)))

    nodes = sets.filter("key is not null").groupBy("key").agg(F.min("id").alias("least_id"))
    nodes = nodes.join(grouped.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    nodes = stored(nodes, "shingle-nodes")
    least = nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = sets.join(nodes.join(least, "component").select("key", "component_id"), "key", "left")
    return found.select("id", "n_shingles", F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with all its columns."""
    groups = near_duplicate_groups(docs, id_col, text_col).filter("id <=> component_id")
    stays = stored(groups.select(F.col("id").alias("staying_id")).distinct(), "kept-ids")
    return docs.join(stays, docs[id_col].eqNullSafe(stays["staying_id"]), "left_semi")
