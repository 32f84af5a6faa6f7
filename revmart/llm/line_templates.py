"""Removal of lines that recur across documents, found as templates of a fixed-depth log tree.

As log parsers do, every line walks a tree of fixed depth: its number of words, then its first three
words, with words that hold a digit read as a variable field.  A leaf has any number of
templates: each is a group of lines linked by agreeing in enough of the places behind these words, and
its other places are variable fields too; a line without a link is a template of its own.  Half of the
places are enough in long lines, short ones need four in five, and lines of up to seven words must be
equal.

Lines meet by what they have in common: runs of 2, 4, 8 and more places, and the whole line but one
place.  Each is compared with two lines of every such part at most, so the work grows with the text and
not with a leaf's pairs, and lines that differ in one word always meet.  A template found in two or more documents is dropped
from all of them but the one with the smallest id.  Lines of up to seven words also recur by chance, the
more often the larger the corpus, so they must stand in one of 200 documents as well.

Everything is counted by pre-aggregated groups of hashes, so a leaf or a template may hold any share of
the lines.  A null text stays null, blank lines are kept, and a line's repeats within one document count
once.  Rows that repeat an id count as one document, and each loses the recurring lines of its own text; rows with a null id are
returned as they are.  An empty table gives an empty result.  All other columns are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.llm.blocks import CLASS_OF, DIGIT, WORD_WEIGHT, Block, mixed, text_blocks
from revmart.llm.components import connected_components
from revmart.llm.work import stored

LEADING_WORDS = 3
#: Lines with fewer places behind the leading words than this must agree in all of them.
FREE_PLACES = 5
MIN_DOCUMENTS = 2
#: Share of all documents that such short lines must stand in to count as recurring.
SHORT_LINE_SHARE = 0.005


def _masked_words(block: Block) -> np.ndarray:
    """Hash of every word; words that hold a digit are equal."""
    digits = np.append(0, np.cumsum(CLASS_OF[block.data] == DIGIT))
    return np.where(digits[block.word_end] > digits[block.word_start], np.uint64(1), block.word_hash)


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, version (hash of the text), number, leaf, line (hash of its masked words) and words of every
    line with words."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column(1)):
                word = _masked_words(block)
                lines = np.flatnonzero(block.line_words)
                count = block.line_words[lines]
                first = np.cumsum(count) - count
                place = np.arange(len(word)) - np.repeat(first, count)
                whole = np.add.reduceat(mixed(word + mixed(place.astype(np.uint64))), first) if len(first) else np.zeros(0, np.uint64)
                leaf = mixed(count.astype(np.uint64))
                for k in range(LEADING_WORDS):
                    longer = count > k
                    leaf[longer] += word[first[longer] + k] * WORD_WEIGHT[k]
                doc = block.line_doc[lines]
                columns = [
                    *(batch.column(k)[rows].take(pa.array(doc)) for k in (0, 2)),
                    pa.array((lines - block.first_line[doc]).astype(np.int32)),
                    *(pa.array(mixed(x).view(np.int64)) for x in (leaf, whole)),
                    pa.array(count.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "version", "number", "leaf", "line", "words"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, F.xxhash64(text_col)).mapInArrow(parsed, f"id {kind}, version long, number int, leaf long, line long, words int")


def _enough(places: Column) -> Column:
    """How many of so many places behind the leading words must agree."""
    return F.greatest(F.ceil(places / 2), F.least(F.ceil(places * 4 / 5), F.lit(8)))


def _places(docs: DataFrame, lines: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """line, leaf and the words behind the leading ones of the distinct lines that may have a template."""
    distinct = lines.filter(F.col("words") >= LEADING_WORDS + FREE_PLACES).groupBy("leaf", "line").agg(F.min(F.struct("id", "version", "number")).alias("at"))
    several = distinct.groupBy("leaf").agg(F.count("*").alias("lines")).filter("lines > 1")
    chosen = distinct.join(several, "leaf").groupBy("at.id", "at.version").agg(F.collect_list(F.struct("at.number", "leaf", "line")).alias("chosen"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column(0)):
                wanted = batch.column(1)[rows]
                number, leaf, line = wanted.flatten().flatten()
                at = np.repeat(block.first_line[:-1], wanted.value_lengths().to_numpy()) + number.to_numpy()
                count = block.line_words[at] - LEADING_WORDS
                end = np.cumsum(count)
                first = (np.cumsum(block.line_words) - block.line_words)[at] + LEADING_WORDS
                word = _masked_words(block)[np.arange(count.sum()) + np.repeat(first - end + count, count)]
                words = pa.ListArray.from_arrays(np.append(0, end).astype(np.int32), word.view(np.int64))
                yield pa.RecordBatch.from_arrays([line, leaf, words], ["line", "leaf", "words"])

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    texts = texts.join(chosen, ["id", "version"]).groupBy("id", "version")
    texts = texts.agg(F.first("text").alias("text"), F.first("chosen").alias("chosen")).select("text", "chosen")
    return texts.mapInArrow(listed, "line long, leaf long, words array<long>")


def _parts(places: DataFrame) -> DataFrame:
    """part (a hash) and line of what each line may have in common with others of its leaf."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 10000):
                line, leaf, words = batch.slice(begin, 10000).columns
                count = words.value_lengths().to_numpy().astype(np.int64)
                first = np.cumsum(count) - count
                owner = np.repeat(np.arange(len(count)), count)
                place = np.arange(len(owner)) - first[owner]
                value = mixed(words.flatten().to_numpy().view(np.uint64) + mixed(place.astype(np.uint64)))
                parts, owners = [np.add.reduceat(value, first)[owner] - value + mixed(~place.astype(np.uint64))], [owner]
                size = 2
                while size < count.max():
                    start = np.flatnonzero(place % size == 0)
                    smaller = count[owner[start]] > size
                    parts.append(np.add.reduceat(value, start)[smaller])
                    owners.append(owner[start][smaller])
                    size *= 2
                owner = np.concatenate(owners)
                part = mixed(np.concatenate(parts) + mixed(leaf.to_numpy().view(np.uint64))[owner])
                yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), line.take(pa.array(owner))], ["part", "line"])

    return places.select("line", "leaf", "words").mapInArrow(cut, "part long, line long")


def _general_lines(docs: DataFrame, lines: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """line and template of the lines that share a template with other lines."""
    places = stored(_places(docs, lines, id_col, text_col), "leaf-places")
    parts = stored(_parts(places), "line-parts")
    ends = parts.groupBy("part").agg(F.min("line").alias("low"), F.max("line").alias("high")).filter("low <> high")
    pairs = parts.join(ends, "part").select("line", F.explode(F.array("low", "high")).alias("other")).filter("line <> other")
    pairs = pairs.select(F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b")).distinct()
    side = lambda name: places.select(F.col("line").alias(name), F.col("words").alias(f"words_{name}"))
    agreeing = F.size(F.filter(F.zip_with("words_a", "words_b", lambda x, y: x == y), lambda same: same))
    links = pairs.join(side("a"), "a").join(side("b"), "b").filter(agreeing >= _enough(F.size("words_a"))).select("a", "b")
    return connected_components(stored(links, "line-links")).select(F.col("node").alias("line"), F.col("component").alias("template"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = MIN_DOCUMENTS, short_line_share: float = SHORT_LINE_SHARE) -> DataFrame:
    """docs without the lines of recurring templates, and dropped_lines, the number of lines gone, which
    takes the place of a column of that name."""
    lines = stored(_lines(docs, id_col, text_col).filter("id is not null"), "document-lines")
    general = stored(_general_lines(docs, lines, id_col, text_col), "general-lines")
    short = (F.col("words") < LEADING_WORDS + FREE_PLACES).alias("short")
    named = lines.join(general, "line", "left").select("id", "version", "number", short, F.coalesce("template", "line").alias("template"))
    recurring = named.select("template", "short", "id").distinct().groupBy("template", "short").agg(F.count("*").alias("documents"), F.min("id").alias("first_id"))
    least = F.when(F.col("short"), max(min_documents, math.ceil(short_line_share * docs.count()))).otherwise(min_documents)
    gone = named.join(recurring.filter(F.col("documents") >= least).drop("short"), "template").filter("id > first_id")
    gone = gone.groupBy(F.col("id").alias("losing_id"), "version").agg(F.collect_set("number").alias("gone"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("own_id"), F.col(text_col).alias("own_text"))
    rows = rows.join(gone, (F.col("own_id") == F.col("losing_id")) & (F.xxhash64("own_text") == F.col("version")), "left")
    left = F.filter(F.split("own_text", "\n"), lambda _, k: ~F.array_contains("gone", k))
    text = F.when(F.col("gone").isNull(), F.col("own_text")).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c != "dropped_lines"]
    return rows.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("dropped_lines"))
