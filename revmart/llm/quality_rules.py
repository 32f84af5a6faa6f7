"""Document rules with a line labeller: a conditional random field marks content and boilerplate.

Base rules reject documents of very few words and those made of repeated passages.  For the others, a
linear-chain conditional random field labels every line as content or boilerplate from the line's
characters, words and repetitions and from its neighbours; the document stays when at least half of
its words stand in content lines.

The field is trained on a bounded sample of labelled documents.  Their lines take their document's label,
except lines of poor documents that look like those of good ones.  Decoding covers every line of every
document.

A null or blank text has no words and is rejected.  Repeated rows are judged alike.  An empty table
gives an empty result.  Without usable labels every line counts as content.  Extra columns are kept
by keep_documents and never read by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.llm.blocks import BANG, BAR, DIGIT, POINT, SPACE, SYMBOL, TAIL, UPPER, LOWER, Block, text_blocks
from revmart.llm.crf import LineField

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
#: Training documents of each label, and the most lines that one of them may have.
SAMPLE_DOCUMENTS = 400
SAMPLE_LINES = 80
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def line_features(block: Block) -> np.ndarray:
    """Features of every line, each between 0 and about 1, with a constant first."""
    kinds, words = block.classes, block.line_words
    chars = np.maximum(kinds.sum(1) - kinds[:, TAIL] - kinds[:, SPACE], 1)
    per_word = np.maximum(words, 1)
    line_of_word = np.repeat(np.arange(len(words)), words)
    repeated = np.bincount(line_of_word, block.repeated_word, len(words))
    columns = [
        np.ones(len(words)),
        words == 0,
        np.log1p(words) / 5,
        kinds[:, SYMBOL] / chars,
        kinds[:, UPPER] / np.maximum(kinds[:, UPPER] + kinds[:, LOWER], 1),
        kinds[:, DIGIT] / chars,
        np.minimum(kinds[:, BANG] / per_word, 2),
        np.minimum(kinds[:, BAR] / per_word, 2),
        np.minimum(kinds[:, POINT] / per_word, 2),
        chars / per_word / 20,
        repeated / per_word,
        block.repeated_line,
    ]
    return np.stack(columns, 1).astype(float)


def base_counts(block: Block) -> list[np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines and words in repeated runs."""
    kinds = np.add.reduceat(block.classes, block.first_line[:-1]) if block.size else block.classes
    chars = kinds.sum(1) - kinds[:, TAIL] - kinds[:, SPACE]
    repeated_lines = block.per_doc(block.line_doc, block.repeated_line).astype(np.int64)
    repeated_words = block.per_doc(block.word_doc, block.repeated_word).astype(np.int64)
    return [block.n_words, chars, kinds[:, SYMBOL] + kinds[:, BAR], repeated_lines, repeated_words]


def _fitted(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> LineField:
    """The field trained on the sample; labels holds an id and a label of 1 (good) or 0."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter("label in (0, 1)")
    order = F.xxhash64(F.col("id"))
    sample = labels.filter("label = 0").orderBy(order).limit(SAMPLE_DOCUMENTS).union(labels.filter("label = 1").orderBy(order).limit(SAMPLE_DOCUMENTS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").select("label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column(1)):
                found = line_features(block).astype(np.float32)
                lines = [found[a:b].tobytes() for a, b in zip(block.first_line[:-1], block.first_line[1:], strict=True)]
                few = pa.array((block.n_lines <= SAMPLE_LINES) & (block.n_words > 0))
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(lines, pa.binary())], ["label", "lines"]).filter(few)

    found = texts.mapInArrow(features, "label int, lines binary").orderBy(F.xxhash64("lines")).limit(2 * SAMPLE_DOCUMENTS).collect()
    width = line_features(Block([b""])).shape[1]
    if len({row.label for row in found}) < 2:
        return LineField(np.eye(width)[0], np.zeros((2, 2)))
    lines = [np.frombuffer(row.lines, np.float32).reshape(-1, width) for row in found]
    size = np.array([len(x) for x in lines])
    features, good = np.concatenate(lines).astype(float), np.repeat([row.label for row in found], size)
    # Poor documents hold some good lines: a fit on single lines tells them, then neighbours count.
    alone = LineField.fit(features, good, np.ones(len(good), int))
    return LineField.fit(features, np.where(features @ alone.weights > 0, 1, good), size)


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per document: id, the base counts, base_failed, content_share and kept."""
    field = _fitted(docs, labels, id_col, text_col, label_col)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, content_share double, kept boolean"
    names = ["id", *COUNTS, "base_failed", "content_share", "kept"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], *map(pa.array, verdicts(block, field))], names)

    return docs.select(id_col, text_col).mapInArrow(judged, schema)


def verdicts(block: Block, field: LineField) -> list[np.ndarray]:
    """The base counts of each text, whether it fails the base rules, its content share and verdict."""
    counts = base_counts(block)
    words, repeated = counts[0], counts[-1]
    content = field.decode(line_features(block), block.n_lines)
    share = block.per_doc(block.line_doc, content * block.line_words) / np.maximum(words, 1)
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    return [*counts, failed, share, ~failed & (share >= MIN_CONTENT_SHARE)]


def keep_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    field = _fitted(docs, labels, id_col, text_col, label_col)

    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        found = [verdicts(block, field)[-1] for _, block in text_blocks(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.bool_())

    return docs.filter(kept(F.col(text_col)))
