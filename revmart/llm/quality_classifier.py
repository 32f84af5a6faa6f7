"""A quality score from document statistics: kernel ridge regression by random Fourier features.

Each document is described by shares of characters, words and repetitions.  Random Fourier features of
these statistics approximate a Gaussian kernel, so a linear ridge fit on them is a kernel fit.  Every
task sums the normal equations of its labelled rows, and Spark adds those sums, so training covers
all labelled rows with a fixed amount of data sent to the driver.  Isotonic regression on labelled rows
that the fit has not seen turns its values into probabilities.

A null or empty text is scored like any other, from its statistics.  Rows whose label is null or not 0
or 1 don't train.  With no labels of both kinds every score is the share of label 1, or 0.5.  Repeated
rows get equal scores, an empty table an empty result.  Extra columns are kept by keep_documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revmart.llm.blocks import BANG, BAR, DIGIT, LOWER, OTHER, POINT, SPACE, SYMBOL, TAIL, UPPER, WIDE, Block, first_of_equal, text_blocks
from revmart.llm.work import stored

FEATURES = 256
RIDGE = 1e-3
#: Steps of the score at which the calibration counts labels.
STEPS = 1000
THRESHOLD = 0.3


def statistics(block: Block) -> np.ndarray:
    """Statistics of every text, each scaled to lie between 0 and about 1."""
    kinds = np.add.reduceat(block.classes, block.first_line[:-1]) if block.size else block.classes
    words = np.maximum(block.n_words, 1)
    chars = np.maximum(kinds.sum(1) - kinds[:, TAIL] - kinds[:, SPACE], 1)
    own = block.word_hash + block.word_doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    columns = [
        block.n_words == 0,
        np.log1p(block.n_words) / 10,
        np.minimum(chars / words / 20, 2),
        np.log1p(block.n_lines) / 8,
        *(kinds[:, k] / chars for k in (SYMBOL, BAR, BANG, DIGIT, POINT, OTHER, WIDE)),
        kinds[:, UPPER] / np.maximum(kinds[:, UPPER] + kinds[:, LOWER], 1),
        np.minimum(kinds[:, BAR] / words, 1),
        np.minimum(kinds[:, BANG] / words, 1),
        np.minimum(kinds[:, SYMBOL] / words / 3, 1),
        block.per_doc(block.word_doc, first_of_equal(own)) / words,
        block.per_doc(block.word_doc, block.repeated_word) / words,
        block.per_doc(block.line_doc, block.repeated_line) / np.maximum(block.n_lines, 1),
    ]
    return np.stack(columns, 1).astype(float)


@F.arrow_udf(T.BinaryType())
def text_statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each text as 64-bit floats."""
    return pa.array([row.tobytes() for _, block in text_blocks(texts) for row in statistics(block)], pa.binary())


class QualityModel:
    """Scores statistics; the parts are set one after another while it is trained."""

    def __init__(self, seed: int = 5) -> None:
        width = statistics(Block([b""])).shape[1]
        draw = np.random.default_rng(seed)
        self.directions = draw.normal(0, 2.0, (width, FEATURES))
        self.phases = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.knots, self.values = np.array([0.0]), np.array([0.5])

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.sqrt(2 / FEATURES) * np.cos(stats @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, 0, 1)

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores; a hundredth of the uncalibrated value orders the rows of one level."""
        raw = self.raw(stats)
        return 0.99 * np.interp(raw, self.knots, self.values) + 0.01 * raw


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to values (pooling adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            last, pool = pools.pop(), pools[-1]
            total = pool[1] + last[1]
            pool[:] = [(pool[0] * pool[1] + last[0] * last[1]) / total, total, pool[2] + last[2]]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _stats_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)


def fit(rows: DataFrame) -> QualityModel:
    """Trains on rows (stats, label, calibrates): those with calibrates set the calibration."""
    model = QualityModel()
    size = FEATURES + 2

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = np.column_stack([model.features(_stats_of(batch.column(0))), batch.column(1).to_numpy()])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], ["line", "sums"])

    def added(group: pa.Table) -> pa.Table:
        total = _stats_of(group.column("sums")).sum(0)
        return pa.table({"line": group.column("line")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "line int, sums binary"
    lines = rows.filter("not calibrates").select("stats", "label").mapInArrow(equations, schema).groupBy("line").applyInArrow(added, schema).collect()
    if not lines:
        return model
    sums = np.stack([np.frombuffer(r.sums, float) for r in sorted(lines, key=lambda r: r.line)])
    count, good = sums[-2, -2], sums[-2, -1]
    if not 0 < good < count:
        model.values = np.array([good / count if count else 0.5])
        return model
    model.weights = np.linalg.solve(sums[:-1, :-1] + RIDGE * count * np.eye(size - 1) / FEATURES, sums[:-1, -1])

    @F.arrow_udf("double")
    def raw(stats: pa.Array) -> pa.Array:
        return pa.array(model.raw(_stats_of(stats)))

    steps = rows.filter("calibrates").groupBy(F.round(raw("stats") * STEPS).cast("int").alias("step"))
    found = sorted(steps.agg(F.count("*").alias("n"), F.avg("label").alias("good")).collect())
    if found:
        step, n, share = map(np.array, zip(*found, strict=True))
        model.knots, model.values = step / STEPS, isotonic(share.astype(float), n.astype(float))
    else:
        model.knots, model.values = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def remainder(id_: Column) -> Column:
    """CRC-32 of the id's text modulo 5; rows with 0 are held out from training."""
    return F.crc32(F.coalesce(id_.cast("string"), F.lit(""))) % 5


def train(described: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> QualityModel:
    """The model of the labelled rows of described (id, stats) that aren't held out."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).filter("label in (0, 1)")
    fold = remainder(F.col("id"))
    return fit(described.join(labels.filter(fold != 0), "id").select("stats", "label", (fold == 1).alias("calibrates")))


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and statistics of every document."""
    return docs.select(F.col(id_col).alias("id"), text_statistics(F.col(text_col)).alias("stats"))


def score_column(model: QualityModel, stats: Column) -> Column:
    """Score of each row of statistics."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.score(_stats_of(column)))

    return score(stats)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """id, held_out, score and predicted (1 from THRESHOLD on) of every document."""
    described = stored(describe(docs, id_col, text_col), "text-statistics")
    model = train(described, labels, id_col, label_col)
    scored = described.select("id", (remainder(F.col("id")) == 0).alias("held_out"), score_column(model, F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", known: DataFrame | None = None) -> DataFrame:
    """The documents whose score reaches THRESHOLD, with all their columns.

    known holds the documents to learn from where docs lack some of the labelled ones, as after a
    filter that has removed most poor documents.
    """
    model = train(describe(docs if known is None else known, id_col, text_col), labels, id_col, label_col)
    return docs.filter(score_column(model, text_statistics(F.col(text_col))) >= THRESHOLD)
