"""A licence scan: a trained paragraph classifier whose findings templates confirm.

Paragraphs are a text's lines.  A multinomial logistic regression on single words and word pairs tells
licence families from ordinary paragraphs and from licences of no known family.  It is trained on licence texts, whole
and in parts, on notices without the words that name their family, and on a bounded sample of the
corpus.  All other paragraphs set the probability that a family needs: one that at most one in a thousand
ordinary ones reaches, and 0.5 at least.  Below it a paragraph is of "unknown" family too.  Paragraphs
that name a licence or rights, or whose word pairs mostly stand in notices, don't count as ordinary; the
others are findings only when a template confirms them.

Findings are confirmed by runs of three words that they share with their family's texts: either a whole short
notice stands in the paragraph, or the paragraph has eight words or more and is a part of a licence.

Words of notices that ordinary paragraphs rarely use are features, so paragraphs without any
are passed by at once.  All steps are DataFrame operations and Spark ML.  Null and blank texts
have no findings, repeated rows have theirs each, and an empty table gives an empty result.  Only the
id and text columns are read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.llm.license_texts import LICENSE_TEXTS, NOTICES, ORDINARY_USES
from revmart.llm.work import stored

#: About so many documents, and at most so many of their paragraphs, stand for ordinary text in training.
SAMPLE_DOCUMENTS = 1000
SAMPLE_PARAGRAPHS = 5000
#: Share of the ordinary paragraphs beyond which a word is too common to tell a licence.
COMMON = 0.005
FALSE_ALARMS = 0.001
MIN_PROBABILITY = 0.5
#: Share of the runs of three words that a finding and its template must have in common.
CONFIRMED = 0.75
#: Words that a part of a licence needs to be told from a chance phrase.
PART_WORDS = 8
#: Word pairs of notices that a paragraph without telling words needs to count as one, and their share.
QUOTED_PAIRS = 3
QUOTED = 0.6
TELLING = ("license", "licensed", "licence", "licenced", "copyright", "reserved", "unlicense")
FAMILIES = ["none", "unknown", *NOTICES]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _runs(words: Column, size: int) -> Column:
    """All runs of so many neighbouring words."""
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    runs = F.transform(starts, lambda k: F.array_join(F.slice(words, k, size), " "))
    return F.when(F.size(words) >= size, runs).otherwise(F.array().cast("array<string>"))


def _pairs(words: Column) -> Column:
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.filter(F.zip_with(words, following, lambda a, b: F.concat_ws(" ", a, b)), lambda p: F.contains(p, F.lit(" ")))


def _held(terms: str, wanted: Iterable[str]) -> Column:
    """The terms of an array column that are wanted; all of them are letters, digits and spaces."""
    return F.expr(f"filter({terms}, t -> t in ({', '.join(map(repr, wanted))}))")


def _paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("paragraph", "content"))
    return lines.select("id", "paragraph", _words(F.col("content")).alias("words"))


def _plain_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table of constants."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _examples() -> list[dict]:
    """label and words of all notices, of parts of the licences, and of notices that name no family."""
    rows = [{"label": 0, "words": _plain_words(text)} for text in [*ORDINARY_USES, "none"]]
    homes: dict[str, set[str]] = {}
    for family, texts in NOTICES.items():
        for word in _plain_words(" ".join(texts)):
            homes.setdefault(word, set()).add(family)
    for family, texts in NOTICES.items():
        label = FAMILIES.index(family)
        for words in map(_plain_words, texts):
            rows.append({"label": label, "words": words})
            nameless = [w for w in words if len(homes[w]) > 1]
            if 3 <= len(nameless) < len(words):
                rows.append({"label": FAMILIES.index("unknown"), "words": nameless})
        for words in map(_plain_words, LICENSE_TEXTS[family].split("\n")):
            rows += [{"label": label, "words": part} for part in [words, *(words[k : k + 10] for k in range(0, len(words) - 5, 5))]]
    return rows


def _ordinary(known_words: Iterable[str], known_pairs: Iterable[str]) -> Column:
    """True for a paragraph (words and hits, those that notices use) that is no notice by its words."""
    pairs = F.size(F.filter(_pairs(F.col("words")), lambda p: p.isin(*known_pairs)))
    quoted = (pairs >= QUOTED_PAIRS) & (pairs >= QUOTED * (F.size("words") - 1))
    telling = F.arrays_overlap("hits", F.array(*map(F.lit, TELLING)))
    # Pairs are only built where most words are known.
    return (F.size("words") > 0) & ~telling & ~F.when(F.size("hits") >= QUOTED * F.size("words"), quoted).otherwise(False)


class LicenseModel:
    """The trained classifier with its features, the number of ordinary paragraphs and those
    (id, paragraph) that it was trained on."""

    def __init__(self, features: list[str], classifier: LogisticRegressionModel, ordinary: int, seen: DataFrame) -> None:
        self.features, self.classifier, self.ordinary, self.seen = features, classifier, ordinary, seen

    def probabilities(self, rows: DataFrame) -> DataFrame:
        """rows (words and any more) with the probability of each family."""
        return self.classifier.transform(_vectors(rows, self.features)).withColumn("chances", vector_to_array("probability")).select(*rows.columns, "chances")

    def least(self, scored: DataFrame) -> float:
        """The probability that a family needs, from all scored paragraphs that count as ordinary."""
        alarms = scored.filter("ordinary").join(self.seen, ["id", "paragraph"], "left_anti").select("probability")
        allowed, found = FALSE_ALARMS * (self.ordinary - self.seen.count()), alarms.count()
        if found <= allowed:
            return MIN_PROBABILITY
        reached = alarms.agg(F.percentile_approx("probability", 1 - max(allowed, 0) / found, 10000)).first()[0]
        return max(MIN_PROBABILITY, reached)


def _vectors(rows: DataFrame, features: list[str]) -> DataFrame:
    terms = rows.withColumn("terms", F.concat("words", _pairs(F.col("words"))))
    return CountVectorizerModel.from_vocabulary(features, inputCol="terms", outputCol="counts", binary=True).transform(terms)


def _notice_terms() -> tuple[list[str], list[str]]:
    """The words and the word pairs of all notices and licences."""
    rows = [row["words"] for row in _examples() if row["label"] > 1]
    return sorted({w for words in rows for w in words} | set(TELLING)), sorted({f"{a} {b}" for words in rows for a, b in zip(words, words[1:], strict=False)})


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenseModel:
    """Learns families from notices and ordinary text from a sample of docs."""
    spark = docs.sparkSession
    words, pairs = _notice_terms()
    ordinary = _ordinary(words, pairs)
    # The empty term stands in every ordinary paragraph and so counts them.
    found = _paragraphs(docs, id_col, text_col).withColumn("hits", _held("words", words))
    terms = found.select(F.when(ordinary, F.concat(F.array_distinct("hits"), F.array(F.lit("")))).alias("terms"))
    known = {r.term: r["count"] for r in terms.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    total = known.get("", 0)
    rare = {w for w in words if known.get(w, 0) <= COMMON * total}
    features = sorted(w for w in rare if len(w) > 1 and not w.isdigit()) + [p for p in pairs if not rare.isdisjoint(p.split())]

    share = SAMPLE_DOCUMENTS / max(docs.count(), SAMPLE_DOCUMENTS)
    chosen = docs.filter(F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 40)) < int(share * (1 << 40)))
    half = F.pmod(F.xxhash64("id", "paragraph"), F.lit(2)) == 0
    sample = _paragraphs(chosen, id_col, text_col).filter(half).withColumn("hits", _held("words", words)).filter(ordinary)
    sample = sample.select("id", "paragraph", "words").distinct().orderBy(F.xxhash64("id", "paragraph", "words")).limit(SAMPLE_PARAGRAPHS)
    sample = stored(sample, "ordinary-paragraphs")
    rows = _table(spark, _examples(), "label: double, words: array<string>").unionByName(sample.select(F.lit(0.0).alias("label"), "words"))
    weights = rows.groupBy("label").agg((1 / F.count("*")).alias("weight"))
    training = stored(rows.join(F.broadcast(weights), "label"), "license-training").coalesce(1)
    fit = LogisticRegression(labelCol="label", featuresCol="counts", weightCol="weight", regParam=0.0005, elasticNetParam=0.0, maxIter=60, family="multinomial")
    return LicenseModel(features, fit.fit(_vectors(training, features)), total, sample.select("id", "paragraph"))


def _templates(spark: SparkSession) -> DataFrame:
    """family, the runs of three words of each of its notices, and those of its whole texts."""
    rows = [{"family": f, "notices": [_plain_words(t) for t in texts], "lines": [_plain_words(t) for t in LICENSE_TEXTS[f].split("\n")]} for f, texts in NOTICES.items()]
    table = _table(spark, rows, "family: string, notices: array<array<string>>, lines: array<array<string>>")
    runs = lambda texts: F.transform(texts, lambda words: F.array_distinct(_runs(words, 3)))
    return table.select("family", runs("notices").alias("notices"), F.array_distinct(F.flatten(runs("lines"))).alias("parts"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every paragraph that is no ordinary text: id, paragraph (line from 0), family, probability,
    similarity (share of its runs of words in its family's texts, or of a notice's in it) and confirmed."""
    model = train(docs, id_col, text_col)
    words, pairs = _notice_terms()
    singles = ", ".join(repr(f) for f in model.features if " " not in f)
    found = _paragraphs(docs, id_col, text_col).filter(F.expr(f"exists(words, w -> w in ({singles or repr('')}))"))
    scored = model.probabilities(found).filter(F.element_at("chances", 1) < MIN_PROBABILITY)
    others = F.slice("chances", 2, len(FAMILIES))
    best = F.element_at(F.array(*map(F.lit, FAMILIES[1:])), F.array_position(others, F.array_max(others)).cast("int"))
    scored = scored.select("id", "paragraph", "words", best.alias("best"), F.array_max(others).alias("probability"))
    scored = scored.withColumn("hits", _held("words", words)).withColumn("ordinary", _ordinary(words, pairs)).drop("hits")
    scored = stored(scored, "license-candidates")
    runs = F.array_distinct(_runs(F.col("words"), 3)).alias("runs")
    compared = scored.select("*", runs).join(F.broadcast(_templates(docs.sparkSession)), F.col("best") == F.col("family"), "left")
    notice = F.array_max(F.transform("notices", lambda own: F.size(F.array_intersect(own, "runs")) / F.size(own)))
    part = F.when(F.size("words") >= PART_WORDS, F.size(F.array_intersect("runs", "parts")) / F.size("runs"))
    alike = F.coalesce(F.greatest(notice, part), F.lit(0.0))
    sure = (F.col("best") != "unknown") & (F.col("probability") >= model.least(scored))
    found = compared.select(
        "id", "paragraph", F.when(sure, F.col("best")).otherwise("unknown").alias("family"), "probability",
        alike.alias("similarity"), (sure & (alike >= CONFIRMED)).alias("confirmed"), "ordinary",
    )
    return found.filter("confirmed or not ordinary").drop("ordinary")
