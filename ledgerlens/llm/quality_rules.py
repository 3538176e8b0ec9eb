"""A text quality classifier made of few readable rules.

Shallow trees are grown over statistics of labelled texts.  Every path in them, such
as ``upper > 0.4 and distinct <= 0.6``, becomes a rule; logistic regression with an L1
penalty weighs the rules and leaves most at zero.  What remains is
compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import flat_text
from ledgerlens.llm.passages import stored

#: Labelled texts that a model learns from at most.
MOST_ROWS = 20_000
STATISTICS = ["letters", "upper", "digits", "marks", "wide", "lines", "words", "word_length", "distinct",
              "distinct_lines", "pairs", "long_words"]
Condition = tuple[str, str, float]
_CLASS = np.zeros(256, np.int64)  # 1 lower case, 2 upper case, 3 digits, 4 other printable ASCII, 5 beyond ASCII
_CLASS[33:127], _CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 4, 1, 2, 3, 5


def _distinct(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Number of different hashes in each text."""
    order = np.lexsort([hashes, text])
    new = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])][:len(order)]
    return np.bincount(text[order][new], minlength=texts)


def text_statistics(documents: DataFrame) -> DataFrame:
    """(doc_id, one column for each of STATISTICS) of every row; null and empty texts have zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat_text.slices(batches):
            data, offsets = flat_text.utf8(part.column("text"))
            n, size = part.num_rows, np.diff(offsets)
            text = np.repeat(np.arange(n), size)
            counts = np.bincount(text * 6 + _CLASS[data], minlength=6 * n).reshape(n, 6)
            starts, ends, firsts = flat_text.words(data, offsets)
            words, of_word = np.diff(firsts), np.repeat(np.arange(n), np.diff(firsts))
            sums = flat_text.running(data)
            hashes = flat_text.span_hash(sums, starts, ends)
            pairs = flat_text.span_hash(flat_text.running(hashes), np.arange(max(0, len(hashes) - 1)),
                                        np.arange(2, len(hashes) + 1)) if len(hashes) > 1 else hashes[:0]
            line_starts, line_ends, line_firsts = flat_text.words(data, offsets, np.arange(256) == 10)
            lines = np.diff(line_firsts)
            long = np.bincount(of_word[ends - starts > 12], minlength=n)
            whole, total, line_total = np.maximum(size, 1), np.maximum(words, 1), np.maximum(lines, 1)
            columns = [counts[:, 1] / whole, counts[:, 2] / whole, counts[:, 3] / whole, counts[:, 4] / whole,
                       counts[:, 5] / whole, lines / total, np.log1p(words), counts[:, 1:].sum(1) / total,
                       _distinct(hashes, of_word, n) / total,
                       _distinct(flat_text.span_hash(sums, line_starts, line_ends),
                                 np.repeat(np.arange(n), lines), n) / line_total,
                       _distinct(pairs, of_word[:len(pairs)], n) / total, long / total]
            yield pa.record_batch([part.column("doc_id"), *[pa.array(c, pa.float64()) for c in columns]],
                                  ["doc_id", *STATISTICS])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


def tree_paths(description: str) -> set[tuple[Condition, ...]]:
    """The conditions on the way to every node of trees in Spark's printed form."""
    paths, way = set(), []
    for line in description.splitlines():
        if found := re.search(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-0-9.E]+)\)", line):
            depth = len(found[1])
            way = [step for step in way if step[0] < depth]
            way.append((depth, (STATISTICS[int(found[3])], found[4], float(found[5]))))
            paths.add(tuple(sorted(condition for _, condition in way)))
    return paths


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a text's score is the logistic function of the weights of those that hold."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self) -> Column:
        """The score, 0 to 1, as an expression over the columns STATISTICS."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    out = F.lit(True)
    for name, sign, value in rule:
        out = out & (F.col(name) <= value if sign == "<=" else F.col(name) > value)
    return out


def fit_rules(statistics: DataFrame, most: int = MOST_ROWS, trees: int = 20, depth: int = 3, penalty: float = 0.002,
              seed: int = 7) -> RuleModel:
    """Learn from ``statistics`` (doc_id, STATISTICS, label 0 or 1).

    At most ``most`` rows are used, chosen by a hash of their ids.  Without any row, or with one
    label only, the model has no rules and gives the share of label 1 (half without rows).
    """
    rows = stored(statistics.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "labelled")
    n, good = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or good in (0, n):
        share = min(max((good or 0) / n, 0.001), 0.999) if n else 0.5
        return RuleModel(math.log(share / (1 - share)), ())
    inputs = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows.repartition(4).cache())
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=seed,
                                    subsamplingRate=0.7).fit(inputs)
    paths = sorted(tree_paths(forest.toDebugString))
    held = rows.select("label", *[holds(p).cast("double").alias(f"rule_{i}") for i, p in enumerate(paths)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held).select("label", "features")
    model = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False,
                               maxIter=100).fit(held.cache())
    weights = model.coefficients.toArray().tolist()
    return RuleModel(model.intercept, tuple((w, p) for w, p in zip(weights, paths, strict=True) if w))


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = MOST_ROWS) -> RuleModel:
    """Learn ``labels`` (doc_id, quality) of ``documents`` (doc_id, text), without the held-out third."""
    wanted = (labels.where("quality is not null and doc_id is not null").where(~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # The bound on rows is what makes this broadcast safe.
    texts = documents.select("doc_id", "text").join(F.broadcast(stored(wanted, "wanted")), "doc_id")
    known = text_statistics(texts.select("doc_id", "text"))
    return fit_rules(known.join(F.broadcast(wanted), "doc_id"), most)


def held_out(doc_id: str) -> Column:
    """Whether a text is kept for testing; a row without an id is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(True))


def score_quality(documents: DataFrame, model: RuleModel) -> DataFrame:
    """(doc_id, score) for every row of ``documents`` (doc_id, text)."""
    return text_statistics(documents).select("doc_id", model.score().alias("score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document, learnt from two thirds of the labels."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    scored = score_quality(documents, fit_quality(documents, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
