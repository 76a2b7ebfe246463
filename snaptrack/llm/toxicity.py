"""Severity of toxic language by ordinal regression on telling words.

Grades are ordered, 0 for clean. A cumulative-link model gives the chance that a text is graded
above each threshold from one weighted sum of the words it holds: all thresholds share the
weights. The expected severity is the sum of those chances.

Features are the words whose share of documents differs clearly between clean and toxic ones.
The model is fitted on a bounded sample of graded documents. Null and empty texts hold no words
and get the severity of such texts. Without toxic examples every text has severity 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCS = 20_000  # graded documents that the model is fitted on
MOST_WORDS = 2_000    # features
CLEAR = 3.0           # standard errors between the log odds of clean and toxic documents
GRADES = 3            # above clean
PENALTY = 1e-3
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: list[float]

    def chances(self, text: str | None) -> np.ndarray:
        """The chance of a grade above 0, above 1, and so on."""
        known = self.weights.keys() & WORD.findall((text or "").lower())
        total = sum(self.weights[word] for word in sorted(known))
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - total, -50, 50)))


def sample_graded(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most about ``SAMPLE_DOCS`` labelled documents: ``doc_id, text, toxic``."""
    labels = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, SAMPLE_DOCS / max(labels.count(), 1))
    # The limit only guards the broadcast: the sampled share stays below it.
    chosen = labels.sample(share, seed=1).limit(2 * SAMPLE_DOCS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def telling_words(sample: DataFrame) -> list[str]:
    """Words that tell toxic documents from clean ones, the clearest first."""
    total = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = (F.lit(float(total.get(label, 0))) for label in (1, 0))
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    counts = (sample.select("toxic", word.alias("word")).filter("word != ''").groupBy("word")
              .agg(F.sum((F.col("toxic") == 1).cast("double")).alias("a"),
                   F.sum((F.col("toxic") == 0).cast("double")).alias("b"))
              .filter("a + b >= 5"))
    a, b, c, d = (x + 0.5 for x in (F.col("a"), F.col("b"), toxic - F.col("a"), clean - F.col("b")))
    gap = (F.log(a / c) - F.log(b / d)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    return [row["word"] for row in counts.withColumn("gap", gap).filter(F.abs("gap") >= CLEAR)
            .orderBy(F.desc(F.abs("gap")), "word").limit(MOST_WORDS).select("word", "gap").collect()]


def fit_ordinal(row: np.ndarray, column: np.ndarray, grade: np.ndarray, columns: int,
                steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for documents whose words stand at (``row``, ``column``)."""
    top = max(int(grade.max()), 1)
    above = np.array([(grade > k).mean() for k in range(top)]).clip(1e-4, 1 - 1e-4)
    first = np.log(1 / above - 1)
    # A threshold is the one before plus a positive gap, which keeps them in order.
    gaps = np.log(np.maximum(np.diff(first), 1e-2))
    state = np.concatenate([np.zeros(columns), first[:1], gaps])
    mean, square, n = np.zeros_like(state), np.zeros_like(state), len(grade)
    for step in range(1, steps + 1):
        weights, gaps = state[:columns], np.exp(state[columns + 1:])
        thresholds = state[columns] + np.concatenate([[0.0], np.cumsum(gaps)])
        total = np.bincount(row, weights[column], n)
        chance = 1 / (1 + np.exp(np.clip(thresholds - total[:, None], -50, 50)))
        slope = chance * (1 - chance)
        edge, zero = np.hstack([np.ones((n, 1)), chance, np.zeros((n, 1))]), np.zeros((n, 1))
        edge_slope, at = np.hstack([zero, slope, zero]), np.arange(n)
        own = np.maximum(edge[at, grade] - edge[at, grade + 1], 1e-12)
        upper, lower = edge_slope[at, grade] / own, edge_slope[at, grade + 1] / own
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grade, upper)
        np.add.at(by_threshold, grade + 1, -lower)
        by_threshold = by_threshold[1:-1] / n
        slopes = np.concatenate([
            -np.bincount(column, (upper - lower)[row], columns) / n + PENALTY * weights,
            [by_threshold.sum()], np.cumsum(by_threshold[::-1])[::-1][1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes ** 2
        state = state - 0.1 * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    gaps = np.exp(state[columns + 1:])
    return state[:columns], state[columns] + np.concatenate([[0.0], np.cumsum(gaps)])


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit the model on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``: 0 or 1).

    Labels only say whether a text is toxic. A toxic text's grade, 1 to ``GRADES``, is the third
    it falls into by how many telling words it holds.
    """
    sample = sample_graded(docs, labels)
    words = telling_words(sample)
    place = {word: i for i, word in enumerate(words)}
    if not words:
        return SeverityModel({}, [50.0])

    @F.arrow_udf("array<int>")
    def known(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(place[w] for w in place.keys() & WORD.findall(
            (text.as_py() or "").lower())) for text in texts], pa.list_(pa.int32()))

    graded = sample.select("doc_id", "toxic", known("text").alias("words")).toPandas()
    graded = graded.sort_values("doc_id", ignore_index=True)
    toxic, held = graded["toxic"].to_numpy() == 1, graded["words"].map(len).to_numpy()
    limits = np.quantile(held[toxic], np.arange(1, GRADES) / GRADES)
    grade = np.where(toxic, 1 + np.searchsorted(limits, held), 0)
    grade = np.unique(grade, return_inverse=True)[1]  # ties can leave a grade without texts
    column = np.concatenate([np.asarray(w, np.int64) for w in graded["words"]])
    weights, thresholds = fit_ordinal(np.repeat(np.arange(len(held)), held), column, grade,
                                      len(words))
    return SeverityModel(dict(zip(words, weights.tolist())), thresholds.tolist())


def severity(text: Column, model: SeverityModel) -> Column:
    """``struct<toxic: double, severity: double>``: the chance of any toxic grade, and the
    expected grade."""
    @F.arrow_udf("struct<toxic: double, severity: double>")
    def scored(texts: pa.Array) -> pa.Array:
        found = [model.chances(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([float(f[0]) for f in found], pa.float64()),
             pa.array([float(f.sum()) for f in found], pa.float64())], ["toxic", "severity"])

    return scored(text)
