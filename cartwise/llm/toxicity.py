"""Toxicity scores from confirmed toxic examples and unlabelled text.

Kiryo et al. (2017), "Positive-unlabeled learning with non-negative risk
estimator": toxic texts are confirmed by readers, but most text was never read, so
nothing is a sure negative.  The classifier, a logistic regression in numpy, learns
from the toxic examples and from unlabelled text, whose risk is corrected by the
share of toxic texts in it (the class prior) and kept from going below zero.

Features are the distinct words of a text and their first letters, which stand for
word stems, hashed to numbers.  Spark computes them for training and scoring alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.text import whole_text, written

HASH_BITS = 22
STEM = 4
# The fit reads at most so many texts of each kind; scoring reads them all.
MOST_TOXIC = 4_000
MOST_UNLABELLED = 12_000
LEAST_TEXTS = 3
LEAST_LIFT = 4.0


def features(text: str | Column) -> Column:
    """Sorted numbers of the words and word stems of a text."""
    words = F.array_distinct(F.split(F.lower(whole_text(text)), r"[^\p{L}]+"))
    words = F.filter(words, lambda w: w != "")
    stems = F.transform(words, lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    return F.array_distinct(F.transform(F.concat(words, stems), lambda w: F.shiftrightunsigned(
        F.xxhash64(w), 64 - HASH_BITS).cast("int")))


class Rows:
    """Which text (``row``) has which chosen feature (``column``); the last column is the bias."""

    def __init__(self, texts: list[np.ndarray], chosen: np.ndarray):
        row, feature = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
        column = np.searchsorted(chosen, feature)
        known = np.isin(feature, chosen)
        self.n, self.width = len(texts), len(chosen) + 1
        self.row = np.r_[row[known], np.arange(self.n)]
        self.column = np.r_[column[known], np.full(self.n, len(chosen))]

    def predict(self, w: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.bincount(self.row, w[self.column], self.n)))

    def mean(self, y: np.ndarray) -> np.ndarray:
        """Mean over texts of ``y`` times each feature."""
        return np.bincount(self.column, y[self.row], self.width) / self.n


def telling_features(texts: DataFrame) -> DataFrame:
    """Each of the ``texts`` (toxic, f) with only those features ``f`` that speak for toxicity.

    These are in at least ``LEAST_TEXTS`` toxic texts and much rarer in unlabelled ones.
    """
    n = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    t, u = (F.count_if(F.col("toxic") == kind) for kind in (True, False))
    lift = (t / max(n.get(True, 0), 1)) / ((u + 1) / (n.get(False, 0) + 1))
    single = texts.select("text_id", "toxic", F.explode("f").alias("feature"))
    chosen = single.groupBy("feature").agg(t.alias("t"), lift.alias("lift")).where(
        (F.col("t") >= LEAST_TEXTS) & (F.col("lift") >= LEAST_LIFT)).select("feature")
    kept = single.join(chosen, "feature").groupBy("text_id").agg(F.collect_list("feature").alias("f"))
    return texts.drop("f").join(kept, "text_id", "left").withColumn(
        "f", F.array_sort(F.coalesce("f", F.array().cast("array<int>"))))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray, float]:
    """(features, weights, bias) that minimise the non-negative risk by Adam, with all features of the texts."""
    if not toxic or not unlabelled:
        return np.zeros(0, np.int64), np.zeros(0), float(np.log(max(prior, 1e-3) / (1 - min(prior, 0.999))))
    chosen = np.unique(np.concatenate([*toxic, *unlabelled])).astype(np.int64)
    p, u = Rows(toxic, chosen), Rows(unlabelled, chosen)
    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        yp, yu = p.predict(w), u.predict(w)
        # Logistic loss: as positive -log(y), gradient y - 1; as negative -log(1 - y), gradient y.
        negative = -np.log1p(-np.minimum(yu, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(yp, 1 - 1e-7)).mean()
        as_negative = u.mean(yu) - prior * p.mean(yp)
        if negative >= 0:
            gradient = prior * p.mean(yp - 1) + as_negative
        else:  # overfitted: step back from what made the negative risk fall below zero
            gradient = -as_negative
        gradient[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return chosen, w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Toxic examples are the documents labelled 1.  Unlabelled text is drawn from all
    documents, whatever their labels.  The class prior is the share of 1 among labels.
    Both sets are drawn by a hash of the doc_id: ``MOST_TOXIC`` and ``MOST_UNLABELLED`` texts at most.
    Features are chosen in Spark, and only the chosen ones of these texts come to the driver, so its
    memory does not grow with the length of texts.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null")
    n, n_toxic = labels.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    prior = min(max((n_toxic or 0) / max(n, 1), 1e-3), 0.5)

    def drawn(rows: DataFrame, most: int, toxic: bool) -> DataFrame:
        keys = rows.select("doc_id", F.xxhash64("doc_id", F.lit(7)).alias("draw")).distinct()
        chosen = keys.orderBy("draw", "doc_id").limit(most)
        texts = docs.join(F.broadcast(chosen), "doc_id", "left_semi")
        return texts.select(F.lit(toxic).alias("toxic"), features("text").alias("f"))

    texts = drawn(labels.where("toxic = 1"), MOST_TOXIC, True).unionByName(
        drawn(docs.where("doc_id is not null"), MOST_UNLABELLED, False))
    texts = written(texts.withColumn("text_id", F.monotonically_increasing_id()))
    told = telling_features(texts).select("toxic", "f").toPandas()
    toxic, unlabelled = ([np.asarray(f, dtype=np.int64) for f in told["f"][told["toxic"] == kind]]
                         for kind in (True, False))
    return fit(toxic, unlabelled, prior)


def toxicity(text: str | Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """Probability, 0 to 1, that each whole text is toxic.  Null and empty texts get the base rate."""
    chosen, weights, bias = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(1 << HASH_BITS, dtype=np.float32)
        table[chosen] = weights
        for lists in batches:
            z = lists.map(lambda own: float(table[own].sum()) if len(own) else 0.0)
            yield 1 / (1 + np.exp(-(z.astype("float64") + bias)))

    return score(features(text))
