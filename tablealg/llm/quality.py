"""A text classifier on hashed word n-grams: logistic regression by follow-the-regularised-leader.

Single words and pairs of neighbouring words are hashed into a fixed number of
buckets; runs of symbols count as words, and all pairs of equal words share a
bucket, so repetition is a feature of its own.  The model is trained on a
bounded sample of labelled texts in a few parallel shares whose weights are
averaged, and a text's score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablealg.llm.samples import bounded_sample
from tablealg.llm.tokens import BASE, each_text, mix, symbol_classes

BUCKETS = 1 << 18
#: Labelled texts of each label that a model is fitted on at most.
MOST_TEXTS = 8_000
SHARES = 4
PASSES = 3


@dataclass
class Settings:
    """Step size and regularisation of the updates."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


def features(words: np.ndarray) -> np.ndarray:
    """Bucket of every word and every pair of neighbouring words, with repeats."""
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), words[1:] * BASE + words[:-1])
    return (mix(np.concatenate((words, pairs))) & np.uint64(BUCKETS - 1)).astype(np.int64)


def sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train_share(texts: list[str | None], labels: np.ndarray, settings: Settings, passes: int = PASSES) -> np.ndarray:
    """Weights (the last one is the bias) after some passes over the texts in their order."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    examples = []
    for words in each_text(texts, symbol_classes()):
        found = features(words)
        buckets, counts = np.unique(found, return_counts=True)
        examples.append((np.append(buckets, BUCKETS), np.append(counts / np.sqrt(max(len(found), 1)), 1.0)))
    s = settings

    def weights(at):
        shrunk = np.maximum(np.abs(z[at]) - s.l1, 0)
        return -np.sign(z[at]) * shrunk / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)

    for _ in range(passes):
        for (at, value), label in zip(examples, labels):
            w = weights(at)
            gradient = (sigmoid(w @ value) - label) * value
            squared = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(squared) - np.sqrt(n[at])) / s.alpha * w
            n[at] = squared
    return weights(slice(None))


def fit(texts: DataFrame, most: int = MOST_TEXTS, settings: Settings | None = None) -> np.ndarray:
    """Fit on rows (key, text, label 0 or 1), already sampled by ``sample_labels``.

    Without rows the weights are zero and every score is one half.
    """
    settings = settings or Settings()

    def share(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order")
        w = train_share(rows["text"].tolist(), rows["label"].to_numpy(dtype=float), settings)
        return pd.DataFrame({"weights": [w.astype("<f8").tobytes()]})

    order = F.xxhash64(F.lit("order"), F.col("key"))
    shares = (texts.select("text", "label", order.alias("order"), F.pmod(order, F.lit(SHARES)).alias("share"))
              .groupBy("share").applyInPandas(share, "weights binary").collect())
    if not shares:
        return np.zeros(BUCKETS + 1)
    return np.mean([np.frombuffer(r.weights, dtype="<f8") for r in shares], axis=0)


def sample_labels(labels: DataFrame, key: str, label: str, most: int = MOST_TEXTS) -> tuple[DataFrame, float]:
    """A bounded sample of labelled keys and the log odds it hides by cutting one label more than the other."""
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).alias("label"))
    counts = {int(r[0]): r[1] for r in known.groupBy("label").count().collect()}
    shift = 0.0
    if counts.get(0) and counts.get(1):
        shift = float(np.log(counts[1] / min(counts[1], most)) - np.log(counts[0] / min(counts[0], most)))
    return bounded_sample(known, "key", "label", most), shift


def scorer(spark: SparkSession, weights: np.ndarray, shift: float = 0.0):
    """A column function: probability of label 1 for each whole text."""
    model = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w, classes = model.value, symbol_classes()
        for batch in batches:
            sums = []
            for words in each_text(batch.tolist(), classes):
                found = features(words)
                sums.append(w[found].sum() / np.sqrt(max(len(found), 1)) + w[BUCKETS] + shift)
            yield pd.Series(sigmoid(np.array(sums, dtype=float)))

    return score


def classify(docs: DataFrame, labels: DataFrame, label: str = "quality", training: Column | None = None,
             most: int = MOST_TEXTS, cut: float = 0.7) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``cut`` on) to documents.

    Learns from ``labels`` (doc_id and ``label``) where ``training`` holds.
    Null and empty texts are scored by the bias alone.  Repeated labels count
    as often as they occur.
    """
    chosen, shift = sample_labels(labels.where(training) if training is not None else labels, "doc_id", label, most)
    texts = docs.select(F.col("doc_id").alias("key"), "text").join(F.broadcast(chosen), "key")
    score = scorer(docs.sparkSession, fit(texts, most), shift)
    return (docs.drop("score", "predicted").withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= cut).cast("int")))
