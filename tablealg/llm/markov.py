"""Scoring texts with a hidden Markov language model.

Frequent words are symbols of their own; every other word belongs to the class
of its ending.  Hidden states emit symbols, and a class emits its words in
proportion to their counts plus one, so the model gives every text an exact
probability.  Baum-Welch re-estimation reads the whole training corpus in each
round: every task adds up expected counts over its texts, Spark sums them, and
the driver only sees as many numbers as the model has.

Word counts cover all training texts.  The words that make up at least a
millionth of the corpus, of which there are a million at most, are sent to all
tasks; the others are joined with their counts by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from tablealg.llm.tokens import grouped, hash_words, mix, space_classes
from tablealg.workspace import materialize, scratch_dir

STATES = 8
#: Training ends once a round adds less than this share to the log likelihood.
LEAST_GAIN = 0.005
#: Least share of the corpus for a symbol of a word's own, classes of endings, and least share to be sent to all tasks.
OWN_SHARE = 1e-4
CLASSES = 256
COMMON_SHARE = 1e-6
#: Words of texts that go through the recursions together.
BATCH_WORDS = 1 << 17


def class_of(tail: np.ndarray) -> np.ndarray:
    return (mix(tail) % np.uint64(CLASSES)).astype(np.int64)


@dataclass
class Vocabulary:
    """Sizes of the training corpus and the words known to all tasks."""

    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    class_mass: np.ndarray
    end_count: int
    own_words: int

    @property
    def size(self) -> int:
        """Number of symbols: own words, classes and the end."""
        return self.own_words + CLASSES + 1


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (by hash, with the class of its ending) occurs in the texts."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            parts = [hash_words(texts[a:b], space_classes())[:2] for a, b in grouped(texts)]
            words, first, counts = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
            tails = np.concatenate([p[1] for p in parts])[first]
            yield pd.DataFrame({"word": words.view(np.int64), "class": class_of(tails), "n": counts})

    return (docs.select("text").mapInPandas(scan, "word long, class int, n long")
            .groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")))


def vocabulary(counts: DataFrame, texts: int, share: float = COMMON_SHARE) -> Vocabulary:
    """What all tasks need to know of the word counts of ``texts`` training texts."""
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = words + texts
    common = counts.where(F.col("n") >= max(1, share * total)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = common["word"].to_numpy()[common["n"].to_numpy() >= OWN_SHARE * total]
    symbols = np.full(len(common), -1, dtype=np.int64)
    symbols[:len(own)] = np.arange(len(own))
    mass = np.ones(CLASSES)
    for row in counts.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        mass[row["class"]] += row.n
    np.subtract.at(mass, common["class"].to_numpy()[:len(own)], common["n"].to_numpy()[:len(own)] + 1)
    order = np.argsort(common["word"].to_numpy())
    return Vocabulary(total, distinct + (texts > 0), common["word"].to_numpy()[order], common["n"].to_numpy()[order],
                      symbols[order], mass, texts, len(own))


def encode(docs: DataFrame, known: Broadcast) -> DataFrame:
    """Per text: its symbols, rare words and the parts of its scores that need no join.

    ``own_log``, ``other_log`` add up log10(count + 1) over common words with
    and without a symbol of their own, ``mass_log`` the class sizes of all
    words without one.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v: Vocabulary = known.value
        logs, mass = np.log10(v.counts + 1.0), np.log10(v.class_mass)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in grouped(texts):
                words, tails, bounds = hash_words(texts[a:b], space_classes())
                words, kind = words.view(np.int64), class_of(tails)
                at = np.minimum(np.searchsorted(v.words, words), max(len(v.words) - 1, 0))
                common = v.words[at] == words if len(v.words) else np.zeros(len(words), dtype=bool)
                symbol = v.symbols[at] if len(v.words) else np.full(len(words), -1)
                symbol = np.where(common & (symbol >= 0), symbol, v.own_words + kind)
                log = np.where(common, logs[at] if len(v.words) else 0.0, 0.0)
                own = symbol < v.own_words
                sums = [np.concatenate(([0.0], np.cumsum(x))) for x in (
                    common, np.where(own, log, 0), np.where(own, 0, log), np.where(own, 0, mass[kind]))]
                sums = [x[bounds[1:]] - x[bounds[:-1]] for x in sums]
                symbol = np.insert(symbol, bounds[1:], v.size - 1).astype("<u2")
                edges = bounds + np.arange(len(bounds))
                rare = words[~common]
                cuts = np.concatenate(([0], np.cumsum(~common)))[bounds]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "training": batch["training"].iloc[a:b].to_numpy(),
                    "n_tokens": np.diff(bounds) + 1, "n_common": sums[0].astype(np.int64), "own_log": sums[1],
                    "other_log": sums[2], "mass_log": sums[3],
                    "symbols": [symbol[x:y].tobytes() for x, y in zip(edges[:-1], edges[1:])],
                    "rare": [rare[x:y] for x, y in zip(cuts[:-1], cuts[1:])]})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInPandas(scan, f"doc_id {kind}, training boolean, n_tokens long, n_common long, own_log double, "
                                  "other_log double, mass_log double, symbols binary, rare array<long>")


@dataclass
class Model:
    """Start, transition and emission probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def first(cls, states: int, symbols: int) -> Model:
        """A repeatable start: states that tend to stay and differ slightly in what they emit."""
        random = np.random.default_rng(7)
        emit = random.uniform(0.5, 1.5, (states, symbols))
        move = np.full((states, states), 0.2 / states) + 0.8 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
        """Probabilities from expected counts, with a little added so that none is zero."""
        parts = (start + 0.1, move + 0.1, emit + 0.01)
        return cls(*(x / x.sum(axis=-1, keepdims=True) for x in parts))


def batches_of(symbols: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length together: their places, lengths (falling) and symbols by position."""
    lengths = np.array([len(s) // 2 for s in symbols])
    order = np.argsort(-lengths, kind="stable")
    start = 0
    while start < len(order):
        longest = lengths[order[start]]
        stop = start + max(1, BATCH_WORDS // max(int(longest), 1))
        own = order[start:stop]
        table = np.zeros((longest, len(own)), dtype=np.int64)
        for k, place in enumerate(own):
            table[:lengths[place], k] = np.frombuffer(symbols[place], dtype="<u2")
        yield own, lengths[own], table
        start = stop


def forward(model: Model, lengths: np.ndarray, table: np.ndarray, keep: bool = False):
    """Scaled forward recursion: natural log likelihoods and, on request, all states, scales and emissions.

    A position's numbers lie state by state, so that every step works on long rows of texts.
    """
    live = np.searchsorted(-lengths, -np.arange(len(table)), side="left")
    scales = np.ones(table.shape)
    shape = (len(table), len(model.start), len(lengths))
    states, emitted = (np.zeros(shape), np.empty(shape)) if keep else (None, None)
    move, now = np.ascontiguousarray(model.move.T), None
    for t, n in enumerate(live):
        emit = np.take(model.emit, table[t, :n], axis=1)
        now = (model.start[:, None] if t == 0 else move @ now[:, :n]) * emit
        scale = now.sum(axis=0)
        now /= scale
        scales[t, :n] = scale
        if keep:
            states[t, :, :n], emitted[t, :, :n] = now, emit
    return np.log(scales).sum(axis=0), states, scales, emitted, live


def expected_counts(model: Model, symbols: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Log likelihood and expected starts, moves and emissions of whole texts under the model."""
    k, s = model.emit.shape
    likelihood = 0.0
    start, move, emit = np.zeros(k), np.zeros((k, k)), np.zeros((k, s))
    for _, lengths, table in batches_of(symbols):
        found, states, scales, emitted, live = forward(model, lengths, table, keep=True)
        likelihood += found.sum()
        after = np.ones((k, len(lengths)))
        for t in range(len(table) - 1, 0, -1):
            n = live[t]
            ahead = after[:, :n] * emitted[t, :, :n]
            ahead /= scales[t, :n]
            move += states[t - 1, :, :n] @ ahead.T
            states[t, :, :n] *= after[:, :n]
            after[:, :n] = model.move @ ahead
        states[0] *= after
        start += states[0].sum(axis=1)
        flat = table.ravel()
        for z in range(k):
            emit[z] += np.bincount(flat, weights=states[:, z].ravel(), minlength=s)
    return np.array([-likelihood]), start, model.move * move, emit


def train(encoded: DataFrame, symbols: int, states: int = STATES, least_gain: float = LEAST_GAIN) -> Model:
    """Baum-Welch on all training texts, until a round gains little."""
    model = Model.first(states, symbols)
    spark = encoded.sparkSession
    size, before = 1 + states + states * states + states * symbols, np.inf
    while True:
        held = spark.sparkContext.broadcast(model)

        def add_up(batches: Iterator[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            total = np.zeros(size)
            for batch in batches:
                total += np.concatenate([x.ravel() for x in expected_counts(held.value, batch["symbols"].tolist())])
            yield pd.DataFrame({"k": np.flatnonzero(total), "v": total[total > 0]})

        rows = (encoded.where("training").select("symbols").mapInPandas(add_up, "k int, v double")
                .groupBy("k").agg(F.sum("v").alias("v")).toPandas())
        total = np.zeros(size)
        total[rows["k"]] = rows["v"]
        doubt, start, move, emit = np.split(total, np.cumsum([1, states, states * states]))
        model = Model.from_counts(start, move.reshape(states, states), emit.reshape(states, symbols))
        if before - doubt[0] <= least_gain * doubt[0]:
            return model
        before = doubt[0]


def score(docs: DataFrame, states: int = STATES, least_gain: float = LEAST_GAIN) -> DataFrame:
    """Scores of all texts (doc_id, text) by a model of those where ``training`` is true.

    Words are runs of non-blank characters with A-Z lower-cased, and each text
    has one more token, its end; a null text is only that.  Returns n_tokens,
    n_known (tokens seen in training), train_tokens, ``base_score`` (log10
    probability by word counts plus one alone) and ``score`` (by the model).
    ``doc_id`` must be unique.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "markov")
    docs = docs.select("doc_id", "text", "training")
    counts = materialize(count_words(docs.where("training")), f"{folder}/counts")
    v = vocabulary(counts, docs.where("training").count())
    encoded = materialize(encode(docs, spark.sparkContext.broadcast(v)), f"{folder}/encoded")
    model = spark.sparkContext.broadcast(train(encoded, v.size, states, least_gain))

    @F.pandas_udf("double")
    def likelihood(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = np.zeros(len(batch))
            for own, lengths, table in batches_of(batch.tolist()):
                out[own] = forward(model.value, lengths, table)[0]
            yield pd.Series(out / np.log(10))

    rare = (encoded.select("doc_id", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("doc_id").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_log"), F.count("n").alias("n_rare")))
    rare_log, size = F.coalesce("rare_log", F.lit(0.0)), float(np.log10(v.tokens + v.distinct + 1))
    return (encoded.select("doc_id", "training", "n_tokens", "n_common", "own_log", "other_log", "mass_log",
                           likelihood("symbols").alias("symbol_log"))
            .join(rare, "doc_id", "left")
            .select("doc_id", "training", "n_tokens",
                    (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(v.end_count > 0)).alias("n_known"),
                    F.lit(v.tokens).cast("long").alias("train_tokens"),
                    (F.col("own_log") + F.col("other_log") + rare_log + float(np.log10(v.end_count + 1))
                     - F.col("n_tokens") * size).alias("base_score"),
                    (F.col("symbol_log") + F.col("other_log") + rare_log - F.col("mass_log")).alias("score")))
