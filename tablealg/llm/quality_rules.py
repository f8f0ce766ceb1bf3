"""Judging texts by counts and by how far they stray from the language they are written in.

Each language has two reference histograms, learned from the whole corpus: how
often each class of characters occurs, and how often each of its most common
words.  A text's own histograms are compared with them by the Jensen-Shannon
distance, which is 0 for equal and 1 for disjoint ones.  Short texts scatter
widely around any reference, so each histogram only counts from a least length.

Copies of a text would bend a reference towards it.  Texts are therefore
weighted: those with a common outline (the least hash of their word windows,
which copies with small changes share as well) weigh as much as one text.  Only
outlines of more than a ten-thousandth of all texts are weighted, of which there
are few enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tablealg.llm.tokens import BASE, EXACT, grouped, hash_words, mix, space_classes

#: Limits of the plain counts: fewest words, and largest percentage of words in repeated windows.
LEAST_WORDS = 10
MOST_REPEATED = 20
WINDOW = 5
#: Common words in a language's reference, and words that it is learned from at least.
COMMON_WORDS = 100
LEAST_LEARNED = 1_000
#: Fewest characters and words from which on a histogram is compared, and largest distance for each.
#: Words are measured against the distance of a text that has no common word at all.
LEAST_CHARS = 100
LEAST_COMPARED = 100
FAR_CHARS = 0.3
FAR_WORDS = 0.97
#: Outlines with a larger share of all texts are weighted.
COMMON_OUTLINE = 1e-4

SYMBOLS = "#*$%&|<>"
#: Characters of each class; letters beyond ASCII are the last class, other ASCII characters the one before.
CHARACTER_CLASSES = (" \t\n\v\f\r", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                     ".,;:!?", "'\"()-", SYMBOLS)
CLASSES = len(CHARACTER_CLASSES) + 2


def class_table() -> np.ndarray:
    """The class of every byte of UTF-8 text; the later bytes of a character have class CLASSES and don't count."""
    table = np.full(256, CLASSES - 2)
    for k, characters in enumerate(CHARACTER_CLASSES):
        table[np.frombuffer(characters.encode(), dtype=np.uint8)] = k
    table[0x80:0xC0] = CLASSES
    table[0xC0:] = CLASSES - 1
    return table


def character_counts(texts: list[str]) -> np.ndarray:
    """How many characters of each class every text has."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    kinds = class_table()[np.frombuffer(b"".join(parts), dtype=np.uint8)]
    own = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    counts = np.bincount(own * (CLASSES + 1) + kinds, minlength=len(parts) * (CLASSES + 1))
    return counts.reshape(len(parts), CLASSES + 1)[:, :CLASSES]


def windows(words: np.ndarray, bounds: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie in one text, and the place of their first word."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.arange(max(len(words) - size + 1, 0))
    at = at[text[at] == text[at + size - 1]]
    h = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        h = h * BASE + words[at + k]
    return mix(h), at


def repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, its words that lie in a window found twice or more in that text."""
    found, at = windows(words, bounds)
    text = np.searchsorted(bounds, at, side="right") - 1
    order = np.lexsort((found, text))
    same = np.flatnonzero((np.diff(found[order]) == 0) & (np.diff(text[order]) == 0))
    twice = at[order[np.union1d(same, same + 1)]]
    marks = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(marks, twice, 1)
    np.add.at(marks, twice + WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(marks[:-1]) > 0)))
    return covered[bounds[1:]] - covered[bounds[:-1]]


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def outlines(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least window hash of every text; one without a window has 0."""
    found, at = windows(words, bounds)
    least = np.full(len(bounds) - 1, np.iinfo(np.uint64).max)
    np.minimum.at(least, np.searchsorted(bounds, at, side="right") - 1, found)
    return np.where(least == np.iinfo(np.uint64).max, 0, least).astype(np.uint64).view(np.int64)


@dataclass
class References:
    """Reference histograms of all languages; ``words`` has the common words of each, and the rest last."""

    characters: np.ndarray
    vocabulary: np.ndarray
    columns: list[np.ndarray]
    words: list[np.ndarray]


def _scan(texts: DataFrame, each, schema: str) -> DataFrame:
    """Rows that ``each`` makes of groups of rows and their hashed words."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [t or "" for t in batch["text"]]
            for a, b in grouped(batch["text"].tolist()):
                rows = batch.iloc[a:b].reset_index(drop=True)
                words, _, bounds = hash_words(rows["text"].tolist(), space_classes(), EXACT)
                yield each(rows, words, bounds)

    return texts.mapInPandas(scan, schema)


def learn(docs: DataFrame) -> References:
    """Reference histograms from all texts with a known language."""
    spark = docs.sparkSession
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    marks = _scan(known, lambda rows, words, bounds: pd.DataFrame({"outline": outlines(words, bounds)}), "outline long")
    counted = marks.where("outline <> 0").groupBy("outline").count()
    common = counted.where(F.col("count") > max(1, COMMON_OUTLINE * known.count())).orderBy("outline").toPandas()
    held = spark.sparkContext.broadcast((common["outline"].to_numpy(dtype=np.int64), common["count"].to_numpy(dtype=np.int64)))

    def count(rows: pd.DataFrame, words: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
        keys, copies = held.value
        weight, own = np.ones(len(rows)), outlines(words, bounds)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            weight = np.where(keys[at] == own, 1 / copies[at], 1.0)
        characters, lengths, out = character_counts(rows["text"].tolist()), np.diff(bounds), []
        for lang, of in rows.groupby("lang").indices.items():
            chosen = np.isin(np.repeat(np.arange(len(rows)), lengths), of)
            found, where = np.unique(words[chosen], return_inverse=True)
            sums = np.bincount(where, weights=np.repeat(weight, lengths)[chosen], minlength=len(found))
            out.append(pd.DataFrame({"lang": lang, "word": found.view(np.int64), "kind": -1, "n": sums}))
            out.append(pd.DataFrame({"lang": lang, "word": 0, "kind": np.arange(CLASSES), "n": weight[of] @ characters[of]}))
        return pd.concat(out)

    counts = _scan(known, count, "lang string, word long, kind int, n double").groupBy("lang", "kind", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "word"))
    counts = counts.persist()
    totals = {r.lang: r.n for r in counts.where("kind < 0").groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    characters = counts.where("kind >= 0").toPandas()
    top = counts.where("kind < 0").withColumn("place", place).where(F.col("place") <= COMMON_WORDS).toPandas()
    counts.unpersist()
    langs = sorted(lang for lang, n in totals.items() if n >= LEAST_LEARNED)
    top = top[top["lang"].isin(langs)].sort_values(["lang", "word"])
    vocabulary = np.unique(top["word"].to_numpy(dtype=np.int64))
    found = References(np.zeros((len(langs), CLASSES)), vocabulary, [], [])
    for k, lang in enumerate(langs):
        own = characters[characters["lang"] == lang]
        found.characters[k, own["kind"]] = own["n"] / own["n"].sum()
        own = top[top["lang"] == lang]
        share = own["n"].to_numpy() / totals[lang]
        found.columns.append(np.searchsorted(vocabulary, own["word"]))
        found.words.append(np.append(share, max(1 - share.sum(), 0)))
    return found


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (logarithms to base 2) of every row of counts to a distribution; 0 for rows without counts."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(total, 1)
    middle = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1) for x in (p, np.broadcast_to(reference, p.shape))]
    return np.where(total[:, 0] > 0, np.sqrt(np.maximum(sum(parts) / 2, 0)), 0)


def distances(known: References, texts: list[str], words: np.ndarray, bounds: np.ndarray,
              characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances of characters and words to the language that fits best, 0 where a text is too short to tell."""
    lengths = np.diff(bounds)
    if not known.words:
        return np.zeros(len(texts)), np.zeros(len(texts))
    at = np.minimum(np.searchsorted(known.vocabulary, words.view(np.int64)), len(known.vocabulary) - 1)
    hit = known.vocabulary[at] == words.view(np.int64)
    own = np.repeat(np.arange(len(texts)), lengths)
    counts = np.bincount(own[hit] * len(known.vocabulary) + at[hit], minlength=len(texts) * len(known.vocabulary))
    counts = counts.reshape(len(texts), -1)
    by_words = []
    for columns, reference in zip(known.columns, known.words):
        part = counts[:, columns]
        counted = np.column_stack((part, lengths - part.sum(axis=1)))
        nothing = distance(np.eye(len(reference))[-1:], reference)
        by_words.append(distance(counted, reference) / np.maximum(nothing, 1e-9))
    by_characters = np.array([distance(characters, reference) for reference in known.characters])
    by_words = np.where(lengths >= LEAST_COMPARED, np.array(by_words), 0)
    by_characters = np.where(characters.sum(axis=1) >= LEAST_CHARS, by_characters, 0)
    best = np.argmin(by_words + by_characters, axis=0), np.arange(len(texts))
    return by_characters[best], by_words[best]


def judge(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict for every document (doc_id, text, lang), in any order.

    ``base_failed`` marks texts with too few words or too many repeated ones;
    ``kept`` also needs both distances to be within their limits.  A null text
    is empty.  References come from documents whose ``lang`` is known, but no
    text is judged by its own ``lang``: the nearest reference counts.  Without
    any reference the counts alone decide.  Repeated rows each get a verdict.
    """
    known = docs.sparkSession.sparkContext.broadcast(learn(docs))

    def verdicts(rows: pd.DataFrame, words: np.ndarray, bounds: np.ndarray) -> pd.DataFrame:
        texts = rows["text"].tolist()
        characters = character_counts(texts)
        n_words, repeated = np.diff(bounds), repeated_words(words, bounds)
        char_distance, word_distance = distances(known.value, texts, words, bounds, characters)
        failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n_words)
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "n_words": n_words, "word_chars": characters[:, 1:].sum(axis=1),
            "n_symbols": characters[:, CHARACTER_CLASSES.index(SYMBOLS)], "n_dup_lines": [repeated_lines(t) for t in texts],
            "n_repeat_words": repeated, "base_failed": failed,
            "kept": ~failed & (char_distance <= FAR_CHARS) & (word_distance <= FAR_WORDS),
            "char_distance": char_distance, "word_distance": word_distance})

    kind = dict(docs.dtypes)["doc_id"]
    return _scan(docs.select("doc_id", "text"), verdicts,
                 f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, kept boolean, char_distance double, word_distance double")
