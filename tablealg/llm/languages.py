"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams in order.  A text's own
list is compared with each profile by the out-of-place distance: how far each
n-gram stands from its place in the profile, or the list's length if it is
missing there.  The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablealg.llm.samples import bounded_sample

#: N-grams in a profile and texts of each language that it is counted on at most.
PROFILE_SIZE = 300
MOST_TEXTS = 4_000
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    """Whether each code point is a letter; built once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters of a text and their counts.

    Letters are lower-cased; any run of other characters is one word boundary,
    written 0.  An n-gram is one number of up to three 21-bit code points.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(letter_table()[codes], codes, 0).astype(np.int64)
    if not codes.any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
    pairs = codes[:-1] << 21 | codes[1:]
    triples = pairs[:-1] << 21 | codes[2:]
    return np.unique(np.concatenate((codes[codes > 0], pairs, triples)), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams in order; equal counts by their number."""
    if len(grams) > 4 * size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:size]


def learn_profiles(texts: DataFrame, most: int = MOST_TEXTS, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Profiles from rows (doc_id, text, lang), on a bounded sample of each language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                found = [ngrams(t) for t in rows["text"]]
                grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                sums = np.bincount(where, weights=np.concatenate([c for _, c in found]), minlength=len(grams))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": sums.astype(np.int64)})

    known = texts.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = (bounded_sample(known, "doc_id", "lang", most).mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", place).where(F.col("place") <= size).collect())
    profiles: dict[str, list] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.place)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, dtype=np.int64) for lang, grams in profiles.items()}


def distance(own: np.ndarray, grams: np.ndarray, places: np.ndarray, size: int) -> int:
    """Out-of-place distance of a ranked list to a profile given as sorted n-grams and their places."""
    at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
    apart = np.abs(places[at] - np.arange(len(own)))
    return int(np.where(grams[at] == own, apart, size).sum())


def identifier(spark: SparkSession, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
    """A column function: the nearest language of a text and a score from 0 to 1.

    The score is 1 for the profile's own order and 0 when no n-gram is known.
    Texts without a letter, or with no profile to compare, are ``und`` with score 0.
    """
    langs = sorted(profiles)
    model = spark.sparkContext.broadcast(
        [(np.sort(profiles[x]), np.argsort(profiles[x], kind="stable")) for x in langs])

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch:
                own = ranked(*ngrams(text), size)
                if len(own) == 0 or not langs:
                    found.append((UNKNOWN, 0.0))
                    continue
                apart = [distance(own, grams, places, size) for grams, places in model.value]
                best = int(np.argmin(apart))
                found.append((langs[best], 1 - apart[best] / (size * len(own))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return identify


def predict(docs: DataFrame, training: Column, most: int = MOST_TEXTS) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, learning from the rows where ``training`` holds."""
    identify = identifier(docs.sparkSession, learn_profiles(docs.where(training), most))
    return (docs.withColumn("_found", identify("text"))
            .select(*[c for c in docs.columns if c not in ("lang_pred", "score")],
                    F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")))
