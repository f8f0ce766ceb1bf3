"""Linking documents whose word shingles overlap, by vertical partitioning.

All shingles have one global order, rare ones first.  Two similar documents
must share a shingle among the first of each, which finds candidate pairs.
The order is then cut into fragments; each fragment counts a pair's common
shingles by itself and the counts are summed per pair, so no task needs whole
documents.

Groups of many similar documents never expand into all their pairs:

* documents with equal shingle sets are one class from the start,
* pairs whose outlines, a count of shingles per hash range, cannot overlap enough are dropped,
* every candidate group is first compared with a single member,
* what stays outside its main component is compared with a few more members of that,
* and only pairs that these links leave in different components follow.

The order comes from counts in a fixed number of hash buckets over all
documents.  Any order gives the same links; a good one keeps groups small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType

from tablealg.operators.components import connected_components, shorten_links
from tablealg.llm.tokens import grouped_texts, shingles, space_classes
from tablealg.workspace import materialize, scratch_dir

#: Words in a shingle and percentage of common shingles that links two documents.
WORDS = 5
PERCENT = 80
#: Buckets that shingles are counted in for the global order, and fragments it is cut into.
BUCKETS = 1 << 18
FRAGMENTS = 8
#: Hash ranges of a document's outline, as a power of two.
OUTLINE_BITS = 10
#: Members of a group's main component that each outsider is compared with before all others.
GUIDES = 8


def bucket(shingle: np.ndarray) -> np.ndarray:
    return (shingle & np.uint64(BUCKETS - 1)).astype(np.int64)


def profile(docs: DataFrame, words: int) -> DataFrame:
    """Size and digest of every document's shingle set, and bucket counts.

    The counts of each task follow its documents as one row without a digest.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for doc_ids, texts in grouped_texts(batches, space_classes()):
            sizes, digests = [], []
            for text in texts:
                own = shingles(text, words)
                np.add.at(counts, bucket(own), 1)
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            yield pd.DataFrame({"doc_id": doc_ids, "n": sizes, "digest": digests, "counts": None})
        yield pd.DataFrame({"doc_id": [None], "n": [0], "digest": [None], "counts": [counts]})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {kind}, n long, digest binary, counts array<long>")


def global_order(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The rank of every bucket, rare ones first, and the fragment that it falls into."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    rows = (profiles.where("counts is not null").select(F.posexplode("counts").alias("bucket", "n"))
            .where("n > 0").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts[rows["bucket"]] = rows["n"]
    order = np.argsort(counts, kind="stable")
    rank = np.empty(BUCKETS, dtype=np.int32)
    rank[order] = np.arange(BUCKETS)
    share = np.cumsum(counts[order]) / max(counts.sum(), 1)
    return rank, np.minimum(share * FRAGMENTS, FRAGMENTS - 1).astype(np.int8)[rank]


def prefixes(docs: DataFrame, words: int, percent: int, rank: np.ndarray) -> DataFrame:
    """Each document's outline and its first shingles, one of which every similar document shares."""
    order = docs.sparkSession.sparkContext.broadcast(rank)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, texts in grouped_texts(batches, space_classes()):
            found, outlines = [], []
            for text in texts:
                own = shingles(text, words)
                ranges = (own >> np.uint64(64 - OUTLINE_BITS)).astype(np.int64)
                outlines.append(np.minimum(np.bincount(ranges, minlength=1 << OUTLINE_BITS), 255).astype("u1").tobytes())
                size = len(own) - (-(-percent * len(own) // 100)) + 1 if len(own) else 0
                found.append(own[np.argsort(order.value[bucket(own)], kind="stable")[:size]].view(np.int64))
            yield pd.DataFrame({"doc_id": doc_ids, "first": found, "outline": outlines})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {kind}, first array<long>, outline binary")


@F.pandas_udf(LongType())
def most_common(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many shingles two documents can share at most: the smaller count of each range, added up.

    A count of 255 may stand for more, so two of them set no limit.
    """
    found = []
    for x, y in zip(a, b):
        low = np.minimum(np.frombuffer(x, "u1"), np.frombuffer(y, "u1"))
        found.append(int(low.sum()) if low.max() < 255 else 1 << 40)
    return pd.Series(found, dtype="int64")


def fragments(docs: DataFrame, words: int, fragment: np.ndarray) -> DataFrame:
    """Each document's shingles, one row per fragment of the global order."""
    held = docs.sparkSession.sparkContext.broadcast(fragment)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, texts in grouped_texts(batches, space_classes()):
            rows = []
            for doc_id, text in zip(doc_ids, texts):
                own = shingles(text, words)
                part = held.value[bucket(own)]
                rows += [(doc_id, int(k), own[part == k].view(np.int64)) for k in np.unique(part)]
            yield pd.DataFrame(rows, columns=["doc_id", "fragment", "shingles"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {kind}, fragment int, shingles array<long>")


def verify(pairs: DataFrame, docs: DataFrame, outlines: DataFrame, words: int, percent: int, fragment: np.ndarray,
           folder: str) -> DataFrame:
    """The pairs (a, na, b, nb) whose common shingles, summed over fragments, reach the percentage."""
    most = most_common("outline_a", "outline_b")
    pairs = (pairs.join(outlines.select(F.col("doc_id").alias("a"), F.col("outline").alias("outline_a")), "a")
             .join(outlines.select(F.col("doc_id").alias("b"), F.col("outline").alias("outline_b")), "b")
             .select("a", "na", "b", "nb", most.alias("most")))
    pairs = materialize(pairs.where(100 * F.col("most") >= percent * (F.col("na") + F.col("nb") - F.col("most"))).drop("most"),
                        f"{folder}/pairs")
    if pairs.isEmpty():
        return pairs.select("a", "b")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    parts = materialize(fragments(docs.join(wanted, "doc_id", "left_semi"), words, fragment), f"{folder}/fragments")
    left = parts.select(F.col("doc_id").alias("a"), "fragment", F.col("shingles").alias("own"))
    right = parts.select(F.col("doc_id").alias("b"), "fragment", F.col("shingles").alias("other"))
    common = (pairs.join(left, "a").join(right, ["b", "fragment"])
              .select("a", "b", "na", "nb", F.size(F.array_intersect("own", "other")).alias("common"))
              .groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("common")))
    union = F.col("na") + F.col("nb") - F.col("common")
    return materialize(common.where(100 * F.col("common") >= percent * union).select("a", "b"), f"{folder}/links")


def split_groups(shared: DataFrame, links: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Candidate groups (shingle, doc_id) that links leave in several components.

    Returns the members outside each group's largest component (a, ca) and all
    members (b, cb) with that component as ``main``, each with its number of
    shingles (na, nb) and the shingle's place in its order (pa, pb).
    """
    known = connected_components(shorten_links(links)).withColumnRenamed("node", "doc_id")
    members = (shared.select("shingle", "doc_id", "n", "place").join(known, "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    main = (members.groupBy("shingle", "component").agg(F.count("*").alias("rows"))
            .groupBy("shingle").agg(F.max(F.struct("rows", "component")).alias("top"), F.count("*").alias("components"))
            .where("components > 1").select("shingle", F.col("top.component").alias("main")))
    mixed = materialize(members.join(main, "shingle"), path)
    return (mixed.where("component <> main").selectExpr("shingle", "doc_id a", "n na", "place pa", "component ca"),
            mixed.selectExpr("shingle", "doc_id b", "n nb", "place pb", "component cb", "main"))


def link(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document with ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Words are runs of non-blank characters with A-Z lower-cased.  A text of
    fewer words than a shingle is one shingle; a null text or one without
    words has none and stays alone.  ``doc_id`` must be an integer and unique.
    """
    folder = scratch_dir(docs.sparkSession, "shingles")
    profiles = materialize(profile(docs, words), f"{folder}/profiles")
    rank, fragment = global_order(profiles)
    sizes = profiles.where("digest is not null")
    classes = materialize(sizes.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n")),
                          f"{folder}/classes")

    starts = materialize(prefixes(docs, words, percent, rank).join(classes.select("doc_id", "n"), "doc_id"), f"{folder}/starts")
    outlines = starts.select("doc_id", "outline")
    entries = starts.select("doc_id", F.col("n").cast("int").alias("n"), F.posexplode("first").alias("place", "shingle"))

    def compare(pairs: DataFrame, step: str) -> DataFrame:
        """Links among pairs (a, na, b, nb) of documents whose sizes are near enough."""
        near = percent * F.greatest("na", "nb") <= 100 * F.least("na", "nb")
        ends = [F.struct(F.col(x).alias("id"), F.col(f"n{x}").alias("n")) for x in "ab"]
        sized = (pairs.where(near).select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
                 .selectExpr("a.id a", "a.n na", "b.id b", "b.n nb").distinct())
        return verify(sized, docs, outlines, words, percent, fragment, f"{folder}/{step}")

    heads = (entries.groupBy("shingle").agg(F.min("doc_id").alias("head"), F.min_by("n", "doc_id").alias("head_n"),
                                            F.max("doc_id").alias("last"))
             .where("head <> last").select("shingle", "head", "head_n"))
    shared = materialize(entries.join(heads, "shingle"), f"{folder}/shared")
    pairs = shared.where("doc_id <> head").selectExpr("head a", "head_n na", "doc_id b", "n nb")
    links = compare(pairs, "heads")

    outside, inside = split_groups(shared, links, f"{folder}/split")
    guides = [F.min(F.struct(F.xxhash64(F.lit(k), "b"), F.struct("b", "nb").alias("guide")))["guide"] for k in range(GUIDES)]
    guides = (inside.where("cb = main").groupBy("shingle").agg(F.array_distinct(F.array(*guides)).alias("guides")))
    pairs = outside.join(guides, "shingle").select("a", "na", F.inline("guides"))
    links = links.union(compare(pairs, "guides"))

    outside, inside = split_groups(shared, links, f"{folder}/rest_split")
    # All that two documents share follows their first common shingle, which bounds the overlap by its places.
    most = (100 + percent) * F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb"))
    rest = (outside.join(inside, "shingle").where("ca <> cb and (cb = main or a < b)")
            .where(most >= percent * (F.col("na") + F.col("nb"))))
    links = links.union(compare(rest.select("a", "na", "b", "nb"), "rest"))

    found = connected_components(shorten_links(links)).withColumnRenamed("node", "first_id")
    grouped = classes.select("digest", F.col("doc_id").alias("first_id")).join(found, "first_id", "left")
    return (sizes.join(grouped, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first_id", "doc_id").alias("component_id")))
