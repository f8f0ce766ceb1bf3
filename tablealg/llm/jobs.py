"""Jobs that apply the corpus operators to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads whole tables and returns one
DataFrame.  Intermediate tables go below the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.llm import (decontaminate, languages, markov, neighbours, packing, private_data, quality,
                          quality_rules, sharding, shingle_join, url_rules)
from tablealg.llm.samples import held_out
from tablealg.llm.workers import read_for_workers
from tablealg.sources.tables import read_table
from tablealg.workspace import materialize, scratch_dir


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Spread all documents over ``shards`` shards of near equal size in bytes.

    A document's size is the UTF-8 length of its text plus 1; a null text has
    no bytes and an empty one's checksum.  The slot map starts with slots dealt
    in turn and is then rebalanced by the bytes found in each slot; both
    versions are stored.  ``slot`` is the document's place in its shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    folder = scratch_dir(spark, "shards")
    digests = materialize(
        read_table(spark, data_dir, "documents", ["doc_id", "text"])
        .select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                F.crc32(text.cast("binary")).alias("text_crc32"),
                sharding.slot_of(F.col("doc_id")).alias("vslot")), f"{folder}/digests")
    rows, loads = [0] * sharding.SLOTS, [0] * sharding.SLOTS
    for r in sharding.slot_loads(digests).collect():
        rows[r.vslot], loads[r.vslot] = r.n_rows, r.n_bytes
    slot_map = sharding.first_map(shards)
    sharding.store_map(spark, f"{folder}/map", 0, slot_map)
    slot_map = sharding.rebalance(slot_map, loads, shards)
    sharding.store_map(spark, f"{folder}/map", 1, slot_map)
    return (sharding.place(digests, slot_map, rows, ["doc_id", "text_crc32", "size"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                    F.col("vslot").alias("virtual_slot")))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row per piece of a document.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_for_workers(spark, data_dir, "documents", ["doc_id", "text"])
    pieces = materialize(packing.token_pieces(docs, tokenizer_file), scratch_dir(spark, "pieces"))
    return packing.pack(pieces)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on three quarters of the labels."""
    docs = read_for_workers(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_for_workers(spark, data_dir, "labels", ["doc_id", "quality"])
    held = held_out("doc_id", 4, 2)
    return quality.classify(docs, labels, training=~held).select(
        "doc_id", held.alias("held_out"), "score", "predicted")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with profiles learned from four fifths of the documents."""
    docs = read_for_workers(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held = held_out("doc_id", 5, 0)
    return languages.predict(docs, ~held).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in which at least half the words of a benchmark item recur, whatever their order."""
    return decontaminate.find_leaks(read_for_workers(spark, data_dir, "documents", ["doc_id", "text"]),
                                    read_for_workers(spark, data_dir, "benchmark"))


#: Verdicts of host and path prefixes; the longest that fits decides.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
#: Patterns for URLs without such a rule.
URL_PATTERNS = {"*spam*/**": "block", "*.ads.**": "block", "**/ads/**": "block", "**/login**": "block"}


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL; a URL that no rule or pattern fits is allowed."""
    pages = read_for_workers(spark, data_dir, "pages", ["page_id", "url"])
    host, path = url_rules.canonical(F.col("url"))
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .withColumn("_found", url_rules.judge(URL_RULES, URL_PATTERNS)("host", "path"))
            .select("page_id", "host", "path", "_found.rule", "_found.verdict"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of equal label with a cosine of 0.98 or more and keep the first of each group."""
    return neighbours.link_vectors(read_for_workers(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 85 % of their four-word shingles."""
    return shingle_join.link(read_for_workers(spark, data_dir, "documents", ["doc_id", "text"]), words=4, percent=85)


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model trained on six sevenths of them."""
    held = held_out("doc_id", 7, 2)
    docs = read_for_workers(spark, data_dir, "documents", ["doc_id", "text"]).withColumn("training", ~held)
    return markov.score(docs).select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                                     "train_tokens", "base_score", "score")


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a checksum of the identifiers' spans, and all spans."""
    found = private_data.find(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    counts = [private_data.count_of(kind).alias(f"n_{kind}") for kind in private_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(private_data.listing(F.col("spans")), 256).alias("base_sha256"),
                        private_data.listing(F.array_sort(F.concat("spans", "terms"))).alias("spans"))


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats of every document, and whether it passes them and reads like its language."""
    return quality_rules.judge(read_for_workers(spark, data_dir, "documents", ["doc_id", "text", "lang"]))
