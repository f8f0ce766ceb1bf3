"""Stages of the corpus pipeline: ``(spark, docs, data_dir)`` to a DataFrame.

Each works on all documents it is given and, but for packing, returns their
columns unchanged in number and order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.llm import decontaminate, packing, private_data, quality, shingle_join
from tablealg.llm.workers import read_for_workers
from tablealg.workspace import materialize, scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on all labels, rejects."""
    labels = read_for_workers(spark, data_dir, "labels", ["doc_id", "quality"])
    own = {name: f"_own_{name}" for name in ("score", "predicted") if name in docs.columns}
    good = quality.classify(docs.withColumnsRenamed(own), labels).where("predicted = 1").drop("score", "predicted")
    return good.withColumnsRenamed({held: name for name, held in own.items()}).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = shingle_join.link(docs)
    spare = materialize(groups.where("doc_id <> component_id").select("doc_id"), scratch_dir(spark, "spare"))
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    leaks = decontaminate.find_leaks(docs, read_for_workers(spark, data_dir, "benchmark"))
    leaked = materialize(leaks.select("doc_id").distinct(), scratch_dir(spark, "leaked"))
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def sanitise_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take personal data out of the texts and count their characters anew."""
    clean = private_data.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048; each piece carries its token ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(packing.token_pieces(docs, tokenizer_file, keep_ids=True), scratch_dir(spark, "pieces"))
    return packing.pack(pieces).withColumn("ids", F.col("ids").cast("array<long>"))
