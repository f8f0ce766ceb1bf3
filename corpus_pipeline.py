"""Preparing a training corpus: filter, deduplicate, decontaminate, sanitise and pack documents.

``run`` applies the stages of ``STAGES`` in order to the ``documents`` table of
a data folder.  Each stage takes ``(spark, docs, data_dir)``; its result is
written as parquet and read again as the next stage's documents.  All stages
but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablealg.llm import stages
from tablealg.workspace import materialize, scratch_dir

STAGES = [
    ("quality", stages.keep_good_documents),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("benchmark_leaks", stages.drop_leaked_documents),
    ("private_data", stages.sanitise_documents),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of ``data_dir`` and return the packed sequences' pieces."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{k}_{name}")
    return docs
