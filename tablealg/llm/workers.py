"""Python workers that can import this library from the folder it runs from."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablealg.sources.tables import read_table


#: Texts are long, so rows go to Python workers in batches of bounded bytes.  A session with a smaller limit keeps it.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def share_library(spark: SparkSession) -> None:
    """Add this library's folder to the module path of Python workers started from now on.

    Only needed where it is run from a source folder; on workers that lack
    the folder, and have the library installed, the entry has no effect.
    """
    root, env = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, root])


def bound_batches(spark: SparkSession) -> None:
    """Limit what a Python worker of this session gets at once."""
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if not 0 < size(spark.conf.get(BATCH_LIMIT)) <= BATCH_BYTES:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def read_for_workers(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table whose rows Python workers will handle."""
    share_library(spark)
    bound_batches(spark)
    return read_table(spark, data_dir, name, columns)
