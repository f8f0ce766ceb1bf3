"""Where jobs write their tables and where iterative plans cut lineage.

Outputs go below ``spark.sql.warehouse.dir`` unless the caller names a
folder.  Iterative plans cut lineage by writing their state as parquet into
the shared folder the cluster names in ``spark.checkpoint.dir``; only when
the session has none is a folder below the warehouse set, so a local
session behaves like a cluster.  A written table survives executor loss and
is computed once (a reliable RDD checkpoint computes its plan twice).
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

#: Makes Spark delete a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Rows a partition of an iterative state or matrix is sized for.
ROWS_PER_PARTITION = 1_000_000


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder a job writes its tables to: ``out_dir`` or one below the warehouse."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{warehouse_root(spark)}/tablealg/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{warehouse_root(spark)}/tablealg/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new folder name below the checkpoint folder for one run's intermediate tables."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def partitions_for(rows: int, spark: SparkSession | None = None) -> int:
    """Partition count for ``rows`` rows: one per ``ROWS_PER_PARTITION``.

    With a session, never fewer than its default parallelism once there is
    more than one partition's worth of work for every core, so no core idles.
    """
    by_size = max(1, math.ceil(max(int(rows), 0) / ROWS_PER_PARTITION))
    if spark is None:
        return by_size
    cores = spark.sparkContext.defaultParallelism
    small = rows < cores * 10_000
    return by_size if small else max(by_size, cores)


def materialize(df: DataFrame, path: str, observation: Observation | None = None,
                metrics: list | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back, with its lineage cut.

    With ``observation`` and ``metrics`` the write also computes those
    aggregates in the same pass (``observation.get`` holds them afterwards).
    The written table replaces the query's shuffle files, which are freed at once.
    """
    if observation is not None:
        df = df.observe(observation, *metrics)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet (replacing earlier output) and return it read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself (never caller paths)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Tables below ``path`` whose write has ended well, by name."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = [s.getPath().toString() for s in fs.listStatus(root) if s.isDirectory()]
    return sorted(f for f in found if path_exists(spark, f"{f}/_SUCCESS"))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))
