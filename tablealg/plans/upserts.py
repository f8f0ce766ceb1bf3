"""Merging arriving batches into stored tables, idempotently.

The assembled matrix is stored as its cells and the set of applied contributions.  Each
merge run writes the fresh contributions of one or more batches as one
folder (partitioned by batch); Spark's output committer publishes the folder
only when the write job succeeds (its ``_SUCCESS`` marker), and readers use
only published folders, so every batch of a run commits fully or not at all.

A contribution is fresh in batch ``d`` when its ``entry_id`` was never
applied and ``d`` is the earliest pending batch that carries it: one shuffle
on ``entry_id`` (uniform even when one system or cell is hot) finds that
batch for every id, so catching up on many batches costs one pass instead of
one anti-join against all applied ids per batch.  Replaying a batch, or
redelivering an id in a later batch, adds nothing, while new rows of a batch
that was merged in part still count.  Each run then adds its fresh sums to the
stored cells and writes them as a new version; a version that a stopped run
never finished is built again from the contributions.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.functions.numeric import positive_zero
from tablealg.sources import tables
from tablealg.workspace import finished_folders, output_dir, path_exists, write_table

CONTRIBUTION_SCHEMA = "entry_id bigint, system_id bigint, i bigint, j bigint, v double, batch string"


def _home(spark: SparkSession, job: str, data_dir: str, out_dir: str | None) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return f"{output_dir(spark, job)}/{tag}"


class AppliedContributions:
    """A stored matrix table kept as the contributions applied so far."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _published(self) -> list[str]:
        return finished_folders(self.spark, f"{self.path}/runs")

    def _version(self, runs: int) -> str:
        return f"{self.path}/cells/{runs:08d}"

    def applied(self) -> DataFrame:
        runs = self._published()
        if not runs:
            return self.spark.createDataFrame([], CONTRIBUTION_SCHEMA)
        parts = [self.spark.read.schema(CONTRIBUTION_SCHEMA).option("basePath", run).parquet(run)
                 .select("entry_id", "system_id", "i", "j", "v", F.col("batch").cast("string"))
                 for run in runs]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def merge(self, batches: DataFrame) -> None:
        """Apply batches (rows with a ``batch`` name), oldest name first.

        Contributions with an already applied ``entry_id`` are skipped; among
        the pending batches an id counts in the first one that carries it.
        """
        applied = self.applied()
        runs = len(self._published())
        pending = (batches.select("entry_id", "system_id", "i", "j", "v", F.col("batch").cast("string"))
                   .where(F.col("v").isNotNull()))
        earliest = (pending.groupBy("entry_id")
                    .agg(F.min(F.struct("batch", "system_id", "i", "j", "v")).alias("c"))
                    .select("entry_id", "c.*"))
        fresh = earliest.join(applied.select("entry_id"), "entry_id", "left_anti")
        run = f"{self.path}/runs/run-{uuid.uuid4().hex[:12]}"
        fresh.write.partitionBy("batch").parquet(run)
        if runs and path_exists(self.spark, f"{self._version(runs)}/_SUCCESS"):
            added = self.spark.read.schema(CONTRIBUTION_SCHEMA).parquet(run)
            stored = self.spark.read.parquet(self._version(runs))
            self._store(stored.unionByName(self._counted(added)), runs + 1)

    @staticmethod
    def _counted(contributions: DataFrame) -> DataFrame:
        return contributions.select("system_id", "i", "j", "v", F.lit(1).cast("bigint").alias("contributions"))

    def _store(self, parts: DataFrame, runs: int) -> None:
        cells = (parts.groupBy("system_id", "i", "j").agg(F.sum("v").alias("v"), F.sum("contributions").alias("contributions"))
                 .select("system_id", "i", "j", positive_zero(F.col("v")).alias("v"), "contributions"))
        cells.write.mode("overwrite").parquet(self._version(runs))

    def cells(self) -> DataFrame:
        """The stored cells after all merges."""
        runs = len(self._published())
        if not path_exists(self.spark, f"{self._version(runs)}/_SUCCESS"):
            self._store(self._counted(self.applied()), runs)
        return self.spark.read.parquet(self._version(runs))


def upsert_entries_into_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge contributions in batches by UTC day of arrival, oldest first; return the stored cells.

    ``system_id, i, j, v, contributions`` -- equal to assembling everything at
    once, however ids spread over batches and however often a batch is replayed.
    """
    store = AppliedContributions(spark, _home(spark, "upsert_entries_into_matrix", data_dir, out_dir))
    entries = tables.matrix_entries(spark, data_dir)
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_ts") / F.lit(86_400_000_000)).cast("int"))
    store.merge(entries.withColumn("batch", day.cast("string")))
    return store.cells()


def merge_latest_tiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert tiles by ``(system_id, bi, bj)``: each key keeps its latest write.

    The merged table is written as a new version next to the previous ones,
    and the latest finished version holds; a write no newer than the stored
    one changes nothing.
    """
    home = _home(spark, "merge_latest_tiles", data_dir, out_dir)
    keys = ["system_id", "bi", "bj"]
    incoming = tables.tiles(spark, data_dir).select(*keys, "cells", "written_ts")
    versions = finished_folders(spark, f"{home}/versions")
    if versions:
        incoming = spark.read.parquet(versions[-1]).unionByName(incoming)
    latest = (incoming.groupBy(*keys)
              .agg(F.max_by(F.struct("cells", "written_ts"), F.struct("written_ts", F.col("cells").isNotNull(),
                                                                     F.coalesce(F.size("cells"), F.lit(-1))))
                   .alias("t"))
              .select(*keys, F.col("t.cells").alias("cells"), F.col("t.written_ts").alias("written_ts")))
    version = int(versions[-1].rsplit("/", 1)[1]) + 1 if versions else 0
    return write_table(latest, f"{home}/versions/{version:08d}")
