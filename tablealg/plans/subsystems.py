"""Splitting stored systems into parts that don't influence each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.functions.grid import index_grid
from tablealg.functions.numeric import nonzero
from tablealg.operators.assemble import assemble_matrix
from tablealg.operators.components import connected_components, thin_links
from tablealg.sources import tables
from tablealg.workspace import materialize, scratch_dir

K = ["system_id"]


def square_systems(systems: DataFrame, entries: DataFrame) -> DataFrame:
    """``system_id, n`` of systems with contributions that are square and hold every index.

    A size that is not declared is one more than the largest index with a value.
    """
    i, j = (F.when(F.col("v").isNotNull(), F.col(c)) for c in ("i", "j"))
    seen = entries.groupBy("system_id").agg(F.max(i).alias("last_i"), F.max(j).alias("last_j"), F.min(F.least(i, j)).alias("first"))
    n_rows, n_cols = F.coalesce("n_rows", F.col("last_i") + 1), F.coalesce("n_cols", F.col("last_j") + 1)
    inside = F.col("first").isNull() | ((F.col("first") >= 0) & (F.greatest("last_i", "last_j") < n_rows))
    return (seen.join(systems.select("system_id", "n_rows", "n_cols"), "system_id", "left")
            .where((n_rows == n_cols) & inside).select("system_id", n_rows.alias("n")))


def independent_subsystems(spark: SparkSession, data_dir: str) -> DataFrame:
    """``system_id, i, part, part_size``: the part that each index of a square system belongs to.

    Two indices are in one part if non-zero cells connect them, directly or
    through others; a part is named by its smallest index.  Contributions that
    cancel out connect nothing, while cells that are not finite do.
    """
    entries = tables.matrix_entries(spark, data_dir)
    sizes = materialize(square_systems(tables.systems(spark, data_dir), entries), scratch_dir(spark, "square"))
    cells = assemble_matrix(entries.join(sizes, "system_id", "left_semi")).where((F.col("i") != F.col("j")) & nonzero(F.col("v")))
    cells = thin_links(cells.withColumnRenamed("system_id", "k")).withColumnRenamed("k", "system_id")
    links = cells.select(*[F.struct("system_id", F.col(c).alias("i")).alias(end) for c, end in (("i", "a"), ("j", "b"))])
    found = connected_components(links).select("node.*", F.col("component.i").alias("part"))
    linked = found.groupBy("system_id", "part").agg(F.count("*").alias("part_size"))
    found = found.join(linked, ["system_id", "part"])
    return index_grid(sizes, K).join(found, K + ["i"], "left").select(
        "system_id", "i", F.coalesce("part", "i").alias("part"), F.coalesce("part_size", F.lit(1)).cast("bigint").alias("part_size"))
