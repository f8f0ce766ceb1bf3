"""Assembled inputs shared by the jobs: every system's cells, shapes and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.functions.numeric import non_finite
from tablealg.operators.assemble import (assemble_matrix, complete_vectors, tiled_matrix,
                                         vector_heads, vector_sums)
from tablealg.sources import tables


def all_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled cells of every system stored as entries: ``system_id, i, j, v, contributions``."""
    return assemble_matrix(tables.matrix_entries(spark, data_dir))


def shapes(systems: DataFrame, cells: DataFrame) -> DataFrame:
    """Per system with cells: declared shape, else one more than the largest index seen.

    ``system_id, kind, n_rows, n_cols, in_shape, finite, square`` -- ``in_shape``
    tells that no cell index is negative or past the shape, ``finite`` that no
    cell is NaN or infinite.
    """
    seen = cells.groupBy("system_id").agg(
        F.max("i").alias("max_i"), F.max("j").alias("max_j"),
        F.min("i").alias("min_i"), F.min("j").alias("min_j"),
        F.count(F.when(non_finite(F.col("v")), 1)).alias("bad"))
    s = seen.join(systems.select("system_id", "kind", F.col("n_rows").alias("d_rows"),
                                 F.col("n_cols").alias("d_cols")), "system_id", "left")
    n_rows = F.coalesce("d_rows", F.col("max_i") + 1)
    n_cols = F.coalesce("d_cols", F.col("max_j") + 1)
    return s.select(
        "system_id", "kind", n_rows.alias("n_rows"), n_cols.alias("n_cols"),
        ((F.col("min_i") >= 0) & (F.col("min_j") >= 0) & (F.col("max_i") < n_rows)
         & (F.col("max_j") < n_cols)).alias("in_shape"),
        (F.col("bad") == 0).alias("finite"),
        (n_rows == n_cols).alias("square"))


def nonzero_diagonal_rows(cells: DataFrame) -> DataFrame:
    """``system_id, diag_ok``: number of indices with a non-zero diagonal cell."""
    return (cells.where((F.col("i") == F.col("j")) & (F.col("v") != 0.0))
            .groupBy("system_id").agg(F.count(F.lit(1)).alias("diag_ok")))


def solvable(systems: DataFrame, cells: DataFrame) -> DataFrame:
    """``system_id, n`` of systems Jacobi can run on: square, in shape, finite,
    and a non-zero diagonal at every index."""
    sh = shapes(systems, cells)
    return (sh.join(nonzero_diagonal_rows(cells), "system_id", "left")
            .where(F.col("square") & F.col("in_shape") & F.col("finite")
                   & (F.coalesce("diag_ok", F.lit(0)) == F.col("n_rows")))
            .select("system_id", F.col("n_rows").alias("n")))


def role_vectors(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """``system_id, vector_id`` of each system's vector of ``role`` (lowest id if several)."""
    ve = tables.vector_entries(spark, data_dir)
    return (ve.where(F.col("role") == role).groupBy("system_id")
            .agg(F.min("vector_id").alias("vector_id")))


def vectors_on(spark: SparkSession, data_dir: str, sizes: DataFrame, role: str) -> DataFrame:
    """Complete ``role`` vectors over each system's index range.

    ``sizes``: ``system_id, n``.  Returns ``system_id, i, x`` for every index
    ``0..n-1`` (0 where nothing was delivered) of systems that have such a vector.
    """
    ve = tables.vector_entries(spark, data_dir)
    chosen = role_vectors(spark, data_dir, role)
    sums = vector_sums(ve.join(chosen.select("vector_id"), "vector_id", "left_semi"))
    heads = chosen.join(sizes, "system_id")
    return complete_vectors(sums, heads.select("vector_id", "system_id", "n")).select("system_id", "i", "x")


def assembled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vector_id, system_id, role, i, x`` for every vector, its own length, zeros included."""
    ve = tables.vector_entries(spark, data_dir)
    heads = vector_heads(ve, tables.systems(spark, data_dir))
    return complete_vectors(vector_sums(ve), heads).select("vector_id", "system_id", "role", "i", "x")


def tiled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``system_id, i, j, v`` of every tiled system from its latest tiles."""
    systems = tables.systems(spark, data_dir).where(F.col("kind") == "tiled")
    return tiled_matrix(tables.tiles(spark, data_dir).join(systems.select("system_id"), "system_id", "left_semi"),
                        systems)

