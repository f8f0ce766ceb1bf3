"""Keeping stored solutions up to date while contributions go on arriving.

Solutions are stored as of a point in time.  Later, systems that received
contributions since then go on from their stored solution with the new matrix,
and the solutions of all others are carried over without a sweep.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.functions.numeric import positive_zero
from tablealg.operators.assemble import assemble_matrix
from tablealg.plans import common
from tablealg.plans.jacobi import sweep_exactly
from tablealg.sources import tables
from tablealg.workspace import materialize, output_dir, remove_own_folder, scratch_dir, write_table

CUTOFF = datetime(2026, 5, 1, tzinfo=timezone.utc)


def fit_systems(cells: DataFrame, sizes: DataFrame) -> DataFrame:
    """``system_id, n`` of the systems whose cells can be swept, given their shapes (``system_id, n_rows, n_cols``)."""
    declared = sizes.select("system_id", F.lit(None).cast("string").alias("kind"), "n_rows", "n_cols")
    return common.solvable(declared, cells)


def _sweep(spark: SparkSession, cells: DataFrame, systems: DataFrame, rhs: DataFrame, sweeps: int, start: DataFrame | None) -> DataFrame:
    """``system_id, i, x`` of ``systems`` after some sweeps from ``start``."""
    key = F.col("system_id").alias("sid")
    own = cells.join(systems, "system_id", "left_semi").select(key, "i", "j", "v")
    b = rhs.join(systems, "system_id", "left_semi").select(key, "i", F.col("x").alias("b"))
    swept = sweep_exactly(spark, own, b, sweeps, x0=None if start is None else start.select(key, "i", "x"))
    return swept.select(F.col("sid").alias("system_id"), "i", "x")


def solve_as_of(spark: SparkSession, entries: DataFrame, sizes: DataFrame, rhs: DataFrame, sweeps: int, path: str) -> DataFrame:
    """Store ``system_id, i, x`` after ``sweeps`` sweeps from zero on the matrices that ``entries`` make.

    Systems that can't be swept yet have no rows.
    """
    scratch = scratch_dir(spark, "as-of")
    cells = materialize(assemble_matrix(entries).select("system_id", "i", "j", "v"), f"{scratch}/cells")
    fit = materialize(fit_systems(cells, sizes), f"{scratch}/fit")
    return write_table(_sweep(spark, cells, fit, rhs, sweeps, None), path)


def resolve_changed_systems(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, sweeps: int = 10,
                            out_dir: str | None = None) -> DataFrame:
    """Solutions after new contributions arrived: ``system_id, i, x, changed``.

    Stores the solutions as of ``cutoff``.  Systems with contributions that
    arrived at or after it do ``sweeps`` more sweeps from there, with everything
    that has arrived.  A system whose matrix can't be swept, or that has no
    right-hand side, has no rows; one that could not be swept before the cutoff
    starts from zero.
    """
    out, scratch = output_dir(spark, "resolve_changed_systems", out_dir), scratch_dir(spark, "refresh")
    entries = tables.matrix_entries(spark, data_dir)
    cells = materialize(assemble_matrix(entries).select("system_id", "i", "j", "v"), f"{scratch}/cells")
    late = F.max(F.col("arrived_ts") >= F.lit(cutoff)).alias("changed")
    sizes = common.shapes(tables.systems(spark, data_dir), cells).select("system_id", "n_rows", "n_cols")
    sizes = materialize(sizes.join(entries.groupBy("system_id").agg(late), "system_id"), f"{scratch}/sizes")
    with_rhs = common.role_vectors(spark, data_dir, "rhs")
    fit = materialize(fit_systems(cells, sizes).join(with_rhs, "system_id", "left_semi")
                      .join(sizes.select("system_id", "changed"), "system_id"), f"{scratch}/fit")
    rhs = materialize(common.vectors_on(spark, data_dir, fit.select("system_id", "n"), "rhs"), f"{scratch}/rhs")

    before = entries.where(F.col("arrived_ts") < F.lit(cutoff)).join(fit, "system_id", "left_semi")
    saved = solve_as_of(spark, before, sizes, rhs, sweeps, f"{out}/as_of_cutoff")
    updated = _sweep(spark, cells, fit.where("changed"), rhs, sweeps, saved.join(fit.where("changed"), "system_id", "left_semi"))
    kept = saved.join(fit.where("not changed"), "system_id", "left_semi")
    result = (kept.withColumn("changed", F.lit(False)).unionByName(updated.withColumn("changed", F.lit(True)))
              .select("system_id", "i", positive_zero(F.col("x")).alias("x"), "changed"))
    table = write_table(result, f"{out}/solutions")
    remove_own_folder(spark, scratch)
    return table
