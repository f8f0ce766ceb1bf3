"""Jobs over every stored matrix and vector at once.

Each job reads the input tables from ``data_dir``, assembles contributions
(each delivered id once, null values ignored) and returns one DataFrame.
All systems are handled by one plan keyed by ``system_id`` or ``vector_id``;
no job loops over systems on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.functions.grid import index_grid
from tablealg.functions.numeric import nonzero, positive_zero
from tablealg.operators import aggregates as agg
from tablealg.operators import layout
from tablealg.operators.assemble import (complete_vectors, latest_tiles, tile_cells,
                                         vector_heads, vector_sums)
from tablealg.operators.products import matmul, matrix_add as add_cells, matvec, vector_add as add_vectors
from tablealg.plans import common
from tablealg.plans.systems import system_matrix, system_row
from tablealg.sources import tables
from tablealg.workspace import materialize, output_dir, scratch_dir, write_table

K = ["system_id"]


def assemble_matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per cell per system: ``system_id, i, j, v, contributions``."""
    return common.all_cells(spark, data_dir)


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete vectors, zeros included: ``vector_id, system_id, role, i, x``."""
    return common.assembled_vectors(spark, data_dir)


def affine_vector(spark: SparkSession, data_dir: str, a: float = 2.0, b: float = 1.0) -> DataFrame:
    """``a * x + b`` for every element of every assembled vector: ``vector_id, i, y``."""
    vecs = common.assembled_vectors(spark, data_dir)
    return layout.affine(vecs, a, b).select("vector_id", "i", "y")


def scale_matrix(spark: SparkSession, data_dir: str, c: float = -0.5) -> DataFrame:
    """Every assembled matrix times ``c``: ``system_id, i, j, v``."""
    return layout.scale(common.all_cells(spark, data_dir).select("system_id", "i", "j", "v"), c)


def drop_zero_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero assembled cells only (NaN and infinities stay): ``system_id, i, j, v``."""
    return layout.nonzeros(common.all_cells(spark, data_dir).select("system_id", "i", "j", "v"))


def transpose_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assembled matrix transposed: ``system_id, i, j, v``."""
    return layout.transpose(common.all_cells(spark, data_dir).select("system_id", "i", "j", "v")) \
        .select("system_id", "i", "j", "v")


def transposed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shape that travels with a transposed system: declared rows and columns swapped."""
    return tables.systems(spark, data_dir).select(
        "system_id", F.col("n_cols").alias("n_rows"), F.col("n_rows").alias("n_cols"))


def tile_matrix(spark: SparkSession, data_dir: str, rows: int = 32, cols: int = 32) -> DataFrame:
    """Non-zero cells with non-negative indices grouped into ``rows x cols`` tiles."""
    cells = common.all_cells(spark, data_dir)
    keep = cells.where(nonzero(F.col("v")) & (F.col("i") >= 0) & (F.col("j") >= 0))
    return layout.to_tiles(keep, rows, cols, K)


def untile_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Global cells of the latest stored tiles: ``system_id, i, j, v``.

    Cells outside their tile are written to a ``quarantine`` table
    (``system_id, bi, bj, r, c``) below the output folder.
    """
    systems = tables.systems(spark, data_dir)
    cells = tile_cells(latest_tiles(tables.tiles(spark, data_dir)), systems)
    out = output_dir(spark, "untile_matrix", out_dir)
    write_table(cells.where(~F.col("inside")).select("system_id", "bi", "bj", "r", "c"), f"{out}/quarantine")
    return (cells.where("inside").groupBy("system_id", "i", "j").agg(F.sum("v").alias("v"))
            .withColumn("v", positive_zero(F.col("v"))))


def matrix_to_rows(spark: SparkSession, data_dir: str, limit: int = 64) -> DataFrame:
    """Dense rows of narrow matrices (at most ``limit`` columns): ``system_id, i, values``."""
    cells = common.all_cells(spark, data_dir)
    sh = common.shapes(tables.systems(spark, data_dir), cells)
    narrow = sh.where((F.col("n_cols") <= int(limit)) & F.col("in_shape")).select("system_id", "n_rows", "n_cols")
    return layout.to_rows(cells.join(narrow.select("system_id"), "system_id", "left_semi"), narrow, K)


def group_matrix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's cells as one sorted list: ``system_id, j, entries``."""
    return layout.group_columns(common.all_cells(spark, data_dir), K)


def matrix_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """``system_id, i, s``: every row's sum over ``0..n-1`` (rows without cells give 0)."""
    cells = common.all_cells(spark, data_dir)
    n = (cells.groupBy("system_id").agg(F.max("i").alias("max_i"))
         .join(tables.systems(spark, data_dir).select("system_id", "n_rows"), "system_id", "left")
         .select("system_id", F.coalesce("n_rows", F.col("max_i") + 1).alias("n")))
    inside = cells.join(n, "system_id").where((F.col("i") >= 0) & (F.col("i") < F.col("n")))
    sums = agg.row_sums(inside, K)
    return (index_grid(n, K, "n", "i").join(sums, K + ["i"], "left")
            .select("system_id", "i", positive_zero(F.coalesce("s", F.lit(0.0))).alias("s")))


def vector_l2_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vector_id, norm`` of every assembled vector (indices outside its length dropped)."""
    ve = tables.vector_entries(spark, data_dir)
    heads = vector_heads(ve, tables.systems(spark, data_dir))
    sums = vector_sums(ve).join(heads.select("vector_id", "n"), "vector_id") \
        .where((F.col("i") >= 0) & (F.col("i") < F.col("n")))
    norms = agg.l2_norm(sums, ["vector_id"])
    return (heads.select("vector_id").join(norms, "vector_id", "left")
            .select("vector_id", F.coalesce("norm", F.lit(0.0)).alias("norm")))


def frobenius_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """``system_id, norm``: square root of the sum of squared assembled cells."""
    return agg.l2_norm(common.all_cells(spark, data_dir), K, "v")


def infer_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seen against declared shape: ``system_id, rows_seen, cols_seen, n_rows, n_cols, fits``."""
    e = tables.matrix_entries(spark, data_dir).where(F.col("v").isNotNull())
    seen = e.groupBy("system_id").agg((F.max("i") + 1).alias("rows_seen"), (F.max("j") + 1).alias("cols_seen"),
                                      F.min(F.least("i", "j")).alias("_min"))
    s = seen.join(tables.systems(spark, data_dir).select("system_id", "n_rows", "n_cols"), "system_id", "left")
    undeclared = F.col("n_rows").isNull() | F.col("n_cols").isNull()
    fits = undeclared | ((F.col("rows_seen") <= F.col("n_rows")) & (F.col("cols_seen") <= F.col("n_cols"))
                         & (F.col("_min") >= 0))
    return s.select("system_id", "rows_seen", "cols_seen", "n_rows", "n_cols", fits.alias("fits"))


def system_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsity per system: ``contributions, nnz, rows_used, max_row_nnz, density``."""
    entries = tables.matrix_entries(spark, data_dir)
    counts = entries.groupBy("system_id").agg(
        F.count_distinct("entry_id").alias("contributions"),
        (F.max("i") + 1).alias("seen_rows"), (F.max("j") + 1).alias("seen_cols"))
    lengths = agg.row_lengths(common.all_cells(spark, data_dir), K)
    per_sys = lengths.groupBy("system_id").agg(
        F.sum("nnz").alias("nnz"), F.count(F.lit(1)).alias("rows_used"), F.max("nnz").alias("max_row_nnz"))
    s = (counts.join(per_sys, "system_id", "left")
         .join(tables.systems(spark, data_dir).select("system_id", "n_rows", "n_cols"), "system_id", "left"))
    rows = F.coalesce("n_rows", "seen_rows")
    cols = F.coalesce("n_cols", "seen_cols")
    nnz = F.coalesce("nnz", F.lit(0)).cast("bigint")
    return s.select("system_id", "contributions", nnz.alias("nnz"),
                    F.coalesce("rows_used", F.lit(0)).cast("bigint").alias("rows_used"),
                    F.coalesce("max_row_nnz", F.lit(0)).cast("bigint").alias("max_row_nnz"),
                    (nnz / (rows.cast("double") * cols.cast("double"))).alias("density"))


def symmetry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """``system_id, mismatches, symmetric`` for square systems."""
    cells = common.all_cells(spark, data_dir)
    sh = common.shapes(tables.systems(spark, data_dir), cells).where("square").select("system_id")
    mism = agg.symmetric_mismatches(cells.join(sh, "system_id", "left_semi"), K)
    return (sh.join(mism, "system_id", "left")
            .select("system_id", F.coalesce("mismatches", F.lit(0)).cast("bigint").alias("mismatches"))
            .withColumn("symmetric", F.col("mismatches") == 0))


def diagonal_dominance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``system_id, n, weak_rows, min_margin, dominant`` for square systems."""
    cells = common.all_cells(spark, data_dir)
    sh = (common.shapes(tables.systems(spark, data_dir), cells).where("square")
          .select("system_id", F.col("n_rows").alias("n")))
    inside = cells.join(sh, "system_id").where((F.col("i") >= 0) & (F.col("i") < F.col("n")))
    margins = agg.diagonal_margins(inside, K)
    weak = F.isnan("margin") | (F.col("margin") <= 0)
    per = margins.groupBy("system_id").agg(
        F.count(F.lit(1)).alias("with_cells"), F.count(F.when(weak, 1)).alias("weak"),
        F.min(F.when(~F.isnan("margin"), F.col("margin"))).alias("m"))
    s = sh.join(per, "system_id", "left")
    empty_rows = F.col("n") - F.coalesce("with_cells", F.lit(0))
    weak_rows = (F.coalesce("weak", F.lit(0)) + empty_rows).cast("bigint")
    min_margin = F.when(empty_rows > 0, F.least(F.coalesce("m", F.lit(0.0)), F.lit(0.0))).otherwise(F.col("m"))
    return s.select("system_id", F.col("n").cast("bigint").alias("n"), weak_rows.alias("weak_rows"),
                    min_margin.alias("min_margin"), (weak_rows == 0).alias("dominant"))


def top_rows_by_length(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` longest rows per system: ``system_id, rank, i, nnz``."""
    lengths = agg.row_lengths(common.all_cells(spark, data_dir), K)
    ranked = agg.top_k(lengths, K, [F.col("nnz").desc(), F.col("i").asc()], k)
    return ranked.select("system_id", F.col("rank").cast("int").alias("rank"), "i", "nnz")


def approx_row_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of row lengths per system (sketch-based)."""
    lengths = agg.row_lengths(common.all_cells(spark, data_dir), K)
    q = (lengths.groupBy("system_id")
         .agg(F.count(F.lit(1)).alias("rows"),
              F.percentile_approx("nnz", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return q.select("system_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_distinct_cells(spark: SparkSession, data_dir: str, exact_below: int = 1000) -> DataFrame:
    """Distinct occupied cells per system, estimated with HyperLogLog++.

    The sketch (relative error 1%) is merged map-side; systems whose estimate
    is small are counted exactly, which is cheap because their cells are few.
    Contributions are counted apart, so there is one sketch per system and not
    one per contribution.
    """
    e = tables.matrix_entries(spark, data_dir).where(F.col("v").isNotNull())
    counted = (e.select("system_id", "entry_id").distinct()
               .groupBy("system_id").agg(F.count("entry_id").alias("contributions")))
    est = e.groupBy("system_id").agg(F.approx_count_distinct(F.struct("i", "j"), 0.01).alias("estimate"))
    small = est.where(F.col("estimate") <= int(exact_below * 1.1)).select("system_id")
    exact = (e.join(small, "system_id", "left_semi").select("system_id", "i", "j").distinct()
             .groupBy("system_id").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(counted, "system_id").join(exact, "system_id", "left")
            .select("system_id", "contributions",
                    F.coalesce("exact", "estimate").cast("double").alias("cells")))


def tile_round_trip_check(spark: SparkSession, data_dir: str, rows: int = 32, cols: int = 32) -> DataFrame:
    """Tile every matrix and flatten it back: ``system_id, cells, tiles, same``."""
    cells = common.all_cells(spark, data_dir)
    p = cells.where(nonzero(F.col("v")) & (F.col("i") >= 0) & (F.col("j") >= 0)).select("system_id", "i", "j", "v")
    tiled = layout.to_tiles(p, rows, cols, K)
    back = layout.from_tiles(tiled, rows, cols, K)
    # cells present on one side only, or with a different value, break the round trip
    diff = (p.withColumn("_side", F.lit(1)).unionByName(back.withColumn("_side", F.lit(2)))
            .groupBy("system_id", "i", "j", F.col("v").cast("string").alias("_v"))
            .agg(F.sum(F.when(F.col("_side") == 1, 1).otherwise(0)).alias("_a"),
                 F.sum(F.when(F.col("_side") == 2, 1).otherwise(0)).alias("_b"))
            .where(F.col("_a") != F.col("_b"))
            .groupBy("system_id").agg(F.count(F.lit(1)).alias("_bad")))
    sizes = p.groupBy("system_id").agg(F.count(F.lit(1)).alias("cells"))
    ntiles = tiled.groupBy("system_id").agg(F.count(F.lit(1)).alias("tiles"))
    return (sizes.join(ntiles, "system_id", "left").join(diff, "system_id", "left")
            .select("system_id", "cells", F.coalesce("tiles", F.lit(0)).cast("bigint").alias("tiles"),
                    F.col("_bad").isNull().alias("same")))


def vector_add(spark: SparkSession, data_dir: str, beta: float = 1.0) -> DataFrame:
    """``b + beta * x0`` for systems with both vectors: ``system_id, i, s``."""
    ve = tables.vector_entries(spark, data_dir)
    heads = vector_heads(ve, tables.systems(spark, data_dir)).select("vector_id", "system_id", "n")
    b_head, x0_head = (heads.join(common.role_vectors(spark, data_dir, role), ["system_id", "vector_id"], "left_semi")
                       for role in ("rhs", "x0"))
    sizes = (b_head.select("system_id", F.col("n").alias("_n")).join(x0_head.select("system_id", "n"), "system_id")
             .select("system_id", F.greatest("_n", "n").alias("n")))
    sums = vector_sums(ve)
    b = sums.join(b_head.select("vector_id", "system_id"), "vector_id")
    x0 = sums.join(x0_head.select("vector_id", "system_id"), "vector_id").withColumnRenamed("x", "y")
    # the zeros of both vectors are only filled in once their delivered values have been added
    added = add_vectors(b, x0, K, beta, "x")
    whole = complete_vectors(added.withColumnRenamed("system_id", "vector_id"), sizes.withColumnRenamed("system_id", "vector_id"))
    return whole.select(F.col("vector_id").alias("system_id"), "i", F.col("x").alias("s"))


def matrix_add(spark: SparkSession, data_dir: str, a: int = 42, b: int = 42, beta: float = -0.5) -> DataFrame:
    """``A + beta * B`` for two stored systems of equal shape: ``i, j, v``."""
    shape = []
    for sid in (a, b):
        row = system_row(spark, data_dir, sid)
        cells = system_matrix(spark, data_dir, sid)
        seen = cells.agg((F.max("i") + 1).alias("r"), (F.max("j") + 1).alias("c")).first()
        shape.append((row["n_rows"] if row["n_rows"] is not None else seen["r"],
                      row["n_cols"] if row["n_cols"] is not None else seen["c"]))
    if shape[0] != shape[1]:
        raise ValueError(f"shapes differ: {shape[0]} and {shape[1]}")
    return add_cells(system_matrix(spark, data_dir, a), system_matrix(spark, data_dir, b), beta)


def sparse_matvec(spark: SparkSession, data_dir: str, system_id: int = 42, vector_id: int = 4200) -> DataFrame:
    """``y = A x`` for one stored system and one stored vector: ``i, y`` for every row."""
    row = system_row(spark, data_dir, system_id)
    cells = materialize(system_matrix(spark, data_dir, system_id), scratch_dir(spark, "product"))
    seen = cells.agg(F.max("i").alias("mi"), F.max("j").alias("mj"),
                     F.min(F.least("i", "j")).alias("lo")).first()
    n_rows = row["n_rows"] if row["n_rows"] is not None else (-1 if seen["mi"] is None else seen["mi"]) + 1
    n_cols = row["n_cols"] if row["n_cols"] is not None else (-1 if seen["mj"] is None else seen["mj"]) + 1
    if seen["lo"] is not None and (seen["lo"] < 0 or seen["mi"] >= n_rows or seen["mj"] >= n_cols):
        raise ValueError(f"system {system_id} has cells outside its {n_rows} x {n_cols} shape")
    ve = tables.vector_entries(spark, data_dir).where(F.col("vector_id") == int(vector_id))
    heads = vector_heads(ve, tables.systems(spark, data_dir))
    head = heads.first()
    if head is None or head["n"] != n_cols:
        raise ValueError(f"vector {vector_id} does not have length {n_cols}")
    x = vector_sums(ve).where((F.col("i") >= 0) & (F.col("i") < n_cols))
    prod = matvec(cells, x, [])
    grid = spark.range(n_rows).select(F.col("id").alias("i"))
    return grid.join(prod, "i", "left").select("i", positive_zero(F.coalesce("y", F.lit(0.0))).alias("y"))


def _square_in_shape(spark: SparkSession, data_dir: str, cells: DataFrame) -> DataFrame:
    sh = common.shapes(tables.systems(spark, data_dir), cells)
    return sh.where(F.col("square") & F.col("in_shape")).select("system_id", F.col("n_rows").alias("n"), "finite")


def _product_over(cells: DataFrame, x: DataFrame, sizes: DataFrame) -> DataFrame:
    """``system_id, i, ax`` for every index of each system in ``sizes`` (0 for empty rows)."""
    prod = matvec(cells, x, K, out_col="ax")
    return (index_grid(sizes.select("system_id", "n"), K, "n", "i")
            .join(prod, K + ["i"], "left")
            .select("system_id", "i", F.coalesce("ax", F.lit(0.0)).alias("ax")))


def matvec_all_x0(spark: SparkSession, data_dir: str) -> DataFrame:
    """``A x0`` for every system with a start vector: ``system_id, i, y``."""
    cells = materialize(common.all_cells(spark, data_dir), scratch_dir(spark, "product"))
    sh = common.shapes(tables.systems(spark, data_dir), cells)
    ok = sh.where(F.col("in_shape") & F.col("finite")).select("system_id", F.col("n_rows").alias("n"), "n_cols")
    x0 = common.vectors_on(spark, data_dir, ok.select("system_id", F.col("n_cols").alias("n")), "x0")
    sizes = ok.join(x0.select("system_id").distinct(), "system_id", "left_semi")
    return _product_over(cells, x0, sizes).select("system_id", "i", positive_zero(F.col("ax")).alias("y"))


def residual_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """``system_id, residual = ||A x - b||`` with ``x`` the start vector or zero."""
    cells = materialize(common.all_cells(spark, data_dir), scratch_dir(spark, "product"))
    sizes = _square_in_shape(spark, data_dir, cells).select("system_id", "n")
    b = common.vectors_on(spark, data_dir, sizes, "rhs")
    sizes = sizes.join(b.select("system_id").distinct(), "system_id", "left_semi")
    x0 = common.vectors_on(spark, data_dir, sizes, "x0")
    ax = _product_over(cells, x0, sizes)
    r = (ax.join(b.select("system_id", "i", F.col("x").alias("b")), K + ["i"], "left")
         .select("system_id", (F.col("ax") - F.coalesce("b", F.lit(0.0))).alias("r")))
    return agg.l2_norm(r, K, "r", "residual")


def tiled_matrix_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """``C = A A`` of every tiled matrix, in tiles of the system's tile size."""
    systems = tables.systems(spark, data_dir).where(F.col("kind") == "tiled")
    a = common.tiled_cells(spark, data_dir).select("system_id", "i", "j", "v")
    c = matmul(a, a, K)
    sizes = systems.select("system_id", "tile_rows", "tile_cols")
    return (c.join(sizes, "system_id")
            .select("system_id", F.floor(F.col("i") / F.col("tile_rows")).cast("bigint").alias("bi"),
                    F.floor(F.col("j") / F.col("tile_cols")).cast("bigint").alias("bj"),
                    F.struct(F.pmod("i", "tile_rows").cast("int").alias("r"),
                             F.pmod("j", "tile_cols").cast("int").alias("c"), F.col("v")).alias("cell"))
            .groupBy("system_id", "bi", "bj").agg(F.sort_array(F.collect_list("cell")).alias("cells")))
