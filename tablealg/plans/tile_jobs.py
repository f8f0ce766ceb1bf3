"""Products of tiled matrices taken tile by tile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablealg.functions.grid import index_grid
from tablealg.functions.numeric import non_finite, positive_zero
from tablealg.operators.assemble import latest_tiles
from tablealg.plans import common
from tablealg.sources import tables
from tablealg.workspace import output_dir, write_table

K = ["system_id"]


def _usable(cell: Column) -> Column:
    """Whether a cell lies in its tile and in the matrix; a missing place counts as outside."""
    i = F.col("bi") * F.col("tile_rows") + cell["r"]
    j = F.col("bj") * F.col("tile_cols") + cell["c"]
    return F.coalesce((cell["r"] >= 0) & (cell["r"] < F.col("tile_rows")) & (cell["c"] >= 0) & (cell["c"] < F.col("tile_cols"))
                      & (i >= 0) & (i < F.col("n_rows")) & (j >= 0) & (j < F.col("n_cols")), F.lit(False))


def _factors(spark: SparkSession, data_dir: str, sizes: DataFrame) -> DataFrame:
    """``system_id, j, x``: each system's start vector, or ones if it has none."""
    lengths = sizes.select("system_id", F.col("n_cols").alias("n"))
    stored = common.vectors_on(spark, data_dir, lengths, "x0")
    without = lengths.join(common.role_vectors(spark, data_dir, "x0"), "system_id", "left_anti")
    ones = index_grid(without, K).withColumn("x", F.lit(1.0))
    return stored.unionByName(ones).withColumnRenamed("i", "j")


def tile_block_product_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``system_id, i, y, same``: every tiled matrix times a vector, tile by tile.

    Each tile meets the piece of the vector below it.  ``same`` tells that the
    product of the flattened matrix agrees, up to rounding.  Cells outside their
    tile or the matrix take no part and are written to a ``quarantine`` table.
    """
    sizes = (tables.systems(spark, data_dir)
             .where("kind = 'tiled' and n_rows is not null and n_cols is not null and tile_rows > 0 and tile_cols > 0")
             .select("system_id", "n_rows", "n_cols", "tile_rows", "tile_cols")
             .join(tables.tiles(spark, data_dir).select("system_id"), "system_id", "left_semi"))
    known = F.filter("cells", lambda c: c["v"].isNotNull())
    blocks = latest_tiles(tables.tiles(spark, data_dir)).withColumn("cells", known).join(sizes, "system_id")
    outside = blocks.select("system_id", "bi", "bj", F.explode(F.filter("cells", lambda c: ~_usable(c))).alias("cell"))
    write_table(outside.select("system_id", "bi", "bj", "cell.*"),
                f"{output_dir(spark, 'tile_block_product_check', out_dir)}/quarantine")
    blocks = blocks.withColumn("cells", F.filter("cells", _usable))
    x = _factors(spark, data_dir, sizes)

    pieces = (x.join(sizes.select("system_id", "tile_cols"), "system_id")
              .groupBy("system_id", F.floor(F.col("j") / F.col("tile_cols")).alias("bj"))
              .agg(F.array_sort(F.collect_list(F.struct("j", "x")))["x"].alias("piece")))
    by_tile = (blocks.join(pieces, ["system_id", "bj"])
               .select("system_id", "bi", "tile_rows", "piece", F.explode("cells").alias("cell"))
               .groupBy("system_id", (F.col("bi") * F.col("tile_rows") + F.col("cell.r")).alias("i"))
               .agg(F.sum(F.col("cell.v") * F.get("piece", F.col("cell.c"))).alias("y")))

    flat = (blocks.select("system_id", "bi", "bj", "tile_rows", "tile_cols", F.explode("cells").alias("cell"))
            .groupBy("system_id", (F.col("bi") * F.col("tile_rows") + F.col("cell.r")).alias("i"),
                     (F.col("bj") * F.col("tile_cols") + F.col("cell.c")).alias("j")).agg(F.sum("cell.v").alias("v")))
    term = F.col("v") * F.col("x")
    by_cell = (flat.join(x, ["system_id", "j"]).groupBy("system_id", "i")
               .agg(F.sum(term).alias("flat"), F.sum(F.abs(term)).alias("scale")))

    both = (index_grid(sizes, K, "n_rows").join(by_tile, K + ["i"], "left").join(by_cell, K + ["i"], "left")
            .select("system_id", "i", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("y", "flat", "scale")]))
    broken = non_finite(F.col("y")) & non_finite(F.col("flat"))
    near = ~non_finite(F.col("y")) & ~non_finite(F.col("flat")) & (F.abs(F.col("y") - F.col("flat")) <= 1e-9 * F.col("scale"))
    return both.select("system_id", "i", positive_zero(F.col("y")).alias("y"), (broken | near).alias("same"))
