"""Heat flow along stored rods, whose steady state solves the chain system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.functions.grid import index_grid
from tablealg.functions.numeric import non_finite, positive_zero
from tablealg.operators import heat_tiles, stencil_tiles
from tablealg.plans import common
from tablealg.sources import tables
from tablealg.workspace import materialize, scratch_dir

K = ["system_id"]


def heat_flow_steps(spark: SparkSession, data_dir: str, steps: int = 10, ratio: float = 1.0) -> DataFrame:
    """``system_id, i, u``: heat along every ``stencil_1d`` system after ``steps`` implicit steps.

    The right-hand side heats the rod and the start vector is its first state
    (either is 0 where it isn't stored); both ends are kept at 0.  ``ratio`` is
    the length of a step over the square of the distance between points.  Rods
    with a value that is not finite have no rows.
    """
    if steps < 0 or not 0 < ratio < float("inf"):
        raise ValueError("steps must not be negative, and the step ratio must be positive and finite")
    sizes = (tables.systems(spark, data_dir).where("kind = 'stencil_1d' and n_rows >= 1")
             .select("system_id", F.col("n_rows").alias("n")))
    points = index_grid(sizes, K)
    for role, name in (("x0", "x"), ("rhs", "b")):
        stored = common.vectors_on(spark, data_dir, sizes, role).select("system_id", "i", F.col("x").alias(name))
        points = points.join(stored, K + ["i"], "left")
    points = points.select(F.col("system_id").alias("sid"), "i", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("x", "b")])

    tile = max(stencil_tiles.TILE, heat_tiles.reach(steps, ratio))
    tiles = materialize(stencil_tiles.to_tiles(points, tile), scratch_dir(spark, "rods"))
    broken = tiles.where(F.exists("x", non_finite) | F.exists("b", non_finite)).select("sid").distinct()
    flown = heat_tiles.flow(tiles.join(broken, "sid", "left_anti"), steps, ratio, tiles.count())
    return (flown.select(F.col("sid").alias("system_id"), "t", F.posexplode("u").alias("k", "u"))
            .select("system_id", (F.col("t") * tile + F.col("k")).alias("i"), positive_zero(F.col("u")).alias("u")))
