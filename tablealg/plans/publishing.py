"""One table of the matrices that can be solved, however their systems are stored.

Systems arrive as contributions, as tiles, as text files, or as the size of a
chain.  All are brought to cells and checked by the same rules.  Systems that
break one are recorded with it, lines that can't be read are kept aside, and the
cells of the others are published.

Each run writes a new version beside the earlier ones.  Readers take the latest
finished one, so they never see a table that is half written or missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.functions.numeric import non_finite, nonzero, positive_zero
from tablealg.operators.assemble import latest_tiles, tile_cells
from tablealg.plans import common
from tablealg.plans.operators_of_systems import SPECIAL_KINDS, chain_cells
from tablealg.plans.text_jobs import parsed_matrix_lines
from tablealg.sources import tables
from tablealg.workspace import finished_folders, materialize, output_dir, remove_own_folder, scratch_dir, write_table

#: What keeps a system out, in the order in which the rules are tested.
RULES = ["no_tile_size", "not_square", "empty", "outside_shape", "outside_tile", "non_finite", "zero_diagonal"]


def delivered_cells(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    """``system_id, i, j, v, inside`` of every stored system, coinciding cells added.

    ``lines`` are the parsed lines of matrix files.  ``inside`` is false where a
    tile holds a cell past its own size.
    """
    systems = tables.systems(spark, data_dir)

    def of(kind: str) -> DataFrame:
        return systems.where(F.col("kind") == kind).select("system_id")

    columns = ["system_id", "i", "j", "v"]
    plain = systems.where(~F.col("kind").isin(*SPECIAL_KINDS)).select("system_id")
    entries = common.all_cells(spark, data_dir).join(plain, "system_id", "left_semi").select(*columns)
    files = lines.where("valid").join(of("file"), "system_id", "left_semi").select(*columns)
    sized = systems.where((F.col("kind") == "stencil_1d") & F.col("n_rows").isNotNull())
    chains = chain_cells(sized.select("system_id", F.col("n_rows").alias("n")), ["system_id"])
    tiles = tables.tiles(spark, data_dir).join(of("tiled"), "system_id", "left_semi")
    tiled = tile_cells(latest_tiles(tiles), systems).where("i is not null and j is not null")
    whole = [df.withColumn("inside", F.lit(True)) for df in (entries, files, chains)]
    cells = tiled.select(*columns, "inside")
    for part in whole:
        cells = cells.unionByName(part)
    return (cells.groupBy("system_id", "i", "j").agg(F.sum("v").alias("v"), F.min("inside").alias("inside"))
            .withColumn("v", positive_zero(F.col("v"))))


def admission(systems: DataFrame, cells: DataFrame) -> DataFrame:
    """``system_id, kind, n, rule``: the first rule each system breaks, null if it can be solved.

    A size that isn't declared is one more than the largest index of its cells.
    """
    seen = cells.groupBy("system_id").agg(
        F.max("i").alias("i"), F.max("j").alias("j"), F.min(F.least("i", "j")).alias("least"),
        F.min("inside").alias("inside"), F.max(non_finite(F.col("v"))).alias("bad"),
        F.count(F.when((F.col("i") == F.col("j")) & (F.col("v") != 0), 1)).alias("diagonal"))
    s = systems.join(seen, "system_id", "left")
    rows, cols = F.coalesce("n_rows", F.col("i") + 1, F.lit(0)), F.coalesce("n_cols", F.col("j") + 1, F.lit(0))
    broken = {
        "no_tile_size": (F.col("kind") == "tiled") & (F.col("tile_rows").isNull() | F.col("tile_cols").isNull()),
        "not_square": rows != cols,
        "empty": rows < 1,
        "outside_shape": (F.col("least") < 0) | (F.col("i") >= rows) | (F.col("j") >= cols),
        "outside_tile": ~F.col("inside"),
        "non_finite": F.col("bad"),
        "zero_diagonal": F.coalesce("diagonal", F.lit(0)) < rows,
    }
    return s.select("system_id", "kind", rows.alias("n"), F.coalesce(*[F.when(broken[r], r) for r in RULES]).alias("rule"))


def latest_version(spark: SparkSession, home: str) -> DataFrame | None:
    """The latest published table below ``home``, if there is one."""
    versions = finished_folders(spark, f"{home}/versions")
    return spark.read.parquet(versions[-1]) if versions else None


def publish_solvable_systems(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Non-zero cells of every system that Jacobi sweeps can solve: ``system_id, i, j, v``.

    Writes a new version of the matrix table, ``rejected`` (``system_id, kind,
    rule``) and ``quarantine`` (lines of matrix files that can't be read).
    """
    home, scratch = output_dir(spark, "solvable_systems", out_dir), scratch_dir(spark, "publish")
    lines = materialize(parsed_matrix_lines(spark, data_dir), f"{scratch}/lines")
    write_table(lines.where("not valid and not blank").select("file_id", "line_no", "line", "reason"), f"{home}/quarantine")
    cells = materialize(delivered_cells(spark, data_dir, lines), f"{scratch}/cells")
    verdicts = materialize(admission(tables.systems(spark, data_dir), cells), f"{scratch}/verdicts")
    write_table(verdicts.where("rule is not null").select("system_id", "kind", "rule"), f"{home}/rejected")
    passed = cells.where(nonzero(F.col("v"))).join(verdicts.where("rule is null"), "system_id", "left_semi")
    version = len(finished_folders(spark, f"{home}/versions"))
    table = write_table(passed.select("system_id", "i", "j", "v"), f"{home}/versions/{version:08d}")
    remove_own_folder(spark, scratch)
    return table
