"""Assembly of delivered contributions into matrices and vectors.

Contributions arrive more than once (redeliveries repeat an ``entry_id`` or
``value_id``) and several genuine contributions may add up to one cell.
Assembly first drops repeated ids -- a shuffle on the id, which is uniform
even when one system or one cell is hot -- and then sums per cell with a
partial (map-side) aggregation, so a hot cell never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tablealg.functions.grid import DEFAULT_CHUNK, index_chunks
from tablealg.functions.numeric import positive_zero

MATRIX_KEYS = ["system_id", "i", "j"]


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Matrix contributions with non-null ``v``, each ``entry_id`` once."""
    return (entries.select("entry_id", "system_id", "i", "j", "v")
            .where(F.col("v").isNotNull())
            .dropDuplicates(["entry_id"]))


def assemble_matrix(entries: DataFrame) -> DataFrame:
    """One row per ``(system_id, i, j)`` with a non-null contribution.

    ``v`` sums each distinct ``entry_id`` once (a zero sum is kept as 0.0)
    and ``contributions`` counts them.  Indices are kept as delivered.
    """
    return (distinct_entries(entries)
            .groupBy(*MATRIX_KEYS)
            .agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("contributions"))
            .select(*MATRIX_KEYS, positive_zero(F.col("v")).alias("v"),
                    "contributions"))


def distinct_values(vector_entries: DataFrame) -> DataFrame:
    """Vector contributions with non-null ``v``, each ``value_id`` once."""
    return (vector_entries.select("value_id", "vector_id", "system_id", "role", "i", "v")
            .where(F.col("v").isNotNull())
            .dropDuplicates(["value_id"]))


def vector_sums(vector_entries: DataFrame) -> DataFrame:
    """Sparse sums ``(vector_id, i, x)`` over distinct non-null contributions."""
    return (distinct_values(vector_entries)
            .groupBy("vector_id", "i")
            .agg(F.sum("v").alias("x")))


def vector_heads(vector_entries: DataFrame, systems: DataFrame) -> DataFrame:
    """One row per vector: ``vector_id, system_id, role, n``.

    ``n`` is the declared row count of the vector's system, else one more than
    the largest index of its rows.
    """
    seen = (vector_entries
            .groupBy("vector_id")
            .agg(F.first("system_id", ignorenulls=True).alias("system_id"),
                 F.first("role", ignorenulls=True).alias("role"),
                 F.max("i").alias("max_i")))
    declared = systems.select("system_id", F.col("n_rows").alias("declared"))
    return (seen.join(declared, "system_id", "left")
            .select("vector_id", "system_id", "role",
                    F.coalesce(F.col("declared"), F.col("max_i") + 1).alias("n")))


def complete_vectors(sums: DataFrame, heads: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Dense vectors: a row for every index ``0..n-1``, zero where nothing was delivered.

    ``sums`` holds ``(vector_id, i, x)``, each index once; ``heads`` holds
    ``vector_id, n`` and any columns to carry along.  Indices outside ``0..n-1``
    are dropped.  Only the delivered values are shuffled and sorted: each then
    yields the zeros between the value before it and itself.
    """
    keys = [c for c in heads.columns if c != "n"]
    chunks = index_chunks(heads, keys, "n", chunk, ["vector_id"])
    stored = (sums.select(F.col("vector_id").alias("_vector"), F.floor(F.col("i") / chunk).alias("_part"),
                          F.col("i").alias("_i"), F.col("x").alias("_x"))
              .repartition(int(sums.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_vector", "_part"))
    here = (F.col("vector_id") == F.col("_vector")) & (F.col("_c") == F.col("_part")) & (F.col("_i") < F.col("_stop"))
    order = Window.partitionBy(*keys, "_c").orderBy("_i")
    first = F.coalesce(F.lag("_i").over(order) + 1, F.col("_start"))
    last = F.when(F.lead("_i").over(order).isNull(), F.col("_stop") - 1).otherwise(F.col("_i"))
    return (chunks.join(stored, here, "left")
            .select(*keys, "_i", "_x", first.alias("_first"), last.alias("_last"))
            .select(*keys, "_i", "_x", F.explode(F.sequence("_first", "_last")).alias("i"))
            .select(*keys, "i", positive_zero(F.when(F.col("i") == F.col("_i"), F.coalesce("_x", F.lit(0.0)))
                                              .otherwise(F.lit(0.0))).alias("x")))


def assemble_vectors(vector_entries: DataFrame, systems: DataFrame) -> DataFrame:
    """``vector_id, system_id, role, i, x`` for every stored vector, zeros included."""
    heads = vector_heads(vector_entries, systems)
    return (complete_vectors(vector_sums(vector_entries), heads)
            .select("vector_id", "system_id", "role", "i", "x"))


def seen_shapes(cells: DataFrame) -> DataFrame:
    """Largest row and column index seen per system: ``system_id, max_i, max_j, min_i, min_j``."""
    return (cells.groupBy("system_id")
            .agg(F.max("i").alias("max_i"), F.max("j").alias("max_j"),
                 F.min("i").alias("min_i"), F.min("j").alias("min_j")))


def effective_shapes(systems: DataFrame, cells: DataFrame) -> DataFrame:
    """``system_id, n_rows, n_cols`` per system that has cells: declared values,
    else one more than the largest index seen; plus the seen extremes."""
    seen = seen_shapes(cells)
    return (seen.join(systems.select("system_id", F.col("n_rows").alias("d_rows"),
                                     F.col("n_cols").alias("d_cols"), "kind"),
                      "system_id", "left")
            .select("system_id", "kind",
                    F.coalesce("d_rows", F.col("max_i") + 1).alias("n_rows"),
                    F.coalesce("d_cols", F.col("max_j") + 1).alias("n_cols"),
                    "min_i", "min_j", "max_i", "max_j"))


def latest_tiles(tiles: DataFrame) -> DataFrame:
    """Tile rows carrying the latest ``written_ts`` of their ``(system_id, bi, bj)``.

    A max per key joined back keeps every distinct row at that time stamp, so
    a tile delivered twice counts once.
    """
    keys = ["system_id", "bi", "bj"]
    newest = tiles.groupBy(*keys).agg(F.max("written_ts").alias("written_ts"))
    return tiles.join(newest, keys + ["written_ts"], "inner").distinct()


def tile_cells(tile_rows: DataFrame, systems: DataFrame) -> DataFrame:
    """Flatten tiles into ``system_id, bi, bj, r, c, v, i, j, inside``.

    ``inside`` tells whether ``(r, c)`` lies within the system's tile size;
    cells with a null value are dropped.
    """
    sizes = systems.select("system_id", "tile_rows", "tile_cols")
    cells = (tile_rows.select("system_id", "bi", "bj", F.explode("cells").alias("cell"))
             .select("system_id", "bi", "bj", "cell.r", "cell.c", "cell.v")
             .where("r is not null and c is not null and v is not null"))
    return (cells.join(sizes, "system_id", "left")
            .select("system_id", "bi", "bj", "r", "c", "v",
                    (F.col("bi") * F.col("tile_rows") + F.col("r")).alias("i"),
                    (F.col("bj") * F.col("tile_cols") + F.col("c")).alias("j"),
                    ((F.col("r") >= 0) & (F.col("r") < F.col("tile_rows"))
                     & (F.col("c") >= 0) & (F.col("c") < F.col("tile_cols"))).alias("inside")))


def tiled_matrix(tiles: DataFrame, systems: DataFrame) -> DataFrame:
    """``system_id, i, j, v`` from the latest tiles; repeated cells add, zeros kept."""
    cells = tile_cells(latest_tiles(tiles), systems).where("inside")
    return (cells.groupBy("system_id", "i", "j").agg(F.sum("v").alias("v"))
            .withColumn("v", positive_zero(F.col("v"))))
