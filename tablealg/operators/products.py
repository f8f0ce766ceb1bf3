"""Matrix-vector and matrix-matrix products as joins and aggregations.

All products are equi-joins on an index followed by a grouped sum; Spark runs
the sum partially on the map side, so a long row or a hot system is combined
before the shuffle.  A vector side is broadcast only behind a row-count check,
and a column with very many cells is dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablealg.functions.numeric import positive_zero

#: Largest vector (rows, over all systems of a batch) replicated to every
#: executor by a broadcast product: 4 million rows of three longs/doubles
#: stay well under Spark's 8 GB broadcast limit and a typical executor heap.
BROADCAST_ROWS = 4_000_000

#: Cells of one column that a product leaves in one task, and the most columns
#: that are split: with more cells in all, only larger columns are.
COLUMN_CELLS = 1 << 18
HOT_COLUMNS = 100_000


def maybe_broadcast(df: DataFrame, rows: int | None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the row count is known and below ``limit``."""
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def spread_columns(cells: DataFrame, x: DataFrame, keys: list[str], most: int) -> tuple[DataFrame, DataFrame]:
    """Deal columns with more than ``most`` cells over several parts, and copy their vector value to each.

    Both tables have ``*keys, j`` and get ``_part``, to be joined on as well.
    """
    column = [*keys, "j"]
    hot = (cells.groupBy(*column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
           .select(*column, F.ceil(F.col("_n") / most).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = cells.join(F.broadcast(hot), column, "left").withColumn("_part", F.pmod(F.xxhash64("i"), parts).cast("int"))
    copied = x.join(F.broadcast(hot), column, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts"), copied.drop("_parts")


def matvec(cells: DataFrame, x: DataFrame, keys: list[str], x_col: str = "x", out_col: str = "y",
           column_cells: int = COLUMN_CELLS) -> DataFrame:
    """Sparse product ``y[keys, i] = sum_j A[keys, i, j] * x[keys, j]``.

    ``cells`` holds ``*keys, i, j, v`` and ``x`` holds ``*keys, i, x_col``.  Only
    rows of ``A`` with at least one matching ``x`` appear; callers left-join
    the result to their index grid and treat a missing row as 0.  Cells are
    read three times, so they should be a stored table.
    """
    most = max(column_cells, cells.count() // HOT_COLUMNS)
    dealt, xs = spread_columns(cells, x.select(*keys, F.col("i").alias("j"), F.col(x_col).alias("_x")), keys, most)
    return (dealt.join(xs, [*keys, "j", "_part"])
            .groupBy(*keys, "i")
            .agg(F.sum(F.col("v") * F.col("_x")).alias(out_col)))


def vector_add(x: DataFrame, y: DataFrame, keys: list[str], beta: float = 1.0,
               out_col: str = "s") -> DataFrame:
    """``x + beta * y`` by index over vectors ``(*keys, i, x)`` and ``(*keys, i, y)``.

    A full outer join keeps an index present in only one vector (the other counts 0).
    """
    return (x.select(*keys, "i", F.col("x").alias("_a"))
            .join(y.select(*keys, "i", F.col("y").alias("_b")), keys + ["i"], "full")
            .select(*keys, "i",
                    positive_zero(F.coalesce("_a", F.lit(0.0))
                                  + F.lit(float(beta)) * F.coalesce("_b", F.lit(0.0))).alias(out_col)))


def matrix_add(a: DataFrame, b: DataFrame, beta: float, keys: list[str] | None = None) -> DataFrame:
    """``A + beta * B`` over the union of present cells; zero sums are kept.

    A union and one grouped sum give full-outer semantics with one shuffle.
    """
    keys = keys or []
    both = a.select(*keys, "i", "j", F.col("v").alias("_a"), F.lit(None).cast("double").alias("_b")) \
        .unionByName(b.select(*keys, "i", "j", F.lit(None).cast("double").alias("_a"),
                              F.col("v").alias("_b")))
    summed = both.groupBy(*keys, "i", "j").agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    return summed.select(*keys, "i", "j",
                         positive_zero(F.coalesce("_a", F.lit(0.0))
                                       + F.lit(float(beta)) * F.coalesce("_b", F.lit(0.0))).alias("v"))


def matmul(a: DataFrame, b: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sparse product ``C[i, j] = sum_k A[i, k] * B[k, j]`` over present cells.

    The join on the inner index emits one row per pair of cells that meet; the
    grouped sum combines them map-side before the shuffle on ``(i, j)``.
    """
    keys = keys or []
    left = a.select(*keys, "i", F.col("j").alias("_k"), F.col("v").alias("_a"))
    right = b.select(*keys, F.col("i").alias("_k"), F.col("j"), F.col("v").alias("_b"))
    return (left.join(right, keys + ["_k"])
            .groupBy(*keys, "i", "j")
            .agg(F.sum(F.col("_a") * F.col("_b")).alias("v"))
            .withColumn("v", positive_zero(F.col("v"))))
