"""Dense vectors in sets: outer products, Gram matrices, weighted sums, ridge fits.

A set of dense rows is a dense matrix with one row per ``k``.  A Gram matrix is
a sum over rows: every task adds up its own rows as one small matrix per set, and
only these matrices are shuffled, so a set holding most of the rows is combined
where its rows live.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.operators import layout
from tablealg.operators.products import BROADCAST_ROWS, maybe_broadcast
from tablealg.plans.systems import declared_size
from tablealg.sources import generators, tables
from tablealg.workspace import output_dir, write_table

S = ["set_id"]

#: Numbers in the partial sums that a task holds before it passes them on.
HELD_SUMS = 1 << 22


def unique_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rows with each ``(set_id, k)`` once (repeats are copies)."""
    return tables.dense_rows(spark, data_dir).dropDuplicates(["set_id", "k"])


def majority_width(rows: DataFrame) -> DataFrame:
    """``set_id, width``: the array length most rows of the set have (larger on a tie)."""
    counts = rows.groupBy("set_id", F.size("x").alias("len")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.groupBy("set_id").agg(F.max(F.struct("cnt", "len"))["len"].alias("width"))


def clean_rows(rows: DataFrame, need_label: bool) -> DataFrame:
    """Rows of their set's majority width with no null element (and a label when asked)."""
    w = majority_width(rows)
    keep = rows.join(w, "set_id").where((F.size("x") == F.col("width"))
                                         & ~F.exists("x", lambda e: e.isNull()))
    if need_label:
        keep = keep.where(F.col("label").isNotNull())
    return keep


def dense_outer_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """``set_id, k, a, b, v = x[a] * x[b]`` for every row, ``m^2`` rows per row."""
    return layout.outer_products(unique_rows(spark, data_dir), ["set_id", "k"], "x")


def zip_dense_rows(spark: SparkSession, data_dir: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """``k, xa, xb``: the ``k``-th rows of two sets side by side (default: the two lowest set ids)."""
    rows = unique_rows(spark, data_dir)
    if a is None or b is None:
        ids = [r[0] for r in rows.select("set_id").distinct().orderBy("set_id").limit(2).collect()]
        if len(ids) < 2:
            raise ValueError("need two dense sets")
        a, b = ids
    left = rows.where(F.col("set_id") == int(a)).select("k", F.col("x").alias("xa"))
    right = rows.where(F.col("set_id") == int(b)).select("k", F.col("x").alias("xb"))
    return left.join(right, "k")


def partial_grams(rows: DataFrame, keys: list[str], vec: str = "x") -> DataFrame:
    """``*keys, a, b, v``: sums of products ``x[a] * x[b]``, one small matrix per task, key and vector width.

    Vectors have no null elements.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows_of(sums: dict) -> pd.DataFrame:
            return pd.DataFrame([(*key, g.ravel()) for key, g in sums.items()], columns=[*keys, "width", "g"])

        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, own in batch.groupby([*keys, "width"], sort=False, dropna=False):
                x = np.stack(own[vec].to_numpy())
                sums[key] = sums.get(key, 0) + x.T @ x
            if sum(g.size for g in sums.values()) > most:
                yield rows_of(sums)
                sums = {}
        yield rows_of(sums)

    most, types = HELD_SUMS, dict(rows.dtypes)
    schema = ", ".join([*[f"{k} {types[k]}" for k in keys], "width int, g array<double>"])
    sums = rows.select(*keys, F.size(vec).alias("width"), vec).where("width > 0").mapInPandas(add, schema)
    return (sums.select(*keys, "width", F.posexplode("g").alias("_at", "v"))
            .select(*keys, F.floor(F.col("_at") / F.col("width")).cast("int").alias("a"), (F.col("_at") % F.col("width")).alias("b"), "v"))


def gram(rows: DataFrame, keys: list[str], vec: str = "x", nulls: bool = False) -> DataFrame:
    """``*keys, a, b, g = sum over rows of x[a] * x[b]``.

    With ``nulls``, vectors may have null elements, whose products don't count.
    """
    if nulls:
        gaps = F.exists(vec, lambda e: e.isNull())
        prods = partial_grams(rows.where(~gaps), keys, vec).unionByName(layout.outer_products(rows.where(gaps), keys, vec))
    else:
        prods = partial_grams(rows, keys, vec)
    return prods.groupBy(*keys, "a", "b").agg(F.sum("v").alias("g"))


def dense_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``set_id, a, b, g``: the Gram matrix of every set over its clean rows."""
    return gram(clean_rows(unique_rows(spark, data_dir), False), S)


def dense_weighted_column_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """``set_id, a, y = sum_k label_k * x_k[a]`` over clean, labelled rows."""
    rows = clean_rows(unique_rows(spark, data_dir), True)
    return (rows.select("set_id", "label", F.posexplode("x").alias("a", "e"))
            .groupBy("set_id", F.col("a").cast("int").alias("a"))
            .agg(F.sum(F.col("label") * F.col("e")).alias("y")))


def embeddings_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``a, b, g``: Gram matrix of the embeddings scaled to integers, ``floor(1024 e)``."""
    emb = tables.read_table(spark, data_dir, "embeddings", ["embedding"])
    scaled = emb.select(F.transform("embedding", lambda e: F.floor(e.cast("double") * 1024.0).cast("double"))
                        .alias("x"))
    return gram(scaled, [], "x", nulls=True)


def _solve_normal_equations(lam: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        width = int(pdf["width"].iloc[0])
        g = np.zeros((width, width))
        g[pdf["a"].to_numpy(), pdf["b"].to_numpy()] = pdf["g"].to_numpy()
        c = np.zeros(width)
        diag = pdf["a"].to_numpy() == pdf["b"].to_numpy()
        c[pdf["a"].to_numpy()[diag]] = pdf["c"].to_numpy()[diag]
        w = np.linalg.solve(g + lam * np.eye(width), c)
        return pd.DataFrame({"set_id": pdf["set_id"].iloc[0], "a": np.arange(width, dtype="int32"), "w": w})
    return solve


def ridge_weights(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """``set_id, a, w`` minimising ``sum (label - x.w)^2 + lam |w|^2`` per set.

    ``X^T X`` and ``X^T y`` are sums over rows computed by Spark; each set's
    small ``width x width`` system (at most a few thousand numbers, whatever
    the number of rows) is then solved with NumPy in one grouped task.
    """
    if lam <= 0:
        raise ValueError("lambda must be > 0")
    rows = clean_rows(unique_rows(spark, data_dir), True)
    g = gram(rows, S)
    c = (rows.select("set_id", "label", F.posexplode("x").alias("a", "e"))
         .groupBy("set_id", F.col("a").cast("int").alias("a")).agg(F.sum(F.col("label") * F.col("e")).alias("c")))
    widths = rows.select("set_id", "width").distinct()
    normal = (g.join(c.withColumn("b", F.col("a")), ["set_id", "a", "b"], "left").join(widths, "set_id")
              .select("set_id", "a", "b", "g", F.coalesce("c", F.lit(0.0)).alias("c"), "width"))
    return normal.groupBy("set_id").applyInPandas(_solve_normal_equations(float(lam)),
                                                 "set_id bigint, a int, w double")


def ridge_fit_dense_sets(spark: SparkSession, data_dir: str, lam: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """Ridge weights of label on the dense vector for every set: ``set_id, a, w`` (written as a model table)."""
    return write_table(ridge_weights(spark, data_dir, lam), f"{output_dir(spark, 'ridge_fit_dense_sets', out_dir)}/model")


def ridge_fit_residuals(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """``set_id, n, rmse`` of each set's ridge fit on its own training rows."""
    w = ridge_weights(spark, data_dir, lam)
    warr = w.groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("a", "w"))).alias("_w")) \
        .select("set_id", F.transform("_w", lambda s: s["w"]).alias("w"))
    rows = clean_rows(unique_rows(spark, data_dir), True).join(warr, "set_id")
    pred = F.aggregate(F.zip_with("x", "w", lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    err = rows.select("set_id", (F.col("label") - pred).alias("e"))
    return err.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))


def dense_outer_product_demo(spark: SparkSession, data_dir: str, system_id: int = 42, rows: int = 70,
                             cols: int = 30, seed: int = 1) -> DataFrame:
    """``i, j, v`` of ``C = A B`` with random ``A`` (``rows x p``) and ``B`` (``p x cols``).

    ``p`` is the system's size, so the work grows with the data.  ``A`` is
    stored by columns and ``B`` by rows, both keyed by the inner index ``k``;
    pairing them by ``k`` and summing their outer products gives ``C``.
    """
    p = declared_size(spark, data_dir, system_id)
    a_cols = generators.random_rows(spark, p, rows, seed).select("k", F.col("values").alias("a"))
    b_rows = generators.random_rows(spark, p, cols, seed + 1).select("k", F.col("values").alias("b"))
    pairs = a_cols.join(b_rows, "k")
    prods = (pairs.select("k", F.posexplode("a").alias("i", "ai"), "b")
             .select("i", "ai", F.posexplode("b").alias("j", "bj"))
             .select(F.col("i").cast("bigint").alias("i"), F.col("j").cast("bigint").alias("j"),
                     (F.col("ai") * F.col("bj")).alias("v")))
    return prods.groupBy("i", "j").agg(F.sum("v").alias("v"))


def dense_random_matvec(spark: SparkSession, data_dir: str, system_id: int = 42, seed: int = 3) -> DataFrame:
    """``i, y = sum_k A[:, k] x[k]`` for a random dense ``N x N`` matrix stored by columns.

    ``N`` is the system's size and ``x`` its assembled right-hand side; each
    column is generated on executors and weighted by ``x[k]`` by a join.
    """
    from tablealg.plans.solve_jobs import _vector_of

    n = declared_size(spark, data_dir, system_id)
    x = _vector_of(spark, data_dir, system_id, "rhs", n)
    if x is None:
        x = spark.range(n).select(F.col("id").alias("i"), F.lit(0.0).alias("x"))
    columns = generators.random_rows(spark, n, n, seed).select(F.col("k"), F.col("values").alias("col"))
    weighted = columns.join(maybe_broadcast(x.select(F.col("i").alias("k"), "x"), n, BROADCAST_ROWS), "k")
    return (weighted.select("x", F.posexplode("col").alias("i", "e"))
            .groupBy(F.col("i").cast("bigint").alias("i")).agg(F.sum(F.col("x") * F.col("e")).alias("y")))
