"""Linking near-equal vectors by tiled comparison along principal components.

Vectors are scaled to length 1 and rotated so that leading dimensions carry
most of the products.  Tiles of vectors are compared block by block of
dimensions: what the remaining dimensions can still add is bounded by the
lengths of the suffixes, and a pair is dropped as soon as it cannot reach the
threshold.  Pairs that stay are decided by the cosine of the original vectors.

Two vectors within the threshold lie within a known distance on the first
component, so only tiles of the same or the next cell of that width meet.
A tile reports one count per vector and a spanning set of links, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tablealg.operators.components import connected_components
from tablealg.workspace import materialize, scratch_dir

#: Vectors in a tile, dimensions added at a time and rows compared at once.
TILE = 4096
STEP = 16
ROWS = 512
#: While more than one in this many pairs remain, dimensions are added to all pairs of a block instead of a list of pairs.
DENSE = 20
#: Room for rounding in the bounds; the final decision has none.
SLACK = 1e-9


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal axes of the unit vectors of one width, strongest first."""
    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = unit(np.stack(batch["vector"]))
            total += x.T @ x
        yield pd.DataFrame({"i": np.arange(width), "sums": list(total)})

    sums = (vectors.where(F.size("vector") == width).select("vector").mapInPandas(products, "i int, sums array<double>")
            .select("i", F.posexplode("sums").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas())
    matrix = np.zeros((width, width))
    matrix[sums["i"], sums["j"]] = sums["v"]
    return np.linalg.eigh(matrix)[1][:, ::-1]


def unit(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (in a, in b) of all pairs of unit vectors with a product of at least ``least``."""
    ra, rb = a @ axes, b @ axes
    width = a.shape[1]
    rest = lambda x, at: np.sqrt(np.maximum((x[:, at:] ** 2).sum(axis=1), 0))
    found = []
    for start in range(0, len(a), ROWS):
        rows, at = slice(start, start + ROWS), min(STEP, width)
        product = ra[rows, :at] @ rb[:, :at].T
        near = product + np.outer(rest(ra[rows], at), rest(rb, at)) >= least - SLACK
        while at < width and near.sum() > near.size // DENSE:
            stop = min(at + STEP, width)
            product += ra[rows, at:stop] @ rb[:, at:stop].T
            near &= product + np.outer(rest(ra[rows], stop), rest(rb, stop)) >= least - SLACK
            at = stop
        i, j = np.nonzero(near)
        if at == width and len(i) > near.size // DENSE:
            exact = (a[rows] @ b.T)[i, j] >= least
        else:
            product = product[i, j]
            while at < width and len(i):
                stop = min(at + STEP, width)
                product = product + (ra[i + start, at:stop] * rb[j, at:stop]).sum(axis=1)
                keep = product + rest(ra[rows], stop)[i] * rest(rb, stop)[j] >= least - SLACK
                i, j, product, at = i[keep], j[keep], product[keep], stop
            exact = (a[i + start] * b[j]).sum(axis=1) >= least
        found.append((i[exact] + start, j[exact]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 the smallest node of their component under links i, j."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        while (new[new] != new).any():
            new = new[new]
        new = new[label]
        if (new == label).all():
            return label
        label = new


def link_vectors(vectors: DataFrame, least: float = 0.98, tile: int = TILE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    ``vectors`` has vec_id (integer, unique), embedding and label.  Returns per
    vector ``n_links``, ``component_id`` (smallest vec_id reachable) and
    ``kept``.  A null label, and a vector that is null, empty, zero or holds a
    null or non-finite value, links with nothing; nor do vectors of unequal
    width.  Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    folder = scratch_dir(spark, "vectors")
    vector = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", vector.alias("vector"))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    same = F.when(usable, F.struct(*[F.xxhash64(F.lit(k), "label", "vector").alias(f"h{k}") for k in (1, 2)]))
    rows = rows.withColumn("same", same)
    distinct = materialize(rows.where("same is not null").groupBy("same")
                           .agg(F.min(F.struct("vec_id", "label", "vector")).alias("own"), F.count("*").alias("copies"))
                           .select("same", "own.*", "copies"), f"{folder}/distinct")

    widths = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    axes = {w: rotation(distinct, w) for w in widths}
    radius = float(np.sqrt(2 - 2 * least)) + SLACK
    first = F.lit(None).cast("double")
    for w in widths:
        axis = F.array(*[F.lit(float(x)) for x in axes[w][:, 0]])
        dot = F.aggregate(F.zip_with("vector", axis, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        first = F.when(F.size("vector") == w, dot).otherwise(first)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    celled = (distinct.select("vec_id", "vector", "copies", "label", F.size("vector").alias("width"),
                              F.coalesce(F.floor(first / length / radius), F.lit(0)).alias("cell")))
    sizes = celled.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    own = celled.join(sizes, ["label", "width", "cell"]).withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    own = materialize(own.drop("tiles"), f"{folder}/tiles")

    numbers = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    tiles = sizes.select("label", "width", "cell", numbers.alias("tile"))
    right = tiles.select("label", "width", F.explode(F.array(F.col("cell") - 1, "cell")).alias("cell"),
                         F.col("cell").alias("cell2"), F.col("tile").alias("tile2"))
    meets = (tiles.join(right, ["label", "width", "cell"]).where("cell2 > cell or tile2 >= tile")
             .select("label", "width", F.struct("cell", "tile", "cell2", "tile2").alias("pair"), "cell", "tile", "cell2", "tile2"))
    key = ["label", "width", "cell", "tile"]
    sides = (own.join(meets.select("pair", *key), key).select("pair", "label", "width", "vec_id", "vector", "copies", F.lit(0).alias("side"))
             .unionByName(own.join(meets.where("cell2 > cell or tile2 > tile").select(
                 "pair", "label", "width", F.col("cell2").alias("cell"), F.col("tile2").alias("tile")), key)
                 .select("pair", "label", "width", "vec_id", "vector", "copies", F.lit(1).alias("side"))))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", ignore_index=True)
        x, copies, ids = unit(np.stack(rows["vector"])), rows["copies"].to_numpy(), rows["vec_id"].to_numpy()
        a, b = np.flatnonzero(rows["side"] == 0), np.flatnonzero(rows["side"] == 1)
        alone = not (rows["pair"].iloc[0]["cell2"] > rows["pair"].iloc[0]["cell"]
                     or rows["pair"].iloc[0]["tile2"] > rows["pair"].iloc[0]["tile"])
        b = a if alone else b
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        i, j = close_pairs(x[a], x[b], axes[x.shape[1]], least)
        i, j = a[i], b[j]
        if alone:
            i, j = i[i < j], j[i < j]
        n = np.bincount(i, weights=copies[j], minlength=len(ids)) + np.bincount(j, weights=copies[i], minlength=len(ids))
        linked = np.flatnonzero(n)
        return pd.DataFrame({"a": ids[linked], "b": ids[smallest_linked(len(ids), i, j)[linked]], "n": n[linked].astype(np.int64)})

    links = materialize(sides.groupBy("pair", "label", "width").applyInPandas(compare, "a long, b long, n long"), f"{folder}/links")
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others"))
    found = connected_components(links).withColumnRenamed("node", "first_id")
    groups = (distinct.select("same", F.col("vec_id").alias("first_id"), "copies").join(counts, "first_id", "left")
              .join(found, "first_id", "left"))
    component = F.coalesce("component", "first_id", "vec_id")
    return (rows.select("vec_id", "same").join(groups, "same", "left")
            .select("vec_id", (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
