"""Whitening integer vectors along their principal components, from exact sums of squares.

Products of two dimensions are never summed.  By polarisation the covariance of
two dimensions follows from variances alone: that of their sum, less their own,
is twice the covariance.  Squares of integers centred at the rounded mean are
summed exactly, so any number of rows in any order gives the same matrix, and a
large common offset costs no precision.

Only sums leave the tasks: one number per dimension and pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tablealg.workspace import materialize, scratch_dir

COMPONENTS = 8
#: Rows whose squares are added at a time, and the largest centred value for which their sum fits 64 bits.
ROWS = 4096
SMALL = 1 << 24
#: Larger numbers count as this one; beyond it doubles hold no fractions anyway.
LARGEST = 1 << 50
#: Share of the whole variance below which a component is rounding error.
NO_VARIANCE = 1e-13


def fixed_point(vector: str | Column, scale: int) -> Column:
    """Numbers times ``scale``, rounded down to integers; null for a vector that is null or holds a null or non-finite number."""
    vector = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = F.lit(float(LARGEST))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.greatest(-limit, F.least(limit, x * scale)))))


def pairs_of(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of dimensions (i <= j); i = j stands for the dimension alone."""
    return np.triu_indices(width)


def sums(x: np.ndarray) -> np.ndarray:
    """The exact sum of every dimension."""
    return x.astype(object).sum(axis=0) if np.abs(x).max(initial=0) > LARGEST // ROWS else x.sum(axis=0).astype(object)


def squared_sums(x: np.ndarray) -> np.ndarray:
    """Exact sums of squares of every dimension and of every sum of two dimensions, in the order of ``pairs_of``."""
    small = np.abs(x).max(axis=1, initial=0) < SMALL
    total = np.zeros(len(pairs_of(x.shape[1])[0]), dtype=object)
    for part in (x[small], x[~small].astype(object)):
        if len(part):
            found = []
            for i in range(part.shape[1]):
                both = part[:, i:] + part[:, i:i + 1]
                both[:, 0] = part[:, i]
                found.append((both * both).sum(axis=0))
            total += np.concatenate(found).astype(object)
    return total


def add_up(vectors: DataFrame, add, centres: dict[int, np.ndarray] | None = None) -> dict[int, tuple[int, np.ndarray]]:
    """Number of vectors and exact totals of ``add`` over their distances to ``centres``, by width."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, list] = {}
        for batch in batches:
            widths = batch["x"].map(len).to_numpy()
            for width in np.unique(widths[widths > 0]).tolist():
                rows = np.stack(batch["x"][widths == width].tolist())
                for start in range(0, len(rows), ROWS):
                    x = rows[start:start + ROWS]
                    x = x - centres[width] if centres else x
                    before = found.get(width, (0, 0))
                    found[width] = before[0] + len(x), before[1] + add(x)
        for width, (n, total) in found.items():
            yield pd.DataFrame({"width": width, "k": np.arange(len(total) + 1), "v": [Decimal(n), *map(Decimal, total)]})

    rows = (vectors.select("x").mapInPandas(scan, "width int, k int, v decimal(38,0)")
            .groupBy("width", "k").agg(F.sum("v").alias("v")).orderBy("width", "k").collect())
    totals: dict[int, list[int]] = {}
    for row in rows:
        totals.setdefault(row.width, []).append(int(row.v))
    return {width: (v[0], np.array(v[1:], dtype=object)) for width, v in totals.items()}


@dataclass
class Axes:
    """The whitening of vectors of one width.

    ``rest`` is what the sum of all vectors keeps beyond ``n`` times ``centre``,
    the rounded mean; ``axes`` has one column per component.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of vectors on the components, each of variance 1; NaN where a component has no variance."""
        centred = (x - self.centre) - (self.rest / self.n).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, centred @ self.axes / np.sqrt(self.variances), np.nan)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact squared distance of each vector from the mean, times n squared."""
        y = (x - self.centre).astype(object) * self.n - self.rest
        return (y * y).sum(axis=1).tolist()


def covariance(n: int, rest: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The covariance matrix from squares around the rounded mean, corrected for its rounding before any division."""
    i, j = pairs_of(len(rest))
    both = rest[i] + np.where(i == j, 0, rest[j])
    spread = n * squares - both * both
    alone = spread[i == j]
    matrix = np.zeros((len(rest), len(rest)))
    shared = np.where(i == j, 2 * spread, spread - alone[i] - alone[j])
    matrix[i, j] = matrix[j, i] = [a / (2 * n * n) for a in shared]
    return matrix


def learn(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Axes]:
    """Fit the whitening of all vectors ``x``, for each width by itself."""
    means = {}
    for width, (n, total) in add_up(vectors, sums).items():
        centre = np.array([(2 * s + n) // (2 * n) for s in total], dtype=np.int64)
        means[width] = n, centre, total - n * centre.astype(object)
    squares = add_up(vectors, squared_sums, {w: m[1] for w, m in means.items()}) if means else {}
    found = {}
    for width, (n, centre, rest) in means.items():
        matrix = covariance(n, rest, squares[width][1])
        variances, axes = np.linalg.eigh(matrix)
        variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
        whole = np.trace(matrix)
        variances = np.where(variances > NO_VARIANCE * whole, variances, 0)
        found[width] = Axes(n, centre, rest, axes, variances, variances / whole if whole > 0 else variances)
    return found


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of integer vectors: one row per vector and component, strongest component first.

    ``vectors`` has vec_id and ``x``, an array of integers without nulls (see
    ``fixed_point``); rows whose ``x`` is null or empty are left out.  Vectors of
    each width are whitened by themselves, and every row counts, repeated ones
    too.  ``n`` is the number of vectors, ``deviation`` the exact squared distance
    from the mean times n squared (null if it exceeds 64 bits), ``explained`` the
    component's share of the variance and ``identity_error`` how far the
    coordinates' covariance is from the identity at most.  A component without
    variance has null coordinates.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "x").where(F.size("x") > 0)
    fitted = learn(vectors, components)
    model = spark.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            widths = batch["x"].map(len).to_numpy()
            for width in np.unique(widths).tolist():
                own, rows = model.value[width], batch[widths == width]
                x = np.stack(rows["x"].tolist())
                exact = [d if d < 1 << 63 else None for d in own.deviations(x)]
                yield pd.DataFrame({"vec_id": rows["vec_id"].to_numpy(), "width": width, "n": own.n,
                                    "deviation": pd.array(exact, dtype="Int64"), "whitened": list(own.whiten(x))})

    kind = dict(vectors.dtypes)["vec_id"]
    rows = materialize(vectors.mapInPandas(project, f"vec_id {kind}, width int, n long, deviation long, whitened array<double>"),
                       scratch_dir(spark, "whitened"))
    errors = identity_errors(rows, fitted)
    shares = spark.createDataFrame([(w, k + 1, float(e), errors[w]) for w, own in fitted.items() for k, e in enumerate(own.explained)],
                                   "width int, component int, explained double, identity_error double")
    long = rows.select("vec_id", "width", "n", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return (long.withColumn("component", F.col("place") + 1).join(F.broadcast(shares), ["width", "component"])
            .select("vec_id", "component", "n", "deviation", F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"),
                    "explained", "identity_error"))


def identity_errors(rows: DataFrame, fitted: dict[int, Axes]) -> dict[int, float]:
    """By width, the largest entry of the covariance of whitened rows less the identity; components without variance don't count."""
    most = max((len(own.variances) for own in fitted.values()), default=0)
    i, j = pairs_of(most)
    if not most:
        return {}
    entries = [F.covar_pop(F.get("whitened", F.lit(int(a))), F.get("whitened", F.lit(int(b)))).alias(f"c{k}") for k, (a, b) in enumerate(zip(i, j))]
    errors = {}
    for width, *found in rows.groupBy("width").agg(*entries).collect():
        live = np.append(fitted[width].variances, np.zeros(most))[:most] > 0
        apart = np.abs(np.array(found, dtype=float) - (i == j))[live[i] & live[j]]
        errors[width] = float(apart.max(initial=0))
    return errors
