"""Implicit time steps of the 1-D heat equation, taken tile by tile.

A step from u to w solves ``w + c T w = u + c b`` with the Laplacian T.  Sines
are the eigenvectors of T, so a stretch of a rod takes any number of steps at
once: transform, scale each sine, transform back.  Heat from far away hardly
arrives, so a tile that also knows enough points of its neighbours gets its own
points right to rounding, and each rod costs one exchange of tile edges.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tablealg.operators.stencil_tiles import with_edges

#: Share of a value that may still arrive from beyond the points a tile knows.
LEAST_SHARE = 1e-20


def reach(steps: int, ratio: float, share: float = LEAST_SHARE) -> int:
    """Points beyond which less than ``share`` of a value arrives within ``steps`` steps.

    A step spreads a value like one move of a random walk whose distances fall
    off exponentially, which bounds the tail after all moves (Chernoff).  The
    result grows with the root of ``steps * ratio``.
    """
    if steps == 0:
        return 1
    slope = np.linspace(0, 1, 1001)[1:-1] * 2 * math.asinh(math.sqrt(0.25 / ratio))
    moment = -np.log1p(-4 * ratio * np.sinh(slope / 2) ** 2)
    return math.ceil(float(np.min((steps * moment - math.log(share)) / slope))) + 1


def flow(tiles: DataFrame, steps: int, ratio: float, n_tiles: int) -> DataFrame:
    """``sid, t, u`` after ``steps`` steps from tiles ``sid, t, x, b`` (see ``stencil_tiles.to_tiles``).

    All tiles but the last of a rod hold at least ``reach(steps, ratio)`` points.
    """
    @F.pandas_udf("array<double>")
    def run(rows: pd.DataFrame) -> pd.Series:
        def sines(x: np.ndarray) -> np.ndarray:
            odd = np.concatenate(([0.0], x, [0.0], -x[::-1]))
            return -np.fft.rfft(odd).imag[1:len(x) + 1] / 2

        out = []
        for x, b, xl, bl, xr, br in rows.itertuples(index=False):
            start = 0 if xl is None else len(xl)
            own = slice(start, start + len(x))
            x, b = (np.concatenate([p for p in parts if p is not None]) for parts in ((xl, x, xr), (bl, b, br)))
            n = len(x)
            value = 4 * np.sin(np.arange(1, n + 1) * np.pi / (2 * (n + 1))) ** 2
            fall = -steps * np.log1p(ratio * value)
            u = sines(np.exp(fall) * sines(x) - np.expm1(fall) / value * sines(b)) * 2 / (n + 1)
            out.append(u[own])
        return pd.Series(out)

    wide = with_edges(tiles, reach(steps, ratio), n_tiles)
    return wide.select("sid", "t", run(F.struct("x", "b", "xl", "bl", "xr", "br")).alias("u"))
