"""Expansion of a per-key length ``n`` into one row per index ``0..n-1``.

A single ``explode(sequence(0, n-1))`` would build all ``n`` indices of a
large vector in one task.  Indices are produced in two steps instead: one row
per chunk of ``chunk`` indices, spread over the cluster by a shuffle on the
chunk key, then the indices of each chunk.  The shuffle names its number of
partitions: chunks are tiny rows, which adaptive execution would merge again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DEFAULT_CHUNK = 1 << 16


def index_chunks(df: DataFrame, keys: list[str], n_col: str = "n", chunk: int = DEFAULT_CHUNK,
                 spread_by: list[str] | None = None) -> DataFrame:
    """``*keys, _c, _start, _stop``: one row per ``chunk`` indices of ``0..n-1``, the last of them shorter.

    Rows are spread by ``spread_by`` (all keys unless given) and the number of the chunk.
    """
    n, start = F.col(n_col), F.col("_c") * chunk
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.where(n > 0)
        .select(*keys, n.alias("_n"),
                F.explode(F.sequence(F.lit(0).cast("bigint"),
                                     F.floor((n - 1) / chunk).cast("bigint"))).alias("_c"))
        .repartition(partitions, *(keys if spread_by is None else spread_by), "_c")
        .select(*keys, "_c", start.alias("_start"), F.least(F.col("_n"), start + chunk).alias("_stop"))
    )


def index_grid(df: DataFrame, keys: list[str], n_col: str = "n",
               index_col: str = "i", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per ``keys`` and index ``0 <= i < n``; rows with ``n <= 0`` or null vanish."""
    return (index_chunks(df, keys, n_col, chunk)
            .select(*keys, F.explode(F.sequence(F.col("_start"), F.col("_stop") - 1)).alias(index_col)))
