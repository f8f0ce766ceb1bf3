"""Choosing a bounded, repeatable sample of labelled rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

STEPS = 1 << 20


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether ``crc32`` of the key as text leaves the remainder ``part`` (a null key counts as empty text)."""
    digest = F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary"))
    return F.pmod(digest, F.lit(parts)) == part


def bounded_sample(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label at most, chosen by a hash of the key.

    The share to keep follows from one count per label, so the same rows are
    chosen in every run, however the input is partitioned.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    keep = F.lit(False)
    for value, n in counts.items():
        share = min(STEPS, STEPS * most // max(n, 1))
        keep = keep | ((F.col(label) == F.lit(value)) & (F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(STEPS)) < share))
    return rows.where(keep)
