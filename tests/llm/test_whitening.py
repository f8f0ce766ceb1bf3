"""Whitening against exact rational arithmetic and NumPy, on vectors made up for these tests."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablealg.llm import whitening


def frame(spark, rows):
    return spark.createDataFrame([(k, x, 5) for k, x in enumerate(rows)], "vec_id long, x array<long>, n int")


def test_whitened_rows_match_exact_statistics(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 900).astype(np.int64) + 10**9
    x[::3] = x[0]
    x[7] += 1 << 25
    rows = whitening.whiten(frame(spark, [*x.tolist(), None, []]), components=4).collect()
    assert len(rows) == 4 * len(x) and {r.n for r in rows} == {300}
    total = [sum(int(v) for v in x[:, k]) for k in range(6)]
    centred = np.array([[float(Fraction(300 * int(v) - t, 300)) for v, t in zip(row, total)] for row in x])
    variances, axes = np.linalg.eigh(centred.T @ centred / 300)
    own = np.zeros((300, 4))
    for r in rows:
        own[r.vec_id, r.component - 1] = r.whitened
        deviation = sum((300 * int(v) - t) ** 2 for v, t in zip(x[r.vec_id], total))
        assert r.deviation == (deviation if deviation < 2**63 else None)
        assert np.isclose(r.explained, variances[-r.component] / variances.sum(), rtol=1e-9) and r.identity_error < 1e-8
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(np.abs(own), np.abs(want), atol=1e-6)


def test_odd_vectors_have_a_defined_result(spark):
    rows = whitening.whiten(frame(spark, [[1, 2], [1, 2], [1, 4], [7, 7, 7]])).collect()
    by_row = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == 9 and by_row[0, 1].n == 3 and by_row[3, 1].n == 1
    assert abs(by_row[2, 1].whitened) == pytest.approx(2**0.5) and by_row[0, 2].whitened is None
    assert by_row[3, 1].whitened is None and by_row[3, 1].deviation == 0
    far = whitening.whiten(frame(spark, [[whitening.LARGEST], [-whitening.LARGEST], [0]])).collect()
    assert [r.deviation for r in sorted(far, key=lambda r: r.vec_id)] == [None, None, 0] and far[0].identity_error < 1e-9
    assert whitening.whiten(frame(spark, [])).count() == 0


def test_fixed_point_rounds_down_and_rejects_what_is_no_number(spark):
    values = [[0.3, -0.3], [1e300, 0.0], [float("nan")], [None, 1.0], None, [float("inf")], []]
    got = spark.createDataFrame([(v,) for v in values], "e array<double>").select(whitening.fixed_point("e", 10).alias("x"))
    assert [r.x for r in got.collect()] == [[3, -3], [whitening.LARGEST, 0], None, None, None, None, []]
    single = spark.createDataFrame([([0.1],)], "e array<float>").select(whitening.fixed_point(F.col("e"), 1024).alias("x"))
    assert single.first().x == [102]
