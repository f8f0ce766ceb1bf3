"""Operators on small inputs built here, against NumPy and exact expectations."""

import numpy as np
import pytest

from tablealg.operators import products
from tablealg.operators.assemble import assemble_matrix, complete_vectors, vector_heads, vector_sums
from tablealg.plans import dense_jobs


def cells(spark, a, extra=()):
    rows = [(i, j, float(a[i][j])) for i in range(len(a)) for j in range(len(a[0])) if a[i][j] != 0]
    return spark.createDataFrame(rows + list(extra), "i bigint, j bigint, v double")


def dense(df, shape):
    out = np.zeros(shape)
    for r in df.collect():
        out[r.i, r.j] += r.v
    return out


A = [[4.0, -1, 0], [2, 8, -2], [0, 1, 2]]


def test_rectangular_matmul_and_add(spark):
    a = cells(spark, [[1, 2, 3], [4, 5, 6]])
    b = cells(spark, [[7, 8], [9, 10], [11, 12]])
    assert dense(products.matmul(a, b), (2, 2)).tolist() == [[58, 64], [139, 154]]
    diff = products.matrix_add(a, a, -1.0)
    assert {r.v for r in diff.collect()} == {0.0}
    assert diff.count() == 6


def test_assembly_counts_redeliveries_once(spark):
    # made-up contributions: entry 1 is redelivered, entries 2 and 3 add up, 4 has no value
    e = spark.createDataFrame(
        [(1, 9, 0, 0, 1.0), (1, 9, 0, 0, 1.0), (2, 9, 0, 1, 0.5), (3, 9, 0, 1, -0.5), (4, 9, 1, 1, None),
         (5, 9, 2, 2, float("nan"))],
        "entry_id bigint, system_id bigint, i bigint, j bigint, v double")
    got = {(r.i, r.j): (r.v, r.contributions) for r in assemble_matrix(e).collect()}
    assert got[(0, 0)] == (1.0, 1)
    assert got[(0, 1)] == (0.0, 2) and str(got[(0, 1)][0]) == "0.0"
    assert (1, 1) not in got
    assert np.isnan(got[(2, 2)][0])


def test_vectors_are_completed_with_zeros(spark):
    ve = spark.createDataFrame(
        [(1, 5, 9, "rhs", 0, 2.0), (1, 5, 9, "rhs", 0, 2.0), (2, 5, 9, "rhs", 3, 1.0), (3, 5, 9, "rhs", 9, 7.0)],
        "value_id bigint, vector_id bigint, system_id bigint, role string, i bigint, v double")
    systems = spark.createDataFrame([(9, 4)], "system_id bigint, n_rows bigint")
    heads = vector_heads(ve, systems)
    got = sorted((r.i, r.x) for r in complete_vectors(vector_sums(ve), heads.select("vector_id", "n")).collect())
    assert got == [(0, 2.0), (1, 0.0), (2, 0.0), (3, 1.0)]
    undeclared = ve.limit(1).unionByName(ve.limit(1).selectExpr("8L value_id", "vector_id", "system_id", "role", "6L i", "null v"))
    assert vector_heads(undeclared, systems.where("false")).first().n == 7


def test_vectors_are_completed_across_chunks_without_shuffling_zeros(spark):
    sums = spark.createDataFrame([(1, -1, 9.0), (1, 3, 1.0), (1, 4, 2.0), (1, 10, 3.0), (1, 11, 9.0), (3, 0, 9.0)],
                                 "vector_id bigint, i bigint, x double")
    heads = spark.createDataFrame([(1, "a", 11), (2, None, 5), (4, "b", 0)], "vector_id bigint, name string, n bigint")
    whole = complete_vectors(sums, heads, chunk=4)
    want = [(1, "a", i, {3: 1.0, 4: 2.0, 10: 3.0}.get(i, 0.0)) for i in range(11)] + [(2, None, i, 0.0) for i in range(5)]
    assert sorted(tuple(r) for r in whole.select("vector_id", "name", "i", "x").collect()) == want
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_full_columns_are_dealt_over_parts(spark):
    full = [(i, 3, 1.0 + i) for i in range(1000)] + [(i, i, 2.0) for i in range(1000) if i != 3]
    a = spark.createDataFrame(full, "i bigint, j bigint, v double")
    x = spark.createDataFrame([(i, float(i % 7)) for i in range(1000)], "i bigint, x double")
    dealt, copied = products.spread_columns(a, x.withColumnRenamed("i", "j"), [], 100)
    assert dealt.groupBy("j", "_part").count().agg({"count": "max"}).first()[0] < 200
    assert copied.count() == 999 + 10
    got = {r.i: r.y for r in products.matvec(a, x, [], column_cells=100).collect()}
    assert got == {i: 3.0 * (1 + i) + (2.0 * (i % 7) if i != 3 else 0.0) for i in range(1000)}


def test_gram_matrices_from_partial_sums(spark, monkeypatch):
    rows = [(1, [1.0, 2.0]), (1, [3.0, -1.0]), (2, [2.0]), (2, []), (2, None), (None, [5.0]), (3, [None, 4.0]), (3, [1.0, 1.0])]
    monkeypatch.setattr(dense_jobs, "HELD_SUMS", 1)
    frame = spark.createDataFrame(rows, "s int, x array<double>")
    got = {(r.s, r.a, r.b): r.g for r in dense_jobs.gram(frame, ["s"], nulls=True).collect()}
    assert got == {(1, 0, 0): 10.0, (1, 0, 1): -1.0, (1, 1, 0): -1.0, (1, 1, 1): 5.0, (2, 0, 0): 4.0, (None, 0, 0): 25.0,
                   (3, 0, 0): 1.0, (3, 0, 1): 1.0, (3, 1, 0): 1.0, (3, 1, 1): 17.0}
