"""Heat flow, independent parts and outdated solves against plain NumPy, Python and SQL."""

from collections import Counter

import numpy as np
import pytest

from tablealg.operators import components
from tablealg.plans import heat, outdated, subsystems

from compare import duck, rows_equal


def stepwise(u, b, steps, ratio):
    n = len(u)
    step = (1 + 2 * ratio) * np.eye(n) - ratio * (np.eye(n, k=1) + np.eye(n, k=-1))
    for _ in range(steps):
        u = np.linalg.solve(step, u + ratio * b)
    return u


def _sum_vector(con, system, role, n):
    rows = con.execute("""
        SELECT i, sum(v) FROM (SELECT DISTINCT value_id, i, v FROM vector_entries WHERE v IS NOT NULL AND vector_id =
            (SELECT min(vector_id) FROM vector_entries WHERE system_id = ? AND role = ?)) GROUP BY i""", [system, role]).fetchall()
    out = np.zeros(n)
    for i, v in rows:
        if 0 <= i < n:
            out[i] = v
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heat_of_stored_rods(spark, data_root, folder):
    con, got = duck(f"{data_root}/{folder}"), {}
    for r in heat.heat_flow_steps(spark, f"{data_root}/{folder}").collect():
        got.setdefault(r.system_id, {})[r.i] = r.u
    rods = con.execute("SELECT system_id, n_rows FROM systems WHERE kind = 'stencil_1d' AND n_rows >= 1").fetchall()
    finite = 0
    for system, n in rods:
        x, b = (_sum_vector(con, system, role, n) for role in ("x0", "rhs"))
        if not np.isfinite(x).all() or not np.isfinite(b).all():
            assert system not in got
            continue
        finite += 1
        want = stepwise(x, b, 10, 1.0)
        assert sorted(got[system]) == list(range(n))
        assert np.allclose([got[system][i] for i in range(n)], want, rtol=0, atol=1e-9 * max(1e-300, abs(want).max()))
    assert finite == len(got) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parts_of_stored_systems(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    sizes = con.execute("""
        SELECT system_id, coalesce(any_value(n_rows), max(i) FILTER (v IS NOT NULL) + 1) AS n FROM matrix_entries LEFT JOIN systems USING (system_id)
        GROUP BY system_id
        HAVING n = coalesce(any_value(n_cols), max(j) FILTER (v IS NOT NULL) + 1)
            AND coalesce(min(least(i, j)) FILTER (v IS NOT NULL) >= 0 AND max(greatest(i, j)) FILTER (v IS NOT NULL) < n, true)""").fetchall()
    parent = {(s, i): (s, i) for s, n in sizes for i in range(n)}

    def top(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for s, i, j in con.execute("""
            SELECT system_id, i, j FROM (SELECT DISTINCT entry_id, system_id, i, j, v FROM matrix_entries WHERE v IS NOT NULL)
            GROUP BY system_id, i, j HAVING sum(v) <> 0""").fetchall():
        if (s, i) in parent:
            a, b = sorted((top((s, i)), top((s, j))))
            parent[b] = a
    members = Counter(map(top, parent))
    got = {(r.system_id, r.i): (r.part, r.part_size) for r in subsystems.independent_subsystems(spark, f"{data_root}/{folder}").collect()}
    assert got == {node: (top(node)[1], members[top(node)]) for node in parent}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outdated_solves(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    con = duck(source)
    con.execute(f"CREATE VIEW solve_history AS SELECT * FROM '{source}/solve_history.parquet'")
    ok, why = rows_equal(outdated.outdated_solves_report(spark, source).collect(), con.execute(outdated.OUTDATED_SOLVES_SQL).fetchall())
    assert ok, why


def test_chains_shrink_to_stars_before_links_are_followed(spark):
    order = np.random.default_rng(2).permutation(3000).tolist()
    links = spark.createDataFrame([(k, i + 1, i) for i in order if i != 1000 for k in (1, 2)], "k long, i long, j long").coalesce(3)
    want = {(k, i, 0 if i <= 1000 else 1001) for k in (1, 2) for i in range(1, 3001) if i != 1001}
    assert {tuple(r) for r in components.thin_links(links).collect()} == want
    # cut into pieces, the links still connect the same indices
    thin = components.thin_links(links, piece=700).selectExpr("struct(k, i) a", "struct(k, j as i) b")
    found = components.connected_components(thin).selectExpr("node.k", "node.i", "component.i as part")
    assert {tuple(r) for r in found.where("i <> part").collect()} == want


def test_links_within_a_task_settle_without_a_shuffled_round(spark, tmp_path, monkeypatch):
    written, write = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, path: written.append(path) or write(df, path))
    links = [(k, k + 1) for k in range(200)] + [(k + 1, k) for k in range(300, 400)] + [(500, 500), (7, 3), (7, 3)]
    spark.createDataFrame(links, "a bigint, b bigint").repartition(5).write.parquet(str(tmp_path / "links"))
    links = spark.read.parquet(str(tmp_path / "links"))
    expected = {k: 0 for k in range(201)} | {k: 300 for k in range(300, 401)}
    found = components.connected_components(components.shorten_links(links)).collect()
    assert len(written) == 1 and len(found) == len(expected) and dict(map(tuple, found)) == expected
    monkeypatch.setattr(components, "MOST_LINKS", 70)
    found = components.connected_components(components.shorten_links(links)).collect()
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected
