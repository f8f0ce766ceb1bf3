"""Publishing solvable matrices and refreshing solutions, against plain Python on small tables made up for these tests."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tablealg.plans import publishing, refresh

EARLY, LATE = refresh.CUTOFF - timedelta(days=3), refresh.CUTOFF
SYSTEMS = "system_id long, name string, kind string, n_rows long, n_cols long, tile_rows int, tile_cols int"
ENTRIES = "entry_id long, system_id long, i long, j long, v double, ts timestamp, arrived_ts timestamp, source string"
VALUES = "value_id long, vector_id long, system_id long, role string, i long, v double, ts timestamp"
TILES = "system_id long, bi long, bj long, cells array<struct<r int, c int, v double>>, written_ts timestamp"
FILES = "file_id long, path string, system_id long, vector_id long, content string, field_order string, base int, written_ts timestamp"


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Writes tables into a new folder; those not named are empty."""
    def write(**rows):
        folder = tmp_path_factory.mktemp("store")
        schemas = {"systems": SYSTEMS, "matrix_entries": ENTRIES, "vector_entries": VALUES, "tiles": TILES, "text_files": FILES,
                   "file_lines": "file_id long, line_no long, line string"}
        for name, schema in schemas.items():
            spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
        return str(folder)
    return write


def entry(k, system, i, j, v, arrived=EARLY):
    return k, system, i, j, v, EARLY, arrived, "loader"


def test_only_solvable_matrices_are_published(spark, store, tmp_path):
    diagonal = [entry(10 * s + i, s, i, i, 2.0) for s in (1, 2, 3, 4) for i in range(2)]
    entries = [*diagonal, diagonal[0], entry(100, 1, 0, 1, -1.0), entry(101, 1, 0, 1, 1.0), entry(102, 1, 1, 0, None),
               entry(103, 2, 1, 0, float("inf")), entry(104, 3, 5, 0, 1.0), entry(105, 4, 1, 1, -2.0)]
    tile = [(0, 0, 3.0), (1, 1, 4.0), (0, 1, None)]
    source = store(
        systems=[(1, "plain", "banded", None, None, None, None), (2, "infinite", "banded", 2, 2, None, None),
                 (3, "past the shape", "banded", 2, 2, None, None), (4, "cancelled diagonal", "banded", 2, 2, None, None),
                 (5, "tiles", "tiled", 3, 3, 2, 2), (6, "no tile size", "tiled", 2, 2, None, 2), (7, "outside tile", "tiled", 4, 4, 2, 2),
                 (8, "chain", "stencil_1d", 3, 3, None, None), (9, "nothing", "stencil_1d", None, None, None, None),
                 (10, "text", "file", None, None, None, None), (11, "wide", "rectangular", 2, 3, None, None)],
        matrix_entries=entries,
        tiles=[(5, 0, 0, [(0, 0, 9.0)], EARLY), (5, 0, 0, tile, LATE), (5, 0, 0, tile, LATE), (5, 1, 1, [(0, 0, 5.0)], EARLY),
               (6, 0, 0, tile, EARLY), (7, 0, 0, [*tile, (2, 2, 1.0), (3, 3, 1.0)], EARLY)],
        text_files=[(1, "a", 10, None, "matrix", "col row", 1, EARLY)],
        file_lines=[(1, 1, "1 1 2e0"), (1, 2, " 2\t2 3.5\r"), (1, 3, "2 1 -1"), (1, 4, "x y"), (1, 5, " ")])
    want = {(1, 0, 0): 2, (1, 1, 1): 2, (5, 0, 0): 3, (5, 1, 1): 4, (5, 2, 2): 5, (10, 0, 0): 2, (10, 1, 1): 3.5, (10, 0, 1): -1}
    want |= {(8, i, j): 2 if i == j else -1 for i in range(3) for j in range(3) if abs(i - j) < 2}
    home = str(tmp_path / "published")
    for version in (1, 2):
        table = publishing.publish_solvable_systems(spark, source, home)
        assert {(r.system_id, r.i, r.j): r.v for r in table.collect()} == want
        assert publishing.latest_version(spark, home).count() == len(want)
        assert len(publishing.finished_folders(spark, f"{home}/versions")) == version
    assert {r.system_id: r.rule for r in spark.read.parquet(f"{home}/rejected").collect()} == {
        2: "non_finite", 3: "outside_shape", 4: "zero_diagonal", 6: "no_tile_size", 7: "outside_tile", 9: "empty", 11: "not_square"}
    assert [(r.file_id, r.line_no) for r in spark.read.parquet(f"{home}/quarantine").collect()] == [(1, 4)]


def test_only_changed_systems_are_swept_again(spark, store, tmp_path, monkeypatch):
    rng, entries, values, b = np.random.default_rng(5), [], [], {}
    early, late = defaultdict(lambda: np.zeros((4, 4))), defaultdict(lambda: np.zeros((4, 4)))
    for s in range(1, 7):
        for i in range(4):
            for j in range(4):
                arrived = LATE if (s == 2 and i > 1) or (s == 3 and i == j == 2) else EARLY
                v = 8.0 if i == j else float(rng.integers(-1, 2))
                entries.append(entry(len(entries), s, i, j, v, arrived))
                late[s][i, j] += v
                early[s][i, j] += v * (arrived == EARLY)
        b[s] = rng.integers(-9, 9, 4).astype(float)
        values += [(10 * s + i, s, s, "rhs", i, float(b[s][i]), EARLY) for i in range(4) if s != 6]
    entries += [entry(1000, 4, 0, 0, None, LATE), entry(1001, 5, 1, 1, -8.0, LATE), entries[0]]
    source = store(systems=[(s, "", "banded", 4, None, None, None) for s in range(1, 7)], matrix_entries=entries, vector_entries=values)

    def sweep(a, b, x):
        for _ in range(5):
            x = x + (b - a @ x) / np.diag(a)
        return x

    want = {}
    for s, changed in ((1, False), (2, True), (3, True), (4, True)):
        x = sweep(early[s], b[s], np.zeros(4)) if np.diag(early[s]).all() else np.zeros(4)
        want |= {(s, i): (v, changed) for i, v in enumerate(sweep(late[s], b[s], x) if changed else x)}
    swept, run = [], refresh.sweep_exactly
    monkeypatch.setattr(refresh, "sweep_exactly", lambda spark, cells, b, *a, **k: (
        swept.append({r.sid for r in b.select("sid").distinct().collect()}), run(spark, cells, b, *a, **k))[1])
    rows = refresh.resolve_changed_systems(spark, source, sweeps=5, out_dir=str(tmp_path / "out")).collect()
    assert {(r.system_id, r.i): r.changed for r in rows} == {k: c for k, (_, c) in want.items()}
    assert all(r.x == pytest.approx(want[r.system_id, r.i][0], abs=1e-12) for r in rows)
    assert swept == [{1, 4}, {2, 3, 4}]
