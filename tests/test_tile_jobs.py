"""Tile-by-tile products on a small matrix with known results, and squares of stored matrices against SQL."""

import pytest

from tablealg.plans import matrix_jobs
from tablealg.plans.tile_jobs import tile_block_product_check

from compare import duck, rows_equal

SYSTEMS = ("system_id bigint, name string, kind string, n_rows bigint, n_cols bigint, tile_rows int, tile_cols int, "
           "created_ts timestamp, note string")
TILES = "system_id bigint, bi bigint, bj bigint, cells array<struct<r int, c int, v double>>, written_ts timestamp"
VALUES = "value_id bigint, vector_id bigint, system_id bigint, role string, i bigint, v double, ts timestamp"


def test_tiles_times_a_vector(spark, tmp_path):
    from datetime import datetime

    old, new = datetime(2026, 3, 1), datetime(2026, 3, 2)
    systems = [(k, None, "tiled", 3, 3, 2, 2, old, None) for k in (5, 6, 7)]
    tiles = [(5, 0, 0, [(0, 0, 9.0)], old), (5, 0, 0, [(0, 0, 2.0), (0, 1, 1.0), (0, 0, 0.5), (2, 0, 8.0)], new),
             (5, 0, 1, [(1, 0, 4.0), (0, 1, 7.0), (1, 0, None)], old), (6, 1, 1, [(0, 0, 3.0)], old),
             (6, 1, 1, [(0, 0, 3.0)], old), (6, 0, 0, None, old), (7, 0, 0, [(1, 1, float("inf"))], old)]
    values = [(1, 50, 5, "x0", 0, 2.0, old), (1, 50, 5, "x0", 0, 2.0, old), (2, 50, 5, "x0", 2, 10.0, old)]
    for name, rows, schema in (("systems", systems, SYSTEMS), ("tiles", tiles, TILES), ("vector_entries", values, VALUES)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = str(tmp_path / "out")
    got = {(r.system_id, r.i): (r.y, r.same) for r in tile_block_product_check(spark, str(tmp_path), out).collect()}
    assert got.pop((7, 1)) == (float("inf"), True)
    assert got == {(5, 0): (5.0, True), (5, 1): (40.0, True), (5, 2): (0.0, True),
                   (6, 0): (0.0, True), (6, 1): (0.0, True), (6, 2): (3.0, True),
                   (7, 0): (0.0, True), (7, 2): (0.0, True)}
    strays = {(r.r, r.c, r.v) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert strays == {(2, 0, 8.0), (0, 1, 7.0)}


def test_both_products_agree_on_stored_tiles(spark, sf, tmp_path):
    got = tile_block_product_check(spark, sf, str(tmp_path / "out"))
    assert got.where("not same").count() == 0 and got.count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_squares_of_tiled_matrices(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    want = duck(source).execute("""
        WITH cells AS (
            SELECT DISTINCT system_id, bi, bj, cells FROM tiles
            QUALIFY written_ts = max(written_ts) OVER (PARTITION BY system_id, bi, bj)),
        a AS (
            SELECT system_id, tile_rows AS h, tile_cols AS w, bi * tile_rows + c.r AS i, bj * tile_cols + c.c AS j, sum(c.v) AS v
            FROM (SELECT system_id, bi, bj, unnest(cells) AS c FROM cells) JOIN systems USING (system_id)
            WHERE kind = 'tiled' AND c.v IS NOT NULL AND c.r >= 0 AND c.r < tile_rows AND c.c >= 0 AND c.c < tile_cols GROUP BY ALL)
        SELECT l.system_id, l.i // l.h, r.j // r.w, l.i % l.h, r.j % r.w, sum(l.v * r.v)
        FROM a l JOIN a r ON l.system_id = r.system_id AND l.j = r.i GROUP BY l.system_id, l.i, r.j, l.h, r.w""").fetchall()
    rows = matrix_jobs.tiled_matrix_square(spark, source).collect()
    assert all(list(t.cells) == sorted(t.cells, key=lambda c: (c.r, c.c)) for t in rows)
    ok, why = rows_equal([(t.system_id, t.bi, t.bj, *c) for t in rows for c in t.cells], want)
    assert ok, why
