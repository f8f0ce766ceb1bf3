"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result with its default parameters over
views named like the input tables; the tests run the SQL in DuckDB and
compare it with the Spark job.  Shared pieces are common table expressions.
"""

from __future__ import annotations

ASSEMBLED_CELLS = """
cells AS (
  SELECT system_id, i, j, CASE WHEN sum(v) = 0 THEN 0.0 ELSE sum(v) END AS v, count(*) AS contributions
  FROM (SELECT DISTINCT ON (entry_id) entry_id, system_id, i, j, v FROM matrix_entries WHERE v IS NOT NULL)
  GROUP BY system_id, i, j)"""

COMPLETE_VECTORS = """
vheads AS (
  SELECT vector_id, any_value(system_id) AS system_id, any_value(role) AS role,
         max(i) AS max_i
  FROM vector_entries GROUP BY vector_id),
vsized AS (
  SELECT h.vector_id, h.system_id, h.role, coalesce(s.n_rows, h.max_i + 1) AS n
  FROM vheads h LEFT JOIN systems s USING (system_id)),
vsums AS (
  SELECT vector_id, i, sum(v) AS x
  FROM (SELECT DISTINCT ON (value_id) * FROM vector_entries WHERE v IS NOT NULL) GROUP BY vector_id, i),
vecs AS (
  SELECT g.vector_id, g.system_id, g.role, g.i, coalesce(s.x, 0.0) + 0.0 AS x
  FROM (SELECT vector_id, system_id, role, unnest(range(n)) AS i FROM vsized WHERE n > 0) g
  LEFT JOIN vsums s ON s.vector_id = g.vector_id AND s.i = g.i)"""

SHAPES = """
shapes AS (
  SELECT c.system_id, coalesce(s.n_rows, max(c.i) + 1) AS n_rows, coalesce(s.n_cols, max(c.j) + 1) AS n_cols,
         min(least(c.i, c.j)) >= 0 AND max(c.i) < coalesce(s.n_rows, max(c.i) + 1)
           AND max(c.j) < coalesce(s.n_cols, max(c.j) + 1) AS in_shape,
         count(*) FILTER (WHERE isnan(c.v) OR isinf(c.v)) = 0 AS finite
  FROM cells c LEFT JOIN systems s USING (system_id)
  GROUP BY c.system_id, s.n_rows, s.n_cols)"""

ROLE_VECTORS = """
rhs_ids AS (SELECT system_id, min(vector_id) AS vector_id FROM vector_entries WHERE role = 'rhs' GROUP BY system_id),
x0_ids AS (SELECT system_id, min(vector_id) AS vector_id FROM vector_entries WHERE role = 'x0' GROUP BY system_id)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


ASSEMBLED_MATRIX_CELLS_SQL = _with(ASSEMBLED_CELLS) + "SELECT system_id, i, j, v, contributions FROM cells"

COMPLETE_VECTORS_SQL = _with(COMPLETE_VECTORS) + "SELECT vector_id, system_id, role, i, x FROM vecs"

AFFINE_VECTORS_SQL = _with(COMPLETE_VECTORS) + "SELECT vector_id, i, 2.0 * x + 1.0 AS y FROM vecs"

SCALED_CELLS_SQL = _with(ASSEMBLED_CELLS) + (
    "SELECT system_id, i, j, CASE WHEN v * -0.5 = 0 THEN 0.0 ELSE v * -0.5 END AS v FROM cells")

NONZERO_CELLS_SQL = _with(ASSEMBLED_CELLS) + "SELECT system_id, i, j, v FROM cells WHERE v <> 0 OR isnan(v)"

TRANSPOSED_CELLS_SQL = _with(ASSEMBLED_CELLS) + "SELECT system_id, j AS i, i AS j, v FROM cells"

TILES_OF_CELLS_SQL = _with(ASSEMBLED_CELLS) + """
SELECT system_id, i // 32 AS bi, j // 32 AS bj,
       list({'r': (i % 32)::INTEGER, 'c': (j % 32)::INTEGER, 'v': v} ORDER BY i % 32, j % 32) AS cells
FROM cells WHERE (v <> 0 OR isnan(v)) AND i >= 0 AND j >= 0
GROUP BY system_id, i // 32, j // 32"""

LATEST_TILE_CELLS_SQL = """
WITH latest AS (
  SELECT DISTINCT t.* FROM tiles t
  JOIN (SELECT system_id, bi, bj, max(written_ts) AS w FROM tiles GROUP BY ALL) m
    ON t.system_id = m.system_id AND t.bi = m.bi AND t.bj = m.bj AND t.written_ts = m.w),
flat AS (
  SELECT l.system_id, l.bi * s.tile_rows + u.c.r AS i, l.bj * s.tile_cols + u.c.c AS j, u.c.v AS v
  FROM latest l JOIN systems s USING (system_id), unnest(l.cells) AS u(c)
  WHERE u.c.v IS NOT NULL AND u.c.r >= 0 AND u.c.r < s.tile_rows AND u.c.c >= 0 AND u.c.c < s.tile_cols)
SELECT system_id, i, j, sum(v) + 0.0 AS v FROM flat GROUP BY system_id, i, j"""

COLUMN_LISTS_SQL = _with(ASSEMBLED_CELLS) + """
SELECT system_id, j, list({'i': i, 'v': v} ORDER BY i) AS entries FROM cells GROUP BY system_id, j"""

ROW_SUMS_SQL = _with(ASSEMBLED_CELLS) + """,
sized AS (SELECT c.system_id, coalesce(s.n_rows, max(c.i) + 1) AS n
          FROM cells c LEFT JOIN systems s USING (system_id) GROUP BY c.system_id, s.n_rows),
sums AS (SELECT c.system_id, c.i, sum(c.v) AS s FROM cells c JOIN sized z USING (system_id)
         WHERE c.i >= 0 AND c.i < z.n GROUP BY c.system_id, c.i),
grid AS (SELECT system_id, unnest(range(n)) AS i FROM sized WHERE n > 0)
SELECT g.system_id, g.i, coalesce(s.s, 0.0) + 0.0 AS s FROM grid g LEFT JOIN sums s USING (system_id, i)"""

VECTOR_NORMS_SQL = _with(COMPLETE_VECTORS) + """
SELECT h.vector_id, coalesce(sqrt(sum(v.x * v.x)), 0.0) AS norm
FROM vheads h LEFT JOIN vecs v USING (vector_id) GROUP BY h.vector_id"""

FROBENIUS_NORMS_SQL = _with(ASSEMBLED_CELLS) + "SELECT system_id, sqrt(sum(v * v)) AS norm FROM cells GROUP BY system_id"

SEEN_SHAPES_SQL = """
SELECT e.system_id, max(e.i) + 1 AS rows_seen, max(e.j) + 1 AS cols_seen, s.n_rows, s.n_cols,
       (s.n_rows IS NULL OR s.n_cols IS NULL)
       OR (max(e.i) + 1 <= s.n_rows AND max(e.j) + 1 <= s.n_cols AND min(least(e.i, e.j)) >= 0) AS fits
FROM matrix_entries e LEFT JOIN systems s USING (system_id)
WHERE e.v IS NOT NULL GROUP BY e.system_id, s.n_rows, s.n_cols"""

SPARSITY_PROFILE_SQL = _with(ASSEMBLED_CELLS) + """,
lengths AS (SELECT system_id, i, count(*) AS nnz FROM cells WHERE v <> 0 OR isnan(v) GROUP BY system_id, i),
per AS (SELECT system_id, sum(nnz) AS nnz, count(*) AS rows_used, max(nnz) AS max_row_nnz FROM lengths GROUP BY system_id),
raw AS (SELECT system_id, count(DISTINCT entry_id) AS contributions, max(i) + 1 AS sr, max(j) + 1 AS sc
        FROM matrix_entries GROUP BY system_id)
SELECT r.system_id, r.contributions, coalesce(p.nnz, 0)::BIGINT AS nnz, coalesce(p.rows_used, 0)::BIGINT AS rows_used,
       coalesce(p.max_row_nnz, 0)::BIGINT AS max_row_nnz,
       coalesce(p.nnz, 0) / (coalesce(s.n_rows, r.sr)::DOUBLE * coalesce(s.n_cols, r.sc)::DOUBLE) AS density
FROM raw r LEFT JOIN per p USING (system_id) LEFT JOIN systems s USING (system_id)"""

SYMMETRY_MISMATCHES_SQL = _with(ASSEMBLED_CELLS, SHAPES) + """,
sq AS (SELECT system_id FROM shapes WHERE n_rows = n_cols),
pairs AS (
  SELECT c.system_id, least(c.i, c.j) AS lo, greatest(c.i, c.j) AS hi,
         max(CASE WHEN c.i < c.j THEN c.v END) AS u, max(CASE WHEN c.i > c.j THEN c.v END) AS l
  FROM cells c JOIN sq USING (system_id) WHERE c.i <> c.j GROUP BY ALL),
bad AS (SELECT system_id, count(*) FILTER (
          WHERE isnan(coalesce(u, 0.0)) OR isnan(coalesce(l, 0.0)) OR coalesce(u, 0.0) <> coalesce(l, 0.0)) AS m
        FROM pairs GROUP BY system_id)
SELECT sq.system_id, coalesce(bad.m, 0)::BIGINT AS mismatches, coalesce(bad.m, 0) = 0 AS symmetric
FROM sq LEFT JOIN bad USING (system_id)"""

DIAGONAL_DOMINANCE_SQL = _with(ASSEMBLED_CELLS, SHAPES) + """,
sq AS (SELECT system_id, n_rows AS n FROM shapes WHERE n_rows = n_cols),
margins AS (
  SELECT c.system_id, c.i,
         sum(CASE WHEN c.i = c.j THEN abs(c.v) ELSE 0.0 END) - sum(CASE WHEN c.i <> c.j THEN abs(c.v) ELSE 0.0 END) AS m
  FROM cells c JOIN sq USING (system_id) WHERE c.i >= 0 AND c.i < sq.n GROUP BY c.system_id, c.i),
per AS (SELECT system_id, count(*) AS with_cells, count(*) FILTER (WHERE isnan(m) OR m <= 0) AS weak,
               min(m) FILTER (WHERE NOT isnan(m)) AS mm FROM margins GROUP BY system_id)
SELECT sq.system_id, sq.n::BIGINT AS n, (coalesce(weak, 0) + sq.n - coalesce(with_cells, 0))::BIGINT AS weak_rows,
       CASE WHEN sq.n - coalesce(with_cells, 0) > 0 THEN least(coalesce(mm, 0.0), 0.0) ELSE mm END AS min_margin,
       coalesce(weak, 0) + sq.n - coalesce(with_cells, 0) = 0 AS dominant
FROM sq LEFT JOIN per USING (system_id)"""

LONGEST_ROWS_SQL = _with(ASSEMBLED_CELLS) + """,
lengths AS (SELECT system_id, i, count(*) AS nnz FROM cells WHERE v <> 0 OR isnan(v) GROUP BY system_id, i)
SELECT system_id, rank::INTEGER AS rank, i, nnz FROM (
  SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY nnz DESC, i) AS rank FROM lengths) WHERE rank <= 10"""

ROUND_TRIP_TILES_SQL = _with(ASSEMBLED_CELLS) + """
SELECT system_id, count(*) AS cells, count(DISTINCT (i // 32, j // 32)) AS tiles, true AS same
FROM cells WHERE (v <> 0 OR isnan(v)) AND i >= 0 AND j >= 0 GROUP BY system_id"""

RHS_PLUS_X0_SQL = _with(COMPLETE_VECTORS, ROLE_VECTORS) + """,
b AS (SELECT v.system_id, v.i, v.x FROM vecs v JOIN rhs_ids r USING (system_id, vector_id)),
x0 AS (SELECT v.system_id, v.i, v.x FROM vecs v JOIN x0_ids r USING (system_id, vector_id)),
both_ AS (SELECT system_id FROM rhs_ids JOIN x0_ids USING (system_id))
SELECT coalesce(b.system_id, x0.system_id) AS system_id, coalesce(b.i, x0.i) AS i,
       coalesce(b.x, 0.0) + 1.0 * coalesce(x0.x, 0.0) + 0.0 AS s
FROM (SELECT * FROM b WHERE system_id IN (SELECT system_id FROM both_)) b
FULL JOIN (SELECT * FROM x0 WHERE system_id IN (SELECT system_id FROM both_)) x0 USING (system_id, i)"""

SCALED_SUM_OF_SYSTEM_42_SQL = _with(ASSEMBLED_CELLS) + """
SELECT i, j, CASE WHEN sum(v) - 0.5 * sum(v) = 0 THEN 0.0 ELSE sum(v) - 0.5 * sum(v) END AS v
FROM cells WHERE system_id = 42 GROUP BY i, j"""

SYSTEM_42_TIMES_VECTOR_4200_SQL = _with(ASSEMBLED_CELLS) + """,
x AS (SELECT i, sum(v) AS x FROM (SELECT DISTINCT ON (value_id) * FROM vector_entries
      WHERE vector_id = 4200 AND v IS NOT NULL) GROUP BY i),
n AS (SELECT coalesce((SELECT n_rows FROM systems WHERE system_id = 42), (SELECT max(i) + 1 FROM cells WHERE system_id = 42)) AS n),
y AS (SELECT c.i, sum(c.v * x.x) AS y FROM cells c JOIN x ON c.j = x.i WHERE c.system_id = 42 GROUP BY c.i)
SELECT g.i, coalesce(y.y, 0.0) + 0.0 AS y FROM (SELECT unnest(range(n)) AS i FROM n) g LEFT JOIN y USING (i)"""

START_VECTOR_PRODUCTS_SQL = _with(ASSEMBLED_CELLS, SHAPES, ROLE_VECTORS) + """,
ok AS (SELECT system_id, n_rows AS n, n_cols FROM shapes WHERE in_shape AND finite AND system_id IN (SELECT system_id FROM x0_ids)),
xs AS (SELECT ok.system_id, e.i, sum(e.v) AS x
       FROM (SELECT DISTINCT ON (value_id) * FROM vector_entries WHERE v IS NOT NULL) e
       JOIN x0_ids r ON e.vector_id = r.vector_id JOIN ok ON ok.system_id = r.system_id
       WHERE e.i >= 0 AND e.i < ok.n_cols GROUP BY ok.system_id, e.i),
y AS (SELECT c.system_id, c.i, sum(c.v * xs.x) AS y FROM cells c JOIN xs ON c.system_id = xs.system_id AND c.j = xs.i
      GROUP BY c.system_id, c.i),
grid AS (SELECT system_id, unnest(range(n)) AS i FROM ok)
SELECT g.system_id, g.i, coalesce(y.y, 0.0) + 0.0 AS y FROM grid g LEFT JOIN y USING (system_id, i)"""

START_RESIDUAL_NORMS_SQL = _with(ASSEMBLED_CELLS, SHAPES, ROLE_VECTORS) + """,
ok AS (SELECT system_id, n_rows AS n FROM shapes WHERE n_rows = n_cols AND in_shape
       AND system_id IN (SELECT system_id FROM rhs_ids)),
dv AS (SELECT DISTINCT ON (value_id) * FROM vector_entries WHERE v IS NOT NULL),
b AS (SELECT ok.system_id, dv.i, sum(dv.v) AS b FROM dv JOIN rhs_ids r ON dv.vector_id = r.vector_id
      JOIN ok ON ok.system_id = r.system_id WHERE dv.i >= 0 AND dv.i < ok.n GROUP BY ok.system_id, dv.i),
x AS (SELECT ok.system_id, dv.i, sum(dv.v) AS x FROM dv JOIN x0_ids r ON dv.vector_id = r.vector_id
      JOIN ok ON ok.system_id = r.system_id WHERE dv.i >= 0 AND dv.i < ok.n GROUP BY ok.system_id, dv.i),
ax AS (SELECT c.system_id, c.i, sum(c.v * x.x) AS ax FROM cells c JOIN x ON c.system_id = x.system_id AND c.j = x.i
       GROUP BY c.system_id, c.i),
grid AS (SELECT system_id, unnest(range(n)) AS i FROM ok)
SELECT g.system_id, sqrt(sum(pow(coalesce(ax.ax, 0.0) - coalesce(b.b, 0.0), 2))) AS residual
FROM grid g LEFT JOIN ax USING (system_id, i) LEFT JOIN b USING (system_id, i) GROUP BY g.system_id"""

SUPPLY_PRODUCT_SQL = """
WITH a AS (SELECT l_partkey AS i, l_suppkey AS j, sum(l_quantity::DOUBLE) AS v FROM lineitem GROUP BY ALL),
y AS (SELECT a.i, sum(a.v * s.s_nationkey) AS y FROM a JOIN supplier s ON a.j = s.s_suppkey GROUP BY a.i)
SELECT p.p_partkey, coalesce(y.y, 0.0) + 0.0 AS y FROM part p LEFT JOIN y ON y.i = p.p_partkey"""

EMBEDDING_GRAM_SQL = """
WITH rows_ AS (SELECT list_transform(embedding, lambda e: floor(1024 * e::DOUBLE)) AS x FROM embeddings),
el AS (SELECT row_number() OVER () AS k, x FROM rows_),
ex AS (SELECT k, generate_subscripts(x, 1) - 1 AS a, unnest(x) AS e FROM el)
SELECT p.a::INTEGER AS a, q.a::INTEGER AS b, sum(p.e * q.e) AS g FROM ex p JOIN ex q USING (k) GROUP BY p.a, q.a"""

CLEAN_DENSE_ROWS = """
u AS (SELECT DISTINCT ON (set_id, k) * FROM dense_rows),
widths AS (SELECT set_id, arg_max(len, (cnt, len)) AS width
           FROM (SELECT set_id, len(x) AS len, count(*) AS cnt FROM u GROUP BY ALL) GROUP BY set_id),
clean AS (SELECT u.* FROM u JOIN widths w USING (set_id)
          WHERE len(u.x) = w.width AND list_count(u.x) = len(u.x)),
ex AS (SELECT set_id, k, label, generate_subscripts(x, 1) - 1 AS a, unnest(x) AS e FROM clean)"""

DENSE_GRAM_SQL = _with(CLEAN_DENSE_ROWS) + """
SELECT p.set_id, p.a::INTEGER AS a, q.a::INTEGER AS b, sum(p.e * q.e) AS g
FROM ex p JOIN ex q ON p.set_id = q.set_id AND p.k = q.k GROUP BY p.set_id, p.a, q.a"""

LABEL_WEIGHTED_SUMS_SQL = _with(CLEAN_DENSE_ROWS) + """
SELECT set_id, a::INTEGER AS a, sum(label * e) AS y FROM ex WHERE label IS NOT NULL GROUP BY set_id, a"""

ROW_OUTER_PRODUCTS_SQL = """
WITH u AS (SELECT DISTINCT ON (set_id, k) * FROM dense_rows),
ex AS (SELECT set_id, k, generate_subscripts(x, 1) - 1 AS a, unnest(x) AS e FROM u)
SELECT p.set_id, p.k, p.a::INTEGER AS a, q.a::INTEGER AS b, p.e * q.e AS v
FROM ex p JOIN ex q ON p.set_id = q.set_id AND p.k = q.k"""

CHAIN_MATRIX_42_SQL = """
WITH n AS (SELECT n_rows AS n FROM systems WHERE system_id = 42),
g AS (SELECT unnest(range(n)) AS i, n FROM n)
SELECT i, i AS j, 2.0 AS v FROM g
UNION ALL SELECT i, i + 1, -1.0 FROM g WHERE i + 1 < n
UNION ALL SELECT i + 1, i, -1.0 FROM g WHERE i + 1 < n"""

PATH_ADJACENCY_42_SQL = """
WITH n AS (SELECT n_rows AS n FROM systems WHERE system_id = 42),
g AS (SELECT unnest(range(n)) AS i, n FROM n)
SELECT i, i + 1 AS j, 1.0 AS v FROM g WHERE i + 1 < n
UNION ALL SELECT i + 1, i, 1.0 FROM g WHERE i + 1 < n"""

ONES_42_SQL = "SELECT unnest(range(n_rows)) AS i, 1.0 AS v FROM systems WHERE system_id = 42"

SQUARES_MOD_7_42_SQL = """
SELECT i, ((i * i) % 7)::DOUBLE AS value FROM (SELECT unnest(range(n_rows)) AS i FROM systems WHERE system_id = 42)"""

MD5_RANDOM_ROWS_42_SQL = """
SELECT k, list_transform(range(8), lambda p: ('0x' || substr(md5('7:' || k || ':' || p), 1, 8))::UBIGINT / 4294967296.0)
       AS values
FROM (SELECT unnest(range(n_rows)) AS k FROM systems WHERE system_id = 42)"""

STENCIL_INPUTS = """
st AS (SELECT system_id, n_rows AS n FROM systems WHERE kind = 'stencil_1d' AND n_rows IS NOT NULL),
dv AS (SELECT DISTINCT ON (value_id) * FROM vector_entries WHERE v IS NOT NULL),
rid AS (SELECT system_id, min(vector_id) AS vector_id FROM vector_entries WHERE role = 'rhs' GROUP BY system_id),
xid AS (SELECT system_id, min(vector_id) AS vector_id FROM vector_entries WHERE role = 'x0' GROUP BY system_id),
grid AS (SELECT system_id, unnest(range(n)) AS i FROM st),
b AS (SELECT st.system_id, dv.i, sum(dv.v) AS b FROM dv JOIN rid USING (vector_id) JOIN st ON st.system_id = rid.system_id
      WHERE dv.i >= 0 AND dv.i < st.n GROUP BY ALL),
x AS (SELECT st.system_id, dv.i, sum(dv.v) AS x FROM dv JOIN xid USING (vector_id) JOIN st ON st.system_id = xid.system_id
      WHERE dv.i >= 0 AND dv.i < st.n GROUP BY ALL),
full_ AS (SELECT g.system_id, g.i, coalesce(b.b, 0.0) AS b, coalesce(x.x, 0.0) AS x
          FROM grid g LEFT JOIN b USING (system_id, i) LEFT JOIN x USING (system_id, i)),
nb AS (SELECT *, coalesce(lag(x) OVER w, 0.0) AS xp, coalesce(lead(x) OVER w, 0.0) AS xn
       FROM full_ WINDOW w AS (PARTITION BY system_id ORDER BY i))"""

STENCIL_SWEEP_SQL = _with(STENCIL_INPUTS) + "SELECT system_id, i, (b + xp + xn) / 2 + 0.0 AS x_new FROM nb"

STENCIL_RESIDUAL_SQL = _with(STENCIL_INPUTS) + """
SELECT system_id, sqrt(sum(pow(2 * x - xp - xn - b, 2))) AS residual FROM nb GROUP BY system_id"""

ENTRY_QUARANTINE_SQL = """
SELECT DISTINCT ON (e.entry_id) e.entry_id, e.system_id,
  CASE WHEN e.v IS NULL THEN 'null_value' WHEN isnan(e.v) OR isinf(e.v) THEN 'non_finite'
       WHEN e.i < 0 OR e.j < 0 THEN 'negative_index'
       WHEN e.i >= s.n_rows OR e.j >= s.n_cols THEN 'past_shape'
       WHEN s.system_id IS NULL THEN 'unknown_system' END AS reason
FROM matrix_entries e LEFT JOIN systems s USING (system_id)
WHERE e.v IS NULL OR isnan(e.v) OR isinf(e.v) OR e.i < 0 OR e.j < 0 OR e.i >= s.n_rows OR e.j >= s.n_cols
   OR s.system_id IS NULL"""

TILE_RULES_SQL = """
WITH s AS (SELECT * FROM systems WHERE kind = 'tiled'),
t AS (SELECT t.*, s.n_rows, s.n_cols, s.tile_rows, s.tile_cols FROM tiles t JOIN s USING (system_id)),
rk AS (SELECT system_id, count(*) AS v FROM (SELECT system_id, bi, bj FROM t GROUP BY ALL HAVING count(*) > 1)
       GROUP BY system_id),
per AS (SELECT system_id,
          sum(coalesce(len(list_filter(cells, lambda c: c.r < 0 OR c.c < 0 OR c.r >= tile_rows OR c.c >= tile_cols)), 0))
            AS cell_outside_tile,
          sum(coalesce(len(list_filter(cells, lambda c: c.v IS NULL)), 0)) AS null_cell_value,
          count(*) FILTER (WHERE cells IS NULL OR len(cells) = 0) AS empty_tile,
          count(*) FILTER (WHERE bi < 0 OR bj < 0 OR bi * tile_rows >= n_rows OR bj * tile_cols >= n_cols)
            AS tile_outside_shape
        FROM t GROUP BY system_id),
allr AS (
  SELECT system_id, 'repeated_key' AS rule, v AS violations FROM rk
  UNION ALL SELECT system_id, 'cell_outside_tile', cell_outside_tile FROM per
  UNION ALL SELECT system_id, 'null_cell_value', null_cell_value FROM per
  UNION ALL SELECT system_id, 'empty_tile', empty_tile FROM per
  UNION ALL SELECT system_id, 'tile_outside_shape', tile_outside_shape FROM per)
SELECT system_id, rule, violations::BIGINT AS violations FROM allr WHERE violations > 0"""

PARSED_MATRIX_LINES_SQL = """
WITH f AS (SELECT l.file_id, l.line_no, t.system_id, t.field_order, t.base,
                  regexp_extract_all(l.line, '[^ \\t\\r\\f]+') AS fs
           FROM file_lines l JOIN text_files t USING (file_id) WHERE t.content = 'matrix'),
p AS (SELECT *, CASE WHEN regexp_full_match(fs[1], '[+-]?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS a,
             CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS b,
             CASE WHEN regexp_full_match(fs[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(fs[3] AS DOUBLE) END AS v
      FROM f WHERE len(fs) = 3)
SELECT system_id, CASE WHEN field_order = 'col row' THEN b ELSE a END - base AS i,
       CASE WHEN field_order = 'col row' THEN a ELSE b END - base AS j, v, file_id, line_no
FROM p WHERE a IS NOT NULL AND b IS NOT NULL AND v IS NOT NULL"""

STREAM_HOURLY_STATS_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM matrix_entries)
SELECT system_id, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*) AS contributions, sum(v) AS value_sum,
       count(*) FILTER (WHERE epoch_us(arrived_ts) - epoch_us(ts) > 3600000000) AS late
FROM e GROUP BY ALL"""

STREAM_ROW_SUMS_SQL = _with(ASSEMBLED_CELLS) + """
SELECT system_id, i, sum(v) + 0.0 AS s FROM cells GROUP BY system_id, i"""

STREAM_LATE_ARRIVALS_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM matrix_entries),
l AS (SELECT *, epoch_us(arrived_ts) - epoch_us(ts) AS d FROM e WHERE epoch_us(arrived_ts) - epoch_us(ts) > 3600000000)
SELECT system_id, (DATE '1970-01-01' + (epoch_us(ts) // 86400000000)::INTEGER) AS day, count(*) AS late,
       max(d // 1000000)::BIGINT AS max_delay_s FROM l GROUP BY ALL"""

STREAM_VECTOR_SUMS_SQL = """
WITH d AS (SELECT DISTINCT ON (value_id) * FROM vector_entries WHERE v IS NOT NULL)
SELECT d.vector_id, d.i, sum(d.v) + 0.0 AS x FROM d LEFT JOIN systems s USING (system_id)
WHERE d.i >= 0 AND (s.n_rows IS NULL OR d.i < s.n_rows) GROUP BY d.vector_id, d.i"""

# job name -> the SQL stating its result with default parameters
BY_JOB = {
    "assemble_matrix_entries": ASSEMBLED_MATRIX_CELLS_SQL,
    "assemble_vectors": COMPLETE_VECTORS_SQL,
    "affine_vector": AFFINE_VECTORS_SQL,
    "scale_matrix": SCALED_CELLS_SQL,
    "drop_zero_entries": NONZERO_CELLS_SQL,
    "transpose_matrix": TRANSPOSED_CELLS_SQL,
    "tile_matrix": TILES_OF_CELLS_SQL,
    "untile_matrix": LATEST_TILE_CELLS_SQL,
    "group_matrix_columns": COLUMN_LISTS_SQL,
    "matrix_row_sums": ROW_SUMS_SQL,
    "vector_l2_norm": VECTOR_NORMS_SQL,
    "frobenius_norm": FROBENIUS_NORMS_SQL,
    "infer_matrix_shape": SEEN_SHAPES_SQL,
    "system_profile": SPARSITY_PROFILE_SQL,
    "symmetry_check": SYMMETRY_MISMATCHES_SQL,
    "diagonal_dominance_report": DIAGONAL_DOMINANCE_SQL,
    "top_rows_by_length": LONGEST_ROWS_SQL,
    "tile_round_trip_check": ROUND_TRIP_TILES_SQL,
    "vector_add": RHS_PLUS_X0_SQL,
    "matrix_add": SCALED_SUM_OF_SYSTEM_42_SQL,
    "sparse_matvec": SYSTEM_42_TIMES_VECTOR_4200_SQL,
    "matvec_all_x0": START_VECTOR_PRODUCTS_SQL,
    "residual_norm": START_RESIDUAL_NORMS_SQL,
    "embeddings_gram_matrix": EMBEDDING_GRAM_SQL,
    "dense_gram_matrix": DENSE_GRAM_SQL,
    "dense_weighted_column_sum": LABEL_WEIGHTED_SUMS_SQL,
    "dense_outer_products": ROW_OUTER_PRODUCTS_SQL,
    "entries_quarantine": ENTRY_QUARANTINE_SQL,
    "validate_tiles": TILE_RULES_SQL,
    "upsert_entries_into_matrix": ASSEMBLED_MATRIX_CELLS_SQL,
    "stream_assemble_matrix": ASSEMBLED_MATRIX_CELLS_SQL,
    "stream_assemble_vectors": STREAM_VECTOR_SUMS_SQL,
    "stream_hourly_ingest_stats": STREAM_HOURLY_STATS_SQL,
    "stream_row_sums": STREAM_ROW_SUMS_SQL,
    "stream_late_arrivals": STREAM_LATE_ARRIVALS_SQL,
}


def all_sql() -> dict[str, str]:
    return dict(BY_JOB)
