"""Jobs without reference SQL, checked by brute force on the sf0.001 and odd tables."""

import numpy as np
import pytest

from tablealg.plans import dense_jobs, matrix_jobs
from tablealg.sources import tables
from tablealg.streaming import ingest

from compare import rows_equal


def test_ridge_fit_matches_numpy(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {(r.set_id, r.a): r.w for r in dense_jobs.ridge_weights(spark, folder, 1.0).collect()}
    rows = tables.dense_rows(spark, folder).toPandas().drop_duplicates(["set_id", "k"])
    for set_id, grp in rows.groupby("set_id"):
        lens = grp["x"].map(len)
        counts = lens.value_counts()
        width = max(counts[counts == counts.max()].index)
        keep = grp[(lens == width) & grp["x"].map(lambda v: all(e is not None and e == e for e in v))
                   & grp["label"].notna()]
        x = np.array(keep["x"].tolist(), dtype=float)
        y = keep["label"].to_numpy(dtype=float)
        w = np.linalg.solve(x.T @ x + np.eye(width), x.T @ y)
        assert [got[(set_id, a)] for a in range(width)] == pytest.approx(list(w), rel=1e-7, abs=1e-9)


def test_stream_restart_does_not_double_count(spark, odd, tmp_path):
    out = str(tmp_path / "stream")
    first = ingest.stream_row_sums(spark, odd, out_dir=out).collect()
    again = ingest.stream_row_sums(spark, odd, out_dir=out).collect()
    assert rows_equal(first, again)[0]


def _assemble_pandas(df, id_col, keys):
    d = df[df["v"].notna()].drop_duplicates(id_col)
    return d.groupby(keys, as_index=False)["v"].sum()


@pytest.mark.parametrize("job", [matrix_jobs.affine_vector, matrix_jobs.vector_add])
def test_zeros_of_vectors_are_made_after_the_last_shuffle(spark, odd, job):
    plan = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_distinct_cells_are_sketched_per_system(spark, odd):
    plan = matrix_jobs.approx_distinct_cells(spark, odd)._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("entry_id" in line.split("functions=")[0] for line in sketches)
