"""Batches and streams that arrive in parts, and requests that resume each other."""

import os

from pyspark.sql import functions as F

from tablealg.functions.grid import index_grid
from tablealg.functions.numeric import format_number
from tablealg.operators.assemble import assemble_matrix
from tablealg.plans import reports
from tablealg.plans.upserts import AppliedContributions
from tablealg.sources import tables
from tablealg.streaming.ingest import stream_assemble_matrix

from compare import rows_equal

CONTRIBUTION = "entry_id bigint, system_id bigint, i bigint, j bigint, v double, batch string"


def test_a_day_that_arrives_in_two_parts_counts_in_full(spark, tmp_path):
    store = AppliedContributions(spark, str(tmp_path / "store"))
    store.merge(spark.createDataFrame([(1, 7, 0, 0, 2.0, "d1")], CONTRIBUTION))
    assert [tuple(r) for r in store.cells().collect()] == [(7, 0, 0, 2.0, 1)]
    store.merge(spark.createDataFrame([(1, 7, 0, 0, 2.0, "d1"), (2, 7, 0, 0, 0.5, "d1")], CONTRIBUTION))
    assert [tuple(r) for r in store.cells().collect()] == [(7, 0, 0, 2.5, 2)]


def test_stream_of_a_folder_survives_redelivery_and_restart(spark, odd, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    table = os.path.join(source, "matrix_entries.parquet")
    entries = tables.matrix_entries(spark, odd).cache()
    early = entries.where("entry_id % 2 = 0")
    early.repartition(2).write.parquet(table)
    stream_assemble_matrix(spark, source, out_dir=out).count()
    entries.where("entry_id % 2 = 1").unionByName(early.limit(50)).repartition(2).write.mode("append").parquet(table)
    got = stream_assemble_matrix(spark, source, out_dir=out)
    columns = ["system_id", "i", "j", "v", "contributions"]
    assert rows_equal(got.select(*columns).collect(), assemble_matrix(entries).select(*columns).collect())[0]


def test_index_grid_is_spread_over_partitions(spark):
    grid = index_grid(spark.createDataFrame([(1, 640)], "k int, n bigint"), ["k"], chunk=10)
    assert grid.groupBy(F.spark_partition_id()).count().count() > 1
    assert grid.agg(F.count("*"), F.sum("i")).first() == (640, 640 * 639 // 2)


def test_numbers_print_without_exponent(spark):
    values = {1e19: "10000000000000000000", 1e-7: "0.0000001", -2.5e-5: "-0.000025", 12345678.5: "12345678.5", 3.0: "3",
              -1.5e22: "-15000000000000000000000", 0.1: "0.1"}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", format_number(F.col("v")).alias("s")).collect()
    assert {r.v: r.s for r in rows} == values


def _write_requests(spark, like, folder, requests):
    """A folder of tables with one 2x2 system and the given requests (id, resumed request, sweeps, rhs)."""
    rows = {
        "systems": [{"system_id": 1, "name": "s", "kind": "banded", "n_rows": 2, "n_cols": 2}],
        "matrix_entries": [{"entry_id": k, "system_id": 1, "i": i, "j": j, "v": v, "source": "a"}
                           for k, (i, j, v) in enumerate([(0, 0, 4.0), (0, 1, 1.0), (1, 0, 1.0), (1, 1, 4.0)])],
        "vector_entries": [{"value_id": 1, "vector_id": 9, "system_id": 1, "role": "rhs", "i": 0, "v": 8.0}],
        "solve_requests": [{"request_id": r, "resume_of": before, "max_iters": n, "rhs_vector_id": rhs, "system_id": 1,
                            "strategy": "shuffle", "stop": "fixed"} for r, before, n, rhs in requests],
        "tiles": [], "text_files": [], "file_lines": []}
    for name, values in rows.items():
        schema = spark.read.parquet(os.path.join(like, f"{name}.parquet")).schema
        data = [tuple(v.get(f.name) for f in schema) for v in values]
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_products_of_stored_columns_and_rows(spark, tmp_path):
    rows = [(1, "a", 0, [1.0, 2.0]), (1, "a", 0, [1.0, 2.0]), (1, "a", 1, [3.0, 4.0]), (1, "a", 2, [9.0]), (1, "b", 0, [5.0]),
            (1, "b", 1, [6.0]), (1, "b", 7, [8.0]), (2, "a", 0, [1.0])]
    spark.createDataFrame(rows, "product_id bigint, side string, k bigint, x array<double>").write.parquet(
        str(tmp_path / "dense_demo_inputs.parquet"))
    got = sorted(tuple(r) for r in reports.multiply_dense_products(spark, str(tmp_path)).collect())
    assert got == [(1, 0, 0, 23.0), (1, 1, 0, 34.0)]
