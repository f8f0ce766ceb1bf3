"""Batch merges are idempotent and equal a one-shot assembly."""

from pyspark.sql import functions as F

from tablealg.operators.assemble import assemble_matrix
from tablealg.plans.upserts import AppliedContributions, merge_latest_tiles, upsert_entries_into_matrix
from tablealg.sources import tables

from compare import rows_equal

COLS = ["system_id", "i", "j", "v", "contributions"]


def test_upsert_equals_assembly_and_replays_change_nothing(spark, odd, tmp_path):
    out = str(tmp_path / "store")
    first = upsert_entries_into_matrix(spark, odd, out_dir=out).select(*COLS).collect()
    want = assemble_matrix(tables.matrix_entries(spark, odd)).select(*COLS).collect()
    assert rows_equal(first, want)[0]
    again = upsert_entries_into_matrix(spark, odd, out_dir=out).select(*COLS).collect()
    assert rows_equal(again, want)[0]


def test_batches_one_at_a_time_and_redelivered_later(spark, tmp_path):
    store = AppliedContributions(spark, str(tmp_path / "one"))
    schema = "entry_id bigint, system_id bigint, i bigint, j bigint, v double, batch string"
    day1 = spark.createDataFrame([(1, 7, 0, 0, 2.0, "d1"), (2, 7, 0, 0, 0.5, "d1"), (3, 7, 1, 0, None, "d1")], schema)
    # entry 2 is redelivered in a later batch, entry 4 is new
    day2 = spark.createDataFrame([(2, 7, 0, 0, 0.5, "d2"), (4, 7, 1, 1, -1.0, "d2")], schema)
    store.merge(day1)
    store.merge(day2)
    store.merge(day1)
    got = sorted(tuple(r) for r in store.cells().collect())
    assert got == [(7, 0, 0, 2.5, 2), (7, 1, 1, -1.0, 1)]


def test_merge_latest_tiles_keeps_latest_write(spark, odd, tmp_path):
    out = str(tmp_path / "tiles")
    got = merge_latest_tiles(spark, odd, out_dir=out)
    t = tables.tiles(spark, odd)
    newest = t.groupBy("system_id", "bi", "bj").agg(F.max("written_ts").alias("written_ts"))
    assert got.count() == newest.count()
    joined = got.join(newest, ["system_id", "bi", "bj", "written_ts"])
    assert joined.count() == newest.count()
    again = merge_latest_tiles(spark, odd, out_dir=out)
    assert again.count() == newest.count()
