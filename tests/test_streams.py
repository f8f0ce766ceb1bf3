"""Streams whose input arrives in many files, in parts and more than once."""

import glob
import os

import pytest

from tablealg.sources import tables
from tablealg.streaming import ingest

from compare import rows_equal

STREAMS = {
    "stream_row_sums": ("matrix_entries", "entry_id"),
    "stream_hourly_ingest_stats": ("matrix_entries", "entry_id"),
    "stream_late_arrivals": ("matrix_entries", "entry_id"),
    "stream_assemble_matrix": ("matrix_entries", "entry_id"),
    "stream_assemble_vectors": ("vector_entries", "value_id"),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_files_that_arrive_together_are_one_micro_batch(spark, odd, tmp_path, name):
    table, key = STREAMS[name]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = tables.read_table(spark, odd, table).cache()
    tables.systems(spark, odd).write.parquet(f"{source}/systems.parquet")
    early = rows.where(f"{key} % 3 > 0")
    early.repartition(3).write.parquet(f"{source}/{table}.parquet")
    stream = getattr(ingest, name)
    stream(spark, source, out_dir=out).count()
    rows.where(f"{key} % 3 = 0").unionByName(early.limit(40)).repartition(3).write.mode("append").parquet(f"{source}/{table}.parquet")
    got = stream(spark, source, out_dir=out).collect()
    assert len(glob.glob(os.path.join(out, "*", "commits", "[0-9]*"))) == 2
    ok, why = rows_equal(got, stream(spark, odd, out_dir=str(tmp_path / "whole")).collect())
    assert got and ok, why
