"""Continuous assembly of contributions with Structured Streaming.

The contribution tables are read as file streams, and every contribution
counts once, however late or often it arrives.  A micro-batch takes all files
that have arrived since the last one, so its work grows with them and not with
their number.  ``foreachBatch`` leaves three tables in a job's folder:

* ``ids``   -- the ids of each micro-batch, by which later copies are left out;
* ``sums``  -- what the new contributions of each micro-batch add up to;
* ``table`` -- the sums of all micro-batches added up, which is the result.

Each is replaced when its micro-batch is repeated, so a restarted stream
neither loses nor double counts.  ``trigger(availableNow=True)`` processes
everything present and stops.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablealg.functions.numeric import positive_zero
from tablealg.sources import tables
from tablealg.workspace import finished_folders, is_folder, output_dir, path_exists

LATE_MICROS = 3600 * 1_000_000


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as a file stream, whether it is one file or a folder that files are added to."""
    folder = data_dir.rstrip("/")
    path = f"{folder}/{name}.parquet"
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_home(spark: SparkSession, job: str, data_dir: str, out_dir: str | None) -> str:
    """Output and checkpoint folder of a streaming job, one per input folder."""
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return f"{output_dir(spark, job)}/{tag}"


def run_to_table(rows: DataFrame, home: str, id_column: str, totals: dict[str, Column]) -> str:
    """Add up the stream ``rows`` until all available input is processed; the result table is ``home/table``.

    Rows with the same ``id_column`` count once.  ``totals`` are the aggregates
    by name, each over the column of that name and able to add up its own
    results; all other columns are the key.
    """
    target = f"{home}/table"
    keys = [c for c in rows.columns if c != id_column and c not in totals]

    def add_up(part: DataFrame) -> DataFrame:
        return part.groupBy(*keys).agg(*[total.alias(name) for name, total in totals.items()])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:09d}"

        def earlier(kind: str) -> list[str]:
            return [f for f in finished_folders(spark, f"{home}/{kind}") if f.rsplit("/", 1)[1] < name]

        new, known = batch.dropDuplicates([id_column]), earlier("ids")
        if known:
            seen = spark.read.parquet(*known).withColumnRenamed(id_column, "_seen")
            new = new.join(seen, F.col(id_column).eqNullSafe(F.col("_seen")), "left_anti")
        batch.select(id_column).write.mode("overwrite").parquet(f"{home}/ids/{name}")
        add_up(new).write.mode("overwrite").parquet(f"{home}/sums/{name}")
        before = earlier("sums")
        sums = spark.read.parquet(*before, f"{home}/sums/{name}")
        (add_up(sums) if before else sums).write.mode("overwrite").parquet(target)

    query = (rows.writeStream.option("checkpointLocation", f"{home}/progress")
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    return target


def _read_result(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The result table; empty if no micro-batch has been written yet."""
    return spark.read.parquet(target) if path_exists(spark, target) else spark.createDataFrame([], schema)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream(spark, data_dir, "matrix_entries")


def _delay() -> Column:
    """Microseconds from a contribution's creation to its arrival."""
    return F.unix_micros("arrived_ts") - F.unix_micros("ts")


def stream_assemble_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assembled cells from the contribution stream: ``system_id, i, j, v, contributions``."""
    home = stream_home(spark, "stream_assemble_matrix", data_dir, out_dir)
    cells = (_entries(spark, data_dir).where(F.col("v").isNotNull())
             .select("entry_id", "system_id", "i", "j", "v", F.lit(1).cast("bigint").alias("contributions")))
    target = run_to_table(cells, home, "entry_id", {"v": F.sum("v"), "contributions": F.sum("contributions")})
    res = _read_result(spark, target, "system_id bigint, i bigint, j bigint, v double, contributions bigint")
    return res.select("system_id", "i", "j", positive_zero(F.col("v")).alias("v"), "contributions")


def stream_assemble_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vector sums from the stream: ``vector_id, i, x`` for indices inside the system's size."""
    home = stream_home(spark, "stream_assemble_vectors", data_dir, out_dir)
    sizes = tables.systems(spark, data_dir).select("system_id", "n_rows")
    values = (_stream(spark, data_dir, "vector_entries").where(F.col("v").isNotNull())
              .join(sizes, "system_id", "left")
              .where((F.col("i") >= 0) & (F.col("n_rows").isNull() | (F.col("i") < F.col("n_rows"))))
              .select("value_id", "vector_id", "i", F.col("v").alias("x")))
    target = run_to_table(values, home, "value_id", {"x": F.sum("x")})
    res = _read_result(spark, target, "vector_id bigint, i bigint, x double")
    return res.select("vector_id", "i", positive_zero(F.col("x")).alias("x"))


def stream_hourly_ingest_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per system and UTC hour of creation: ``contributions, value_sum, late``."""
    home = stream_home(spark, "stream_hourly_ingest_stats", data_dir, out_dir)
    stats = _entries(spark, data_dir).select(
        "entry_id", "system_id", F.window("ts", "1 hour")["start"].alias("window_start"),
        F.lit(1).cast("bigint").alias("contributions"), F.col("v").alias("value_sum"),
        F.when(_delay() > LATE_MICROS, 1).otherwise(0).cast("bigint").alias("late"))
    target = run_to_table(stats, home, "entry_id", {c: F.sum(c) for c in ("contributions", "value_sum", "late")})
    return _read_result(spark, target, "system_id bigint, window_start timestamp, contributions bigint, "
                                       "value_sum double, late bigint")


def stream_row_sums(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row sums of every matrix from the stream: ``system_id, i, s``."""
    home = stream_home(spark, "stream_row_sums", data_dir, out_dir)
    values = (_entries(spark, data_dir).where(F.col("v").isNotNull())
              .select("entry_id", "system_id", "i", F.col("v").alias("s")))
    target = run_to_table(values, home, "entry_id", {"s": F.sum("s")})
    res = _read_result(spark, target, "system_id bigint, i bigint, s double")
    return res.select("system_id", "i", positive_zero(F.col("s")).alias("s"))


def stream_late_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per system and UTC day of creation: late contributions and the largest delay in seconds."""
    home = stream_home(spark, "stream_late_arrivals", data_dir, out_dir)
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    late = (_entries(spark, data_dir).where(_delay() > LATE_MICROS)
            .select("entry_id", "system_id", day.alias("day"), F.lit(1).cast("bigint").alias("late"),
                    F.floor(_delay() / F.lit(1_000_000)).cast("bigint").alias("max_delay_s")))
    target = run_to_table(late, home, "entry_id", {"late": F.sum("late"), "max_delay_s": F.max("max_delay_s")})
    return _read_result(spark, target, "system_id bigint, day date, late bigint, max_delay_s bigint")
