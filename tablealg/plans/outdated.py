"""Finding solves whose input has changed since they ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablealg.sources import tables

#: DuckDB SQL for ``outdated_solves_report``.
OUTDATED_SOLVES_SQL = """
WITH runs AS (
    SELECT r.*, h.run_ts FROM solve_requests r
    JOIN (SELECT request_id, max(run_ts) AS run_ts FROM solve_history GROUP BY request_id) h USING (request_id)),
counts AS (
    SELECT request_id, run_ts,
        (SELECT count(DISTINCT entry_id) FROM matrix_entries e
            WHERE e.system_id = runs.system_id AND v IS NOT NULL AND arrived_ts > run_ts) AS new_entries,
        (SELECT count(DISTINCT value_id) FROM vector_entries e
            WHERE (e.vector_id = rhs_vector_id OR e.vector_id = x0_vector_id) AND v IS NOT NULL AND ts > run_ts) AS new_values,
        (SELECT count(DISTINCT (bi, bj)) FROM tiles t WHERE t.system_id = runs.system_id AND written_ts > run_ts) AS new_tiles,
        (SELECT count(*) FROM text_files f
            WHERE f.system_id = runs.system_id AND content = 'matrix' AND written_ts > run_ts) AS new_files
    FROM runs)
SELECT *, new_entries + new_values + new_tiles + new_files > 0 AS outdated FROM counts
"""

COUNTS = ["new_entries", "new_values", "new_tiles", "new_files"]


def count_later(runs: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``request_id, what, n``: arrivals of the same ``what`` and ``key`` later than each run.

    Both tables have ``what, key, ts``.  Arrivals are counted by hour before
    hours are put in order, and only within an hour one by one, so a system
    with most of the data is spread over its hours.
    """
    none = F.lit(None).cast("bigint")
    events = (arrivals.select("what", "key", "ts", none.alias("request_id"))
              .unionByName(runs.select("what", "key", "ts", "request_id")).withColumn("hour", F.date_trunc("hour", "ts")))
    is_arrival = F.col("request_id").isNull().cast("bigint")
    # runs come before arrivals of the same moment, which are not later
    within = Window.partitionBy("what", "key", "hour").orderBy(F.desc("ts"), is_arrival)
    after = Window.partitionBy("what", "key").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = (events.groupBy("what", "key", "hour").agg(F.sum(is_arrival).alias("n"))
             .select("what", "key", "hour", F.coalesce(F.sum("n").over(after), F.lit(0)).alias("n_after")))
    return (events.withColumn("n_within", F.sum(is_arrival).over(within)).where("request_id is not null")
            .join(hours, ["what", "key", "hour"]).select("request_id", "what", (F.col("n_within") + F.col("n_after")).alias("n")))


def outdated_solves_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged request, the data that came in after its latest run.

    ``request_id, run_ts, new_entries, new_values, new_tiles, new_files,
    outdated``: matrix contributions, values of its two vectors, tiles and
    matrix files, each once however often it was delivered.
    """
    log = tables.read_table(spark, data_dir, "solve_history", ["request_id", "run_ts"])
    latest = (tables.solve_requests(spark, data_dir).select("request_id", "system_id", "rhs_vector_id", "x0_vector_id")
              .join(log.groupBy("request_id").agg(F.max("run_ts").alias("run_ts")), "request_id"))

    def arrived(rows: DataFrame, what: str, key: str, ids: list[str], ts: str) -> DataFrame:
        return rows.groupBy(F.col(key).alias("key"), *ids).agg(F.max(ts).alias("ts")).select(F.lit(what).alias("what"), "key", "ts")

    matrices, vectors = tables.matrix_entries(spark, data_dir), tables.vector_entries(spark, data_dir)
    files = tables.text_files(spark, data_dir).where("content = 'matrix'")
    arrivals = (arrived(matrices.where("v is not null"), "new_entries", "system_id", ["entry_id"], "arrived_ts")
                .unionByName(arrived(vectors.where("v is not null"), "new_values", "vector_id", ["value_id"], "ts"))
                .unionByName(arrived(tables.tiles(spark, data_dir), "new_tiles", "system_id", ["bi", "bj"], "written_ts"))
                .unionByName(arrived(files, "new_files", "system_id", ["file_id"], "written_ts")))
    sources = [F.struct(F.lit(what).alias("what"), F.col(key).alias("key")) for what, key in (
        ("new_entries", "system_id"), ("new_tiles", "system_id"), ("new_files", "system_id"),
        ("new_values", "rhs_vector_id"), ("new_values", "x0_vector_id"))]
    runs = (latest.select("request_id", F.col("run_ts").alias("ts"), F.explode(F.array_distinct(F.array(*sources))).alias("s"))
            .select("request_id", "ts", "s.*").where("key is not null"))
    found = count_later(runs, arrivals).groupBy("request_id").agg(
        *[F.sum(F.when(F.col("what") == what, F.col("n"))).alias(what) for what in COUNTS])
    counts = latest.select("request_id", "run_ts").join(found, "request_id", "left").fillna(0, COUNTS)
    return counts.withColumn("outdated", F.greatest(*COUNTS) > 0)
