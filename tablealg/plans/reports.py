"""Reports on the logged sweeps of earlier solver runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.functions.numeric import is_finite
from tablealg.sources.tables import read_table, solve_requests, systems

HISTORY_REPORT_SQL = """
WITH rows AS (
    SELECT DISTINCT h.request_id, iteration, residual
    FROM solve_history h JOIN (SELECT request_id, max(run_ts) AS run_ts FROM solve_history GROUP BY request_id) l
        ON h.request_id = l.request_id AND h.run_ts = l.run_ts),
ends AS (
    SELECT request_id, max(iteration) AS sweeps,
        min(CASE WHEN residual IS NOT NULL THEN iteration END) AS a,
        max(CASE WHEN residual IS NOT NULL THEN iteration END) AS z
    FROM rows GROUP BY request_id)
SELECT e.request_id, e.sweeps, f.residual AS first_residual, l.residual AS last_residual,
    CASE WHEN z > a AND f.residual > 0 AND l.residual >= 0 AND isfinite(f.residual) AND isfinite(l.residual)
        THEN pow(l.residual / f.residual, 1.0 / (z - a)) END AS rate
FROM ends e LEFT JOIN rows f ON f.request_id = e.request_id AND f.iteration = e.a
    LEFT JOIN rows l ON l.request_id = e.request_id AND l.iteration = e.z
"""


def solve_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweeps, first and last residual and mean factor per sweep of each request's latest logged run.

    ``request_id, sweeps, first_residual, last_residual, rate``; the rate is
    null where fewer than two finite residuals tell it.
    """
    log = read_table(spark, data_dir, "solve_history", ["request_id", "run_ts", "iteration", "residual"])
    latest = log.groupBy("request_id").agg(F.max("run_ts").alias("run_ts"))
    known = F.when(F.col("residual").isNotNull(), F.struct("iteration", "residual"))
    ends = (log.join(latest, ["request_id", "run_ts"]).groupBy("request_id")
            .agg(F.max("iteration").alias("sweeps"), F.min(known).alias("a"), F.max(known).alias("z")))
    first, last, apart = F.col("a.residual"), F.col("z.residual"), F.col("z.iteration") - F.col("a.iteration")
    usable = (apart > 0) & is_finite(first) & is_finite(last) & (first > 0) & (last >= 0)
    return ends.select("request_id", "sweeps", first.alias("first_residual"), last.alias("last_residual"),
                       F.when(usable, F.pow(last / first, 1 / apart)).alias("rate"))


def solver_speed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds per sweep of each strategy by system size, and relative to the shuffle strategy.

    ``strategy, size_class, runs, s_per_sweep, vs_shuffle``.  ``size_class`` is
    the power of ten at or below the system's rows, null if these are unknown.
    """
    log = read_table(spark, data_dir, "solve_history", ["request_id", "run_ts", "iteration", "elapsed_s"])
    runs = (log.where("elapsed_s is not null").groupBy("request_id", "run_ts")
            .agg(F.max(F.struct("iteration", "elapsed_s")).alias("end")))
    rows = F.col("n_rows")
    size = F.when(rows >= 1, F.rpad(F.lit("1"), F.length(rows.cast("string")), "0").cast("bigint"))
    speed = (runs.join(solve_requests(spark, data_dir).select("request_id", "system_id", "strategy"), "request_id")
             .join(systems(spark, data_dir).select("system_id", size.alias("size_class")), "system_id")
             .groupBy("strategy", "size_class")
             .agg(F.count("*").alias("runs"), F.try_divide(F.sum("end.elapsed_s"), F.sum("end.iteration")).alias("s_per_sweep")))
    shuffle = speed.where("strategy = 'shuffle'").select(F.col("size_class").alias("size"), F.col("s_per_sweep").alias("base"))
    return (speed.join(shuffle, F.col("size_class").eqNullSafe(F.col("size")), "left")
            .select("strategy", "size_class", "runs", "s_per_sweep", F.try_divide("s_per_sweep", "base").alias("vs_shuffle")))


def multiply_dense_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """``product_id, i, j, v``: products A·B of stored columns of A and rows of B.

    Repeated rows count once.  Each side is as long as most of its vectors;
    others, and vectors with a null, are left out, as is a ``k`` known on one
    side only.  A side without vectors gives no product.
    """
    key = ["product_id", "side"]
    rows = (read_table(spark, data_dir, "dense_demo_inputs").groupBy(*key, "k").agg(F.first("x").alias("x"))
            .withColumn("n", F.size("x")))
    sizes = (rows.groupBy(*key, "n").agg(F.count("*").alias("rows"))
             .groupBy(*key).agg(F.max(F.struct("rows", "n"))["n"].alias("n")))
    kept = rows.join(sizes, [*key, "n"]).where(~F.exists("x", lambda v: v.isNull()))
    a = kept.where("side = 'a'").select("product_id", "k", F.posexplode("x").alias("i", "va"))
    b = kept.where("side = 'b'").select("product_id", "k", F.posexplode("x").alias("j", "vb"))
    sums = a.join(b, ["product_id", "k"]).groupBy("product_id", "i", "j").agg(F.sum(F.col("va") * F.col("vb")).alias("v"))
    shape = (kept.groupBy("product_id").agg(F.max(F.when(F.col("side") == "a", F.col("n"))).alias("h"),
                                            F.max(F.when(F.col("side") == "b", F.col("n"))).alias("w"))
             .where("h > 0 and w > 0"))
    cells = (shape.select("product_id", "w", F.explode(F.sequence(F.lit(0), F.col("h") - 1)).alias("i"))
             .select("product_id", "i", F.explode(F.sequence(F.lit(0), F.col("w") - 1)).alias("j")))
    return cells.join(sums, ["product_id", "i", "j"], "left").select("product_id", "i", "j", F.coalesce("v", F.lit(0.0)).alias("v"))
