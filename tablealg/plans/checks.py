"""Data-quality reports on stored systems, tiles and contributions.

Each report is a set of grouped counts over the raw rows, unpivoted into
``(key, rule, violations)`` rows; only rules with violations appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablealg.functions.numeric import non_finite
from tablealg.plans import common
from tablealg.sources import tables
from tablealg.workspace import output_dir, write_table


def _unpivot(df: DataFrame, keys: list[str], rules: list[str]) -> DataFrame:
    long = df.unpivot(keys, rules, "rule", "violations")
    return long.where(F.col("violations") > 0).select(*keys, "rule", F.col("violations").cast("bigint"))


def validate_systems(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``system_id, rule, violations`` for every system with matrix contributions.

    Rules: redelivered, null_value, non_finite, out_of_shape, not_square,
    zero_diagonal, undeclared_shape.  The report is also written as a table.
    """
    entries = tables.matrix_entries(spark, data_dir)
    systems = tables.systems(spark, data_dir).select("system_id", "n_rows", "n_cols")
    per_id = (entries.groupBy("entry_id").agg(
        F.first("system_id").alias("system_id"), F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("v").isNull().cast("int")).alias("_null"),
        F.max(non_finite(F.col("v")).cast("int")).alias("_bad"),
        F.min(F.least("i", "j")).alias("_lo"), F.max("i").alias("_i"), F.max("j").alias("_j")))
    per_id = per_id.join(systems, "system_id", "left")
    past = (F.col("_lo") < 0) | (F.col("_i") >= F.col("n_rows")) | (F.col("_j") >= F.col("n_cols"))
    counts = per_id.groupBy("system_id").agg(
        F.sum(F.col("_copies") - 1).alias("redelivered"),
        F.sum("_null").alias("null_value"),
        F.sum("_bad").alias("non_finite"),
        F.count(F.when(F.coalesce(past, F.col("_lo") < 0), 1)).alias("out_of_shape"),
        F.max("_i").alias("_mi"), F.max("_j").alias("_mj"))
    cells = common.all_cells(spark, data_dir)
    s = counts.join(systems, "system_id", "left")
    rows = F.coalesce("n_rows", F.col("_mi") + 1)
    cols = F.coalesce("n_cols", F.col("_mj") + 1)
    s = s.withColumn("_n", rows).withColumn("not_square", F.when(rows != cols, 1).otherwise(0))
    diag = (cells.join(s.where(F.col("not_square") == 0).select("system_id", "_n"), "system_id")
            .where((F.col("i") == F.col("j")) & (F.col("v") != 0.0) & (F.col("i") >= 0) & (F.col("i") < F.col("_n")))
            .groupBy("system_id").agg(F.count(F.lit(1)).alias("_diag")))
    s = (s.join(diag, "system_id", "left")
         .withColumn("zero_diagonal", F.when(F.col("not_square") == 0, F.col("_n") - F.coalesce("_diag", F.lit(0)))
                     .otherwise(0))
         .withColumn("undeclared_shape", F.when(F.col("n_rows").isNull() | F.col("n_cols").isNull(), 1).otherwise(0)))
    rules = ["redelivered", "null_value", "non_finite", "out_of_shape", "not_square", "zero_diagonal",
             "undeclared_shape"]
    report = _unpivot(s.select("system_id", *[F.col(r).cast("bigint").alias(r) for r in rules]), ["system_id"], rules)
    return write_table(report, f"{output_dir(spark, 'validate_systems', out_dir)}/report")


def blocking_violations(report: DataFrame) -> DataFrame:
    """Systems a solve must refuse: violations other than the tolerated ones."""
    return (report.where(~F.col("rule").isin("redelivered", "null_value", "undeclared_shape"))
            .select("system_id").distinct())


def validate_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``system_id, rule, violations`` over the stored tiles of tiled systems, as stored."""
    systems = (tables.systems(spark, data_dir).where(F.col("kind") == "tiled")
               .select("system_id", "n_rows", "n_cols", "tile_rows", "tile_cols"))
    t = tables.tiles(spark, data_dir).join(systems, "system_id")
    keys = (t.groupBy("system_id", "bi", "bj").agg(F.count(F.lit(1)).alias("_rows"))
            .groupBy("system_id").agg(F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_key")))
    per_row = t.select(
        "system_id",
        (F.col("cells").isNull() | (F.size("cells") == 0)).alias("_empty"),
        ((F.col("bi") < 0) | (F.col("bj") < 0) | (F.col("bi") * F.col("tile_rows") >= F.col("n_rows"))
         | (F.col("bj") * F.col("tile_cols") >= F.col("n_cols"))).alias("_outside"),
        F.coalesce(F.size(F.filter("cells", lambda c: (c["r"] < 0) | (c["c"] < 0) | (c["r"] >= F.col("tile_rows"))
                                   | (c["c"] >= F.col("tile_cols")))), F.lit(0)).alias("_cell_out"),
        F.coalesce(F.size(F.filter("cells", lambda c: c["v"].isNull())), F.lit(0)).alias("_null"))
    rows = per_row.groupBy("system_id").agg(
        F.sum(F.greatest("_cell_out", F.lit(0))).alias("cell_outside_tile"),
        F.sum(F.greatest("_null", F.lit(0))).alias("null_cell_value"),
        F.count(F.when(F.col("_empty"), 1)).alias("empty_tile"),
        F.count(F.when(F.col("_outside"), 1)).alias("tile_outside_shape"))
    rules = ["repeated_key", "cell_outside_tile", "null_cell_value", "empty_tile", "tile_outside_shape"]
    s = keys.join(rows, "system_id", "full")
    return _unpivot(s.select("system_id", *[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r) for r in rules]),
                    ["system_id"], rules)


def entries_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``entry_id, system_id, reason`` of every unusable contribution (first failing rule).

    Writes ``quarantine`` (original columns plus reason) and ``clean`` (the rest).
    """
    entries = tables.matrix_entries(spark, data_dir)
    systems = tables.systems(spark, data_dir).select("system_id", "n_rows", "n_cols", F.lit(True).alias("_known"))
    e = entries.join(systems, "system_id", "left")
    reason = (F.when(F.col("v").isNull(), F.lit("null_value"))
              .when(non_finite(F.col("v")), F.lit("non_finite"))
              .when((F.col("i") < 0) | (F.col("j") < 0), F.lit("negative_index"))
              .when((F.col("i") >= F.col("n_rows")) | (F.col("j") >= F.col("n_cols")), F.lit("past_shape"))
              .when(F.col("_known").isNull(), F.lit("unknown_system")))
    tagged = e.withColumn("reason", reason).drop("n_rows", "n_cols", "_known")
    out = output_dir(spark, "entries_quarantine", out_dir)
    quarantined = tagged.where(F.col("reason").isNotNull()).dropDuplicates(["entry_id"])
    write_table(tagged.where(F.col("reason").isNull()).drop("reason"), f"{out}/clean")
    q = write_table(quarantined, f"{out}/quarantine")
    return q.select("entry_id", "system_id", "reason")
