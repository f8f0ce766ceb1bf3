"""Reading the service's input tables from a folder of parquet files.

Only the needed columns are selected so the parquet scan prunes the rest,
and filters written after ``read`` are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def systems(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "systems",
                      ["system_id", "name", "kind", "n_rows", "n_cols",
                       "tile_rows", "tile_cols"])


def matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_entries")


def vector_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_entries")


def tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tiles")


def dense_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dense_rows")


def solve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "solve_requests")


def text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_lines")
