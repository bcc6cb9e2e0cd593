"""Readers for the input tables, each with an explicit schema.

An explicit schema keeps scans free of inference passes and lets Catalyst
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table (``<dir>/<name>.parquet``)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_staged_headers(spark: SparkSession, path: str) -> DataFrame:
    """Every staged header row, unchanged, with its run_date."""
    return spark.read.schema(schemas.STAGED_HEADERS).parquet(path)


def read_staged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every staged line row, unchanged, with its run_date."""
    return spark.read.schema(schemas.STAGED_LINES).parquet(path)


def read_order_batches(spark: SparkSession, path: str) -> DataFrame:
    """Stored order-service responses, one row per stored copy."""
    return spark.read.schema(schemas.ORDER_BATCHES).parquet(path)


def read_run_history(spark: SparkSession, path: str) -> DataFrame:
    """Scheduler run attempts of the daily job."""
    return spark.read.schema(schemas.RUN_HISTORY).parquet(path)


def staged_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staged_headers(spark, table_path(tables_dir, "staged_orders"))


def staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staged_lines(spark, table_path(tables_dir, "staged_items"))


def order_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_order_batches(spark, table_path(tables_dir, "order_batches"))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_run_history(spark, table_path(tables_dir, "run_history"))


def bronze_headers(staged: DataFrame) -> DataFrame:
    """Bronze header table: the staged rows unchanged, without run_date."""
    return staged.drop("run_date")


def bronze_lines(staged: DataFrame) -> DataFrame:
    """Bronze line table: the staged rows unchanged, without run_date."""
    return staged.drop("run_date")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table, or an empty one where the path does not exist yet; other errors fail the job."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
