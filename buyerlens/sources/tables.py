"""Read the job inputs from a folder of Parquet tables.

A source folder holds one Parquet dataset per input, named after the table:
``user_purchase.parquet``, ``movie_review_raw.parquet``,
``purchase_file_lines.parquet`` and ``review_labels.parquet``.  Each is read
with its declared schema, so a file whose types drift fails at the scan
instead of producing silently different results, and Catalyst prunes the
columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.schemas import INPUT_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(source_dir, name))


def purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "user_purchase")


def reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "movie_review_raw")


def purchase_file_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "purchase_file_lines")


def review_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "review_labels")
