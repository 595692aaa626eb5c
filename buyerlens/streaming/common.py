"""Shared pieces of the streaming jobs: file sources, triggers and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def stream_path(path: str) -> str:
    """A path pattern the file source accepts for both a folder and a single file.

    The streaming file source lists a folder; a dataset stored as one file is
    matched through a one-character glob on its own name.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files landing under ``path`` with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(path))


def with_trigger(writer: DataStreamWriter, interval: str | None = None) -> DataStreamWriter:
    """Drain the available input and stop (``interval=None``), or run every ``interval``."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_folder_sink(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch to its own folder.

    Batch ``n`` goes to ``<target>/batch=<n>`` with overwrite, so a replay of
    the same batch after a failure replaces its first attempt.  Reading
    ``target`` gives all batches (with a ``batch`` column from the folder
    names).
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")

    return write


def snapshot_sink(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for complete-mode results: keep the latest snapshot.

    Each batch writes the full result to ``<target>/batch=<n>``; readers use
    the highest committed batch (:func:`read_latest_snapshot`).
    """
    return batch_folder_sink(target)


def read_batches(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """All batch folders written by :func:`batch_folder_sink`, without the batch column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(target).drop("batch")


def read_latest_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The snapshot written by the highest batch id under ``target``."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(target)
    last = df.agg(F.max("batch").alias("b"))
    return df.join(last, df["batch"] == last["b"], "left_semi").drop("batch")
