"""Streaming review jobs: flags, IDF weights and TF-IDF vectors as reviews arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buyerlens.functions.text import has_text
from buyerlens.operators import text_features as TF
from buyerlens.schemas import MOVIE_REVIEW_RAW
from buyerlens.streaming.common import read_latest_snapshot, read_stream, snapshot_sink, with_trigger


def review_flag_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    schema: StructType = MOVIE_REVIEW_RAW,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
):
    """Append ``cid, positive_review`` for each arriving review row to ``table_path``.

    The file sink records committed files in its own log, so each row is
    written exactly once across restarts; readers of ``table_path`` see only
    committed files.  Returns the started query.
    """
    reviews = read_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    flags = reviews.select("cid", has_text("review_str").alias("positive_review"))
    writer = (
        flags.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return with_trigger(writer, interval).start()


def idf_weight_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    width: int = TF.DEFAULT_WIDTH,
    schema: StructType = MOVIE_REVIEW_RAW,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
):
    """Keep per-bucket document frequencies (and the document count) current.

    A streaming count per bucket holds the state; every batch writes the full
    ``width + 1``-row table as a snapshot.  Read the weights with
    :func:`read_idf_weights`.
    """
    reviews = read_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    counts = TF.bucket_hits(reviews, width).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_sink(out))
    )
    return with_trigger(writer, interval).start()


def read_idf_weights(spark: SparkSession, out: str, width: int = TF.DEFAULT_WIDTH) -> DataFrame:
    """The IDF table from the latest snapshot of :func:`idf_weight_stream`."""
    return TF.idf_from_counts(read_latest_snapshot(spark, out), width)


def tfidf_stream(
    spark: SparkSession,
    source: str,
    out: str,
    state: str,
    checkpoint: str,
    width: int = TF.DEFAULT_WIDTH,
    schema: StructType = MOVIE_REVIEW_RAW,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
):
    """Emit TF-IDF entries for arriving reviews, with weights refitted on all reviews so far.

    Each batch adds its document frequencies to the counts of the previous
    batch (a ``width + 1``-row table kept under ``state``, one version per
    batch), refits the weights and writes ``review_id, bucket, weight`` for
    its own reviews under ``out``.  Both writes are keyed by batch id, so a
    replayed batch recomputes from the same previous counts and replaces its
    own output.
    """
    reviews = read_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch_counts = TF.bucket_hits(batch, width).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
        if batch_id > 0:
            previous = session.read.parquet(f"{state}/batch={batch_id - 1}")
            batch_counts = (
                previous.unionByName(batch_counts).groupBy("bucket").agg(F.sum("n").cast("bigint").alias("n"))
            )
        batch_counts.write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
        counts = session.read.parquet(f"{state}/batch={batch_id}")
        weights = TF.idf_from_counts(counts, width)
        entries = TF.tfidf_entries(batch, width, weights=weights)
        entries.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (
        reviews.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
    )
    return with_trigger(writer, interval).start()

