"""Streaming per-customer behaviour metrics from two arriving tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.operators.metrics import AMOUNT_TYPE, apply_fanout
from buyerlens.schemas import MOVIE_REVIEW_RAW, USER_PURCHASE
from buyerlens.streaming.common import batch_folder_sink, read_stream, with_trigger


def customer_metric_stream(
    spark: SparkSession,
    purchase_source: str,
    review_source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
):
    """Maintain raw per-customer totals while purchases and reviews arrive.

    Both streams are mapped to one shape (customer, amount, line, review,
    positive) and unioned, so one streaming aggregation keyed by customer
    keeps S, P, R and R+ in the state store; the checkpoint lets the job
    resume after a stop.  In update mode each micro-batch emits only the
    customers it changed, with their new totals, into a folder named after
    the batch id: the output grows with the batch, not with the number of
    customers, and a replayed batch replaces its own folder.
    :func:`read_customer_metrics` takes each customer's latest totals.
    """
    purchases = read_stream(spark, purchase_source, USER_PURCHASE, max_files_per_trigger=max_files_per_trigger)
    reviews = read_stream(spark, review_source, MOVIE_REVIEW_RAW, max_files_per_trigger=max_files_per_trigger)
    p = purchases.select(
        "customer_id",
        (F.col("quantity") * F.col("unit_price")).cast(AMOUNT_TYPE).alias("amount"),
        F.lit(1).alias("line"),
        F.lit(0).alias("review"),
        F.lit(0).alias("positive"),
    )
    r = reviews.select(
        F.col("cid").alias("customer_id"),
        F.lit(None).cast(AMOUNT_TYPE).alias("amount"),
        F.lit(0).alias("line"),
        F.lit(1).alias("review"),
        F.col("review_str").isNotNull().cast("int").alias("positive"),
    )
    totals = (
        p.unionByName(r)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("amount").cast(AMOUNT_TYPE).alias("amount_spent"),
            F.sum("line").cast("bigint").alias("num_lines"),
            F.sum("review").cast("bigint").alias("num_reviews"),
            F.sum("positive").cast("bigint").alias("num_positive_reviews"),
        )
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_sink(out))
    )
    return with_trigger(writer, interval).start()


TOTAL_COLUMNS = ("amount_spent", "num_lines", "num_reviews", "num_positive_reviews")


def latest_totals(spark: SparkSession, out: str, compacted: str | None = None) -> DataFrame:
    """Each customer's totals from the last batch that changed them.

    With ``compacted``, the folder that :func:`compact_changes` keeps, only changes after the
    last compaction are read from ``out``.
    """
    return _latest(spark, spark.read.parquet(out), compacted, last_compaction(spark, compacted) if compacted else None)


def _latest(spark: SparkSession, changes: DataFrame, compacted: str | None, last: tuple[int, str] | None) -> DataFrame:
    if last:
        # Batches are folders, so those before the compaction are not even opened.
        changes = changes.where(F.col("batch") > last[0])
        changes = changes.unionByName(spark.read.parquet(f"{compacted}/{last[1]}").withColumn("batch", F.lit(last[0])))
    latest = changes.groupBy("customer_id").agg(F.max_by(F.struct(*TOTAL_COLUMNS), F.col("batch")).alias("t"))
    return latest.select("customer_id", *[F.col(f"t.{c}").alias(c) for c in TOTAL_COLUMNS])


def last_compaction(spark: SparkSession, compacted: str) -> tuple[int, str] | None:
    """The last batch that a finished compaction holds, and the name of its folder."""
    try:
        row = spark.read.parquet(f"{compacted}/finished").agg(F.max(F.struct("batch", "folder")).alias("x")).first()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return None
    return (row.x.batch, row.x.folder) if row.x else None


def finished_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The last batch that a stream has finished, by the marks in its checkpoint folder."""
    marks = spark.read.format("binaryFile").load(f"{checkpoint}/commits")
    return marks.agg(F.max(F.regexp_extract("path", r"(\d+)$", 1).try_cast("int"))).first()[0]


def compact_changes(spark: SparkSession, out: str, checkpoint: str, compacted: str) -> bool:
    """Put the changes in ``out`` together to one row per customer; False if there are no new ones.

    Each compaction starts from the one before and reads only later batches that the stream has
    finished.  It writes a folder of its own below ``compacted`` and then one mark that names it.
    Readers follow the marks, so after a stop half-way they still use the compaction before, and
    nothing is lost or counted twice.  The stream may run on meanwhile.
    """
    last, batch = last_compaction(spark, compacted), finished_batch(spark, checkpoint)
    if batch is None or last and last[0] >= batch:
        return False
    totals = _latest(spark, spark.read.parquet(out).where(F.col("batch") <= batch), compacted, last)
    folder = f"totals-{uuid.uuid4().hex[:12]}"
    totals.write.parquet(f"{compacted}/{folder}")
    mark = spark.createDataFrame([(batch, folder)], "batch int, folder string")
    mark.coalesce(1).write.mode("append").parquet(f"{compacted}/finished")
    return True


def compact_totals(spark: SparkSession, out: str, target: str) -> DataFrame:
    """Write each customer's latest totals from the changelog ``out`` to ``target``.

    The changelog grows by one folder per micro-batch; a periodic compaction
    gives readers a table of one row per customer.  ``target`` must be a new
    folder (the changelog is only read).
    """
    latest_totals(spark, out).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def read_customer_metrics(spark: SparkSession, out: str, compacted: str | None = None) -> DataFrame:
    """The behaviour metrics from the latest totals (customers on both sides)."""
    totals = latest_totals(spark, out, compacted)
    return apply_fanout(totals.where((F.col("num_lines") > 0) & (F.col("num_reviews") > 0)))
