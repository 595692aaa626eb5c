"""Streaming purchase ingestion: de-duplicate, type, validate, quarantine, aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buyerlens.operators import validation as V
from buyerlens.schemas import PURCHASE_FILE_LINES
from buyerlens.session import checkpointed
from buyerlens.streaming.common import read_stream, snapshot_sink, with_trigger

LINE_KEY = ("file_name", "line_number")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop re-delivered lines: keep the first delivery of each (file_name, line_number).

    Every key is remembered for good, so a line is known again however late it returns and an
    old first delivery is kept.  The state grows with the number of lines; keep it in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``) for large inputs.
    """
    return lines.dropDuplicates(list(LINE_KEY))


def purchase_ingest_stream(
    spark: SparkSession,
    source: str,
    typed_path: str,
    quarantine_path: str,
    checkpoint: str,
    schema: StructType = PURCHASE_FILE_LINES,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
):
    """Ingest landed purchase lines into the typed table and the quarantine.

    Each micro-batch splits its distinct lines into valid typed rows and
    quarantined rows with reasons, and writes both under folders named after
    the batch id, so a batch replayed after a failure replaces its own output
    and nothing is lost or doubled across restarts.
    """
    lines = distinct_lines(read_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        # Where deliveries of a line differ, a second run of the batch may keep another one.
        batch = checkpointed(batch)
        V.typed_valid_lines(batch).write.mode("overwrite").parquet(f"{typed_path}/batch={batch_id}")
        V.quarantined_lines(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
    )
    return with_trigger(writer, interval).start()


def daily_amount_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    allowed_lateness_days: int = 3,
    schema: StructType = PURCHASE_FILE_LINES,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
):
    """Daily purchase amount by invoice day from the distinct, valid landed lines.

    A line is late when its invoice date is more than ``allowed_lateness_days``
    before the date of the file that delivered it.  Late lines are left out of
    ``amount`` and ``lines`` but counted in ``late_lines``, so nothing is lost
    silently.  The per-day state is small (one row per day); every batch
    writes the full table as a snapshot.
    """
    lines = distinct_lines(read_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger))
    typed = V.typed_valid_lines(lines, keep=("file_name", "line_number", "file_date"))
    day = F.to_date("invoice_date")
    late = F.datediff(F.col("file_date"), day) > allowed_lateness_days
    daily = (
        typed.where(day.isNotNull())
        .withColumn("invoice_day", day)
        .withColumn("late", late)
        .groupBy("invoice_day")
        .agg(
            F.sum(F.when(~F.col("late"), F.col("quantity") * F.col("unit_price"))).cast("decimal(38,3)").alias("amount"),
            F.count_if(~F.col("late")).alias("lines"),
            F.count_if(F.col("late")).alias("late_lines"),
        )
    )
    writer = (
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_sink(out))
    )
    return with_trigger(writer, interval).start()
