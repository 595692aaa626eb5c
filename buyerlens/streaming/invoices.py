"""Invoices put together from purchase lines as they arrive, and alerts on unusual ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from buyerlens.operators import validation as V
from buyerlens.operators.metrics import AMOUNT_TYPE
from buyerlens.schemas import PURCHASE_COLUMNS, PURCHASE_FILE_LINES
from buyerlens.streaming.common import batch_folder_sink, read_stream, with_trigger

INVOICE = ("customer_id", "invoice_number")


def invoice_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    schema: StructType = PURCHASE_FILE_LINES,
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
):
    """Keep the date and amount of every invoice current while its lines arrive.

    A line that is delivered again counts once; a delivery that differs in any field is a line
    of its own.  Each batch writes the invoices that it changed, with their new values, to a
    folder named after the batch, so a batch that is repeated after a stop replaces its own output.
    """
    lines = read_stream(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    lines = lines.dropDuplicates(["file_name", "line_number", *PURCHASE_COLUMNS])
    amount = F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast(AMOUNT_TYPE)
    typed = V.typed_valid_lines(lines).where("customer_id is not null and invoice_number is not null and invoice_date is not null")
    invoices = typed.groupBy(*INVOICE).agg(F.min("invoice_date").alias("invoice_date"), amount.alias("amount"))
    writer = invoices.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return with_trigger(writer.foreachBatch(batch_folder_sink(out)), interval).start()


def with_alerts(invoices: DataFrame, times: int = 3, min_invoices: int = 3) -> DataFrame:
    """Add each customer's earlier invoices, their amount, and whether an invoice is ``unusual``.

    It is if it is worth more than ``times`` the mean of at least ``min_invoices`` earlier ones.
    Invoices without a positive amount, such as returns, are not among the earlier ones.  Totals of
    earlier days come from one row per customer and day, so only the invoices of one day are
    put in order together, however many a customer has.
    """
    positive = F.col("amount") > 0
    invoices = invoices.withColumn("day", F.to_date("invoice_date"))
    days = invoices.groupBy("customer_id", "day").agg(
        F.count_if(positive).alias("n"), F.sum(F.when(positive, F.col("amount"))).alias("sum")
    )
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "day", F.sum("n").over(before).alias("n"), F.sum("sum").over(before).alias("sum"))
    # The running values of a day include invoices of the same minute, which are not earlier.
    so_far, same_time = Window.partitionBy("customer_id", "day").orderBy("invoice_date"), Window.partitionBy("customer_id", "day", "invoice_date")

    def earlier(value, total: str):
        value = F.when(positive, value).otherwise(0)
        return F.coalesce(F.col(total), F.lit(0)) + F.sum(value).over(so_far) - F.sum(value).over(same_time)

    invoices = invoices.join(days, ["customer_id", "day"]).withColumns({
        "earlier_invoices": earlier(F.lit(1), "n"),
        "earlier_amount": earlier(F.col("amount"), "sum").cast(AMOUNT_TYPE),
    })
    unusual = (F.col("earlier_invoices") >= min_invoices) & (F.col("amount") * F.col("earlier_invoices") > times * F.col("earlier_amount"))
    return invoices.withColumn("unusual", unusual).drop("day", "n", "sum")


def read_invoice_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The invoices known so far with their alerts.

    Alerts are worked out on reading, so a late line also corrects those on the customer's later invoices.
    """
    latest = spark.read.parquet(out).groupBy(*INVOICE).agg(F.max_by(F.struct("invoice_date", "amount"), "batch").alias("x"))
    return with_alerts(latest.select(*INVOICE, "x.*"))
