"""Streaming jobs run over a folder of input tables until the input is drained.

Each function starts the stream with an ``availableNow`` trigger on the
table files of ``source_dir``, waits for it to finish, and returns what it
published.  Progress and state live in the workspace's checkpoint folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.plans.quality import PURCHASE_FILE_LOAD_SQL
from buyerlens.session import new_workspace
from buyerlens.sources.tables import table_path
from buyerlens.streaming import invoices as SI
from buyerlens.streaming import metrics as SM
from buyerlens.streaming import purchases as SP
from buyerlens.streaming import reviews as SR
from buyerlens.streaming.common import read_batches, read_latest_snapshot, run_to_completion


def stream_review_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream review flags into the ``movie_review`` table and return the table.

    The table is a catalog table over the stream's output folder; readers see
    only the files the stream has committed.
    """
    ws = new_workspace(spark, "stream-flags")
    target = ws.path("tables", "movie_review")
    run_to_completion(
        SR.review_flag_stream(spark, table_path(source_dir, "movie_review_raw"), target, ws.path("checkpoints", "flags"))
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {ws.table('movie_review')} (cid INT, positive_review BOOLEAN) "
        f"USING parquet LOCATION '{target}'"
    )
    return spark.table(ws.table("movie_review"))


def stream_idf_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream document frequencies per bucket and return the current IDF table."""
    ws = new_workspace(spark, "stream-idf")
    out = ws.path("state", "bucket_counts")
    run_to_completion(
        SR.idf_weight_stream(spark, table_path(source_dir, "movie_review_raw"), out, ws.path("checkpoints", "idf"))
    )
    return SR.read_idf_weights(spark, out)


def stream_review_tfidf_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream TF-IDF entries for reviews, weighted by the corpus seen so far."""
    ws = new_workspace(spark, "stream-tfidf")
    out = ws.path("tables", "review_tfidf")
    run_to_completion(
        SR.tfidf_stream(
            spark,
            table_path(source_dir, "movie_review_raw"),
            out,
            ws.path("state", "bucket_counts"),
            ws.path("checkpoints", "tfidf"),
        )
    )
    return read_batches(spark, out)


def stream_purchase_file_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream landed purchase lines into the typed table; return the typed rows."""
    ws = new_workspace(spark, "stream-ingest")
    typed = ws.path("typed", "user_purchase")
    run_to_completion(
        SP.purchase_ingest_stream(
            spark,
            table_path(source_dir, "purchase_file_lines"),
            typed,
            ws.path("quarantine", "user_purchase"),
            ws.path("checkpoints", "ingest"),
        )
    )
    return read_batches(spark, typed)


STREAM_PURCHASE_FILE_INGEST_SQL = f"""
SELECT DISTINCT * FROM ({PURCHASE_FILE_LOAD_SQL}) v
"""


def stream_daily_amount(spark: SparkSession, source_dir: str, allowed_lateness_days: int = 3) -> DataFrame:
    """Stream the daily purchase amounts by invoice day; return the latest table."""
    ws = new_workspace(spark, "stream-daily")
    out = ws.path("tables", "daily_amount")
    run_to_completion(
        SP.daily_amount_stream(
            spark,
            table_path(source_dir, "purchase_file_lines"),
            out,
            ws.path("checkpoints", "daily"),
            allowed_lateness_days,
        )
    )
    return read_latest_snapshot(spark, out)


STREAM_DAILY_AMOUNT_SQL = f"""
WITH v AS (SELECT DISTINCT file_name, line_number, file_date, quantity, invoice_date, unit_price
           FROM ({PURCHASE_FILE_LOAD_SQL.replace("SELECT file_name, line_number,", "SELECT file_name, line_number, file_date,")}) x),
d AS (SELECT CAST(invoice_date AS DATE) AS invoice_day, quantity, unit_price,
             date_diff('day', CAST(invoice_date AS DATE), file_date) > 3 AS late
      FROM v WHERE invoice_date IS NOT NULL)
SELECT invoice_day,
       CAST(SUM(CASE WHEN NOT late THEN quantity * unit_price END) AS DECIMAL(38,3)) AS amount,
       CAST(count_if(NOT late) AS BIGINT) AS lines,
       CAST(count_if(late) AS BIGINT) AS late_lines
FROM d GROUP BY invoice_day
"""


def stream_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream purchases and reviews into per-customer totals; return the metrics."""
    ws = new_workspace(spark, "stream-metrics")
    out = ws.path("state", "customer_totals")
    run_to_completion(
        SM.customer_metric_stream(
            spark,
            table_path(source_dir, "user_purchase"),
            table_path(source_dir, "movie_review_raw"),
            out,
            ws.path("checkpoints", "metrics"),
        )
    )
    return SM.read_customer_metrics(spark, out)


def stream_invoice_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream purchase lines into invoices; return them with alerts on those far above earlier spending."""
    ws = new_workspace(spark, "stream-invoices")
    out = ws.path("state", "invoices")
    run_to_completion(
        SI.invoice_stream(spark, table_path(source_dir, "purchase_file_lines"), out, ws.path("checkpoints", "invoices"))
    )
    return SI.read_invoice_alerts(spark, out)


_DISTINCT_LINES_SQL = """
(SELECT file_name, line_number, max(file_date) AS file_date, invoice_number, stock_code, detail, quantity, invoice_date,
        unit_price, customer_id, country FROM purchase_file_lines GROUP BY ALL)
"""

STREAM_INVOICE_ALERTS_SQL = f"""
WITH i AS (SELECT customer_id, invoice_number, min(invoice_date) AS invoice_date,
                  CAST(coalesce(SUM(quantity * unit_price), 0) AS DECIMAL(38,3)) AS amount
           FROM ({PURCHASE_FILE_LOAD_SQL.replace("purchase_file_lines", _DISTINCT_LINES_SQL)}) v
           WHERE customer_id IS NOT NULL AND invoice_number IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL),
e AS (SELECT i.*, COUNT(o.amount) AS earlier_invoices, CAST(coalesce(SUM(o.amount), 0) AS DECIMAL(38,3)) AS earlier_amount
      FROM i LEFT JOIN i o ON o.customer_id = i.customer_id AND o.invoice_date < i.invoice_date AND o.amount > 0 GROUP BY ALL)
SELECT *, earlier_invoices >= 3 AND amount * earlier_invoices > 3 * earlier_amount AS unusual FROM e
"""
