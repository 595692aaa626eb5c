"""Validation and de-duplication of purchase data.

Landed purchase files arrive as text lines (``purchase_file_lines``).  The
jobs here type and validate them with the rules of
:mod:`buyerlens.functions.purchase_rules`, load the valid lines into a typed
table, quarantine the rest with every reason they fail, and report rejects.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.operators import validation as V
from buyerlens.session import new_workspace, spread
from buyerlens.sources import tables


def purchase_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase rows stored more than once, identical in every column, with their copies."""
    return V.duplicate_rows(tables.purchases(spark, source_dir))


PURCHASE_DUPLICATE_LINES_SQL = """
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM user_purchase
GROUP BY ALL HAVING COUNT(*) >= 2
"""


def purchase_file_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each landed line once per (file_name, line_number), whatever the deliveries."""
    return V.dedupe_deliveries(tables.purchase_file_lines(spark, source_dir))


PURCHASE_FILE_DEDUPE_SQL = """
SELECT DISTINCT ON (file_name, line_number) *
FROM purchase_file_lines
ORDER BY file_name, line_number
"""


def load_purchase_lines(lines: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Append valid lines to the typed table and failing lines to the quarantine.

    Both are Parquet datasets.  Every input line lands in exactly one of them.
    The checked lines are persisted for the two writes, so each line is
    parsed once; a lost executor's share is recomputed from the input.
    """
    checked = V.checked_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        V.valid_from_checked(checked).write.mode("append").parquet(typed_path)
        V.quarantine_from_checked(checked).write.mode("append").parquet(quarantine_path)
    finally:
        checked.unpersist()


def purchase_file_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed lines into a fresh typed table and quarantine; return the typed rows."""
    ws = new_workspace(spark, "load")
    lines = spread(tables.purchase_file_lines(spark, source_dir))
    load_purchase_lines(lines, ws.path("typed", "user_purchase"), ws.path("quarantine", "user_purchase"))
    return spark.read.parquet(ws.path("typed", "user_purchase"))


def purchase_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed lines into a fresh typed table and quarantine; return the quarantine."""
    ws = new_workspace(spark, "quarantine")
    lines = spread(tables.purchase_file_lines(spark, source_dir))
    load_purchase_lines(lines, ws.path("typed", "user_purchase"), ws.path("quarantine", "user_purchase"))
    return spark.read.parquet(ws.path("quarantine", "user_purchase"))


def purchase_rejects_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bad landed lines per file date and failure reason."""
    return V.rejects_by_reason(spread(tables.purchase_file_lines(spark, source_dir)))


def load_files_all_or_nothing(lines: DataFrame, typed_path: str, status_path: str) -> DataFrame:
    """Load each file whole or not at all; write and return the per-file status.

    The status has one row per file and is written first.  The typed rows of
    the files it marks loaded are then appended to ``typed_path``; a file
    with any bad line adds none.  The lines are checked once (persisted for
    both steps).
    """
    checked = V.checked_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        V.status_from_checked(checked).write.mode("overwrite").parquet(status_path)
        status = lines.sparkSession.read.parquet(status_path)
        loaded = status.where(F.col("status") == "loaded").select("file_name")
        V.valid_from_checked(checked.join(loaded, "file_name", "left_semi")).write.mode("append").parquet(typed_path)
    finally:
        checked.unpersist()
    return status


def csv_load_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-or-nothing typed load of each landed purchase file; returns per-file status."""
    ws = new_workspace(spark, "filesload")
    lines = spread(tables.purchase_file_lines(spark, source_dir))
    return load_files_all_or_nothing(lines, ws.path("typed", "user_purchase"), ws.path("load_status", "user_purchase"))


# DuckDB statement of the typing rules, shared by the statements that read landed lines.
RULES_SQL = r"""
WITH f AS (
  SELECT *,
    nullif(invoice_number, '') AS inv, nullif(stock_code, '') AS sc, nullif(detail, '') AS det,
    nullif(country, '') AS ctry, nullif(quantity, '') AS q, nullif(customer_id, '') AS c,
    nullif(invoice_date, '') AS d, nullif(unit_price, '') AS p
  FROM purchase_file_lines),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') AND TRY_CAST(q AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647
         THEN CAST(q AS INTEGER) END AS q_t,
    CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS DECIMAL(38,0)) BETWEEN -2147483648 AND 2147483647
         THEN CAST(c AS INTEGER) END AS c_t,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN CAST(try_strptime(d, '%m/%d/%Y %H:%M') AS TIMESTAMP) END AS d_t,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND abs(round(TRY_CAST(p AS DECIMAL(38,18)), 3)) < 100000
         THEN CAST(round(TRY_CAST(p AS DECIMAL(38,18)), 3) AS DECIMAL(8,3)) END AS p_t
  FROM f),
r AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN c IS NOT NULL AND c_t IS NULL THEN 'bad_customer_id' END,
      CASE WHEN d IS NOT NULL AND d_t IS NULL THEN 'bad_invoice_date' END,
      CASE WHEN q IS NOT NULL AND q_t IS NULL THEN 'bad_quantity' END,
      CASE WHEN p IS NOT NULL AND p_t IS NULL THEN 'bad_unit_price' END,
      CASE WHEN length(ctry) > 20 THEN 'country_too_long' END,
      CASE WHEN length(det) > 1000 THEN 'detail_too_long' END,
      CASE WHEN length(inv) > 10 THEN 'invoice_number_too_long' END,
      CASE WHEN length(sc) > 20 THEN 'stock_code_too_long' END], lambda x: x IS NOT NULL)) AS reasons
  FROM t)
"""

PURCHASE_FILE_LOAD_SQL = RULES_SQL + """
SELECT file_name, line_number, inv AS invoice_number, sc AS stock_code, det AS detail, q_t AS quantity,
       d_t AS invoice_date, p_t AS unit_price, c_t AS customer_id, ctry AS country
FROM r WHERE len(reasons) = 0
"""

PURCHASE_QUARANTINE_SQL = RULES_SQL + """
SELECT file_name, line_number, file_date, invoice_number, stock_code, detail, quantity, invoice_date,
       unit_price, customer_id, country, reasons
FROM r WHERE len(reasons) > 0
"""

PURCHASE_REJECTS_BY_REASON_SQL = RULES_SQL + """
SELECT file_date, reason, CAST(COUNT(*) AS BIGINT) AS lines
FROM (SELECT file_date, unnest(reasons) AS reason FROM r) x
GROUP BY file_date, reason
"""

CSV_LOAD_TYPED_SQL = RULES_SQL + """
SELECT file_name, max(file_date) AS file_date,
       CASE WHEN count_if(len(reasons) > 0) = 0 THEN 'loaded' ELSE 'rejected' END AS status,
       CAST(COUNT(*) AS BIGINT) AS line_count, CAST(count_if(len(reasons) > 0) AS BIGINT) AS bad_line_count
FROM r GROUP BY file_name
"""
