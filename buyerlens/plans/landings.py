"""What each past run date knew: reports and revenue by the files landed until then.

Purchase files bring lines late and sometimes twice.  A line counts from the first file date
that brought it, so a report for a past date can be made again at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerlens.operators.metrics import AMOUNT_TYPE, flag_reviews, purchase_totals, review_totals
from buyerlens.operators.validation import typed_valid_lines
from buyerlens.plans.jobs import REPORT_NAMES
from buyerlens.plans.quality import RULES_SQL
from buyerlens.session import new_workspace, spread, stored
from buyerlens.sources import tables


def landed_lines(lines: DataFrame) -> DataFrame:
    """The valid lines with typed fields, each once, and the ``file_date`` that first brought it.

    Rows that are equal in all columns but ``file_date`` are one line.
    """
    fields = [c for c in lines.columns if c != "file_date"]
    first = lines.groupBy(*fields).agg(F.min("file_date").alias("file_date"))
    return typed_valid_lines(first, keep=("file_date",))


def customer_periods(lines: DataFrame, reviews: DataFrame, first: dt.date, days: int) -> DataFrame:
    """The metrics of each customer with reviews, one row for each period in which they held.

    A period starts on day ``start`` after ``first`` and ends before day ``end``; the last one
    ends with ``days``.  A customer has at most one period for each day with new lines.
    """
    landed = landed_lines(lines)
    daily = landed.where("customer_id is not null").groupBy("customer_id", "file_date").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast(AMOUNT_TYPE).alias("amount"), F.count("*").alias("lines")
    )
    own = Window.partitionBy("customer_id").orderBy("file_date")
    start = F.datediff("file_date", F.lit(first))
    so_far = daily.select(
        "customer_id", start.alias("start"), F.lead(start, 1, days).over(own).alias("end"),
        F.sum("amount").over(own).cast(AMOUNT_TYPE).alias("amount"), F.sum("lines").over(own).alias("lines"),
    )
    r = review_totals(reviews)
    return so_far.join(r, so_far["customer_id"] == r["cid"]).select(
        "customer_id", "start", "end",
        (F.col("amount") * F.col("num_reviews")).cast(AMOUNT_TYPE).alias("amount_spent"),
        (F.col("lines") * F.col("num_positive_reviews")).alias("num_positive_reviews"),
        (F.col("lines") * F.col("num_reviews")).alias("num_reviews"),
    )


def _spans(start: str, end: str, levels: int) -> str:
    """SQL for the few spans of 1, 2, 4, ... days, each starting at a multiple of its length, that fill a period."""
    low, high = f"shiftright({start} + shiftleft(1, k) - 1, k)", f"shiftright({end}, k)"
    return f"""filter(flatten(transform(sequence(0, {levels}), k -> array(
        if({low} < {high} and {low} % 2 = 1, struct(k as level, {low} as span), null),
        if({low} < {high} and {high} % 2 = 1, struct(k as level, {high} - 1 as span), null)))), x -> x is not null)"""


def reports_as_of(periods: DataFrame, dates: DataFrame, first: dt.date, days: int, k: int = 5) -> DataFrame:
    """The three daily reports for each of ``dates`` (run_date): run_date, report, rank, customer_id, value.

    Every period is divided into a few spans, and a date lies in one span of each length.  So
    customers are ranked and summed once per span, and a date combines about ten short results
    instead of going through all customers.
    """
    levels = days.bit_length()
    dates = dates.select("run_date", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))
    dates = stored(dates.withColumn("span", F.expr(f"shiftright(datediff(run_date, date'{first}'), level)")), "dates")
    spans = periods.withColumn("x", F.explode(F.expr(_spans("start", "end", levels)))).select("*", "x.level", "x.span").drop("x", "start", "end")
    spans = stored(spans.join(dates.select("level", "span").distinct(), ["level", "span"], "left_semi"), "spans")

    def top(value: str, report: str) -> DataFrame:
        order = [F.desc_nulls_last(value), F.asc("customer_id")]
        rank = F.row_number().over(Window.partitionBy("level", "span").orderBy(*order))
        best = spans.withColumn("rank", rank).where(F.col("rank") <= k).select("level", "span", "customer_id", value)
        rank = F.row_number().over(Window.partitionBy("run_date").orderBy(*order))
        best = dates.join(best, ["level", "span"]).withColumn("rank", rank).where(F.col("rank") <= k)
        return best.select("run_date", F.lit(report).alias("report"), "rank", "customer_id", F.col(value).cast("double").alias("value"))

    x, y = F.col("amount_spent").cast("double"), F.col("num_reviews").cast("double")
    known = x.isNotNull()
    sums = spans.groupBy("level", "span").agg(
        F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("mean_x"), F.regr_avgy(y, x).alias("mean_y"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"),
        F.min(x).alias("min_x"), F.max(x).alias("max_x"), F.min(F.when(known, y)).alias("min_y"), F.max(F.when(known, y)).alias("max_y"),
    )
    own = Window.partitionBy("run_date")
    parts = dates.join(sums.where("n > 0"), ["level", "span"], "left")
    for c in ("x", "y"):
        mean = F.sum(F.col("n") * F.col(f"mean_{c}")).over(own) / F.sum("n").over(own)
        parts = parts.withColumn(f"d{c}", F.col(f"mean_{c}") - mean)
    # Deviations from the common mean are those within a span plus those of the span's mean.
    sxx, syy, sxy = (F.sum(F.col(f"s{a}{b}") + F.col("n") * F.col(f"d{a}") * F.col(f"d{b}")) for a, b in ("xx", "yy", "xy"))
    varies = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    correlation = parts.groupBy("run_date").agg(F.when(varies, F.try_divide(sxy, F.sqrt(sxx * syy))).alias("value"))
    correlation = correlation.select("run_date", F.lit(REPORT_NAMES[2]).alias("report"), F.lit(1).alias("rank"), F.lit(None).cast("int").alias("customer_id"), "value")
    return top("amount_spent", REPORT_NAMES[0]).union(top("num_positive_reviews", REPORT_NAMES[1])).union(correlation)


def backfill_reports(lines: DataFrame, reviews: DataFrame, target: str, dates_at_once: int = 200) -> DataFrame:
    """Store the daily reports of every past run date under ``target`` and return all that are stored.

    Run dates are the file dates of ``lines`` (landed purchase lines); ``reviews`` has cid and
    positive_review.  Each date has a folder of its own, ``run_date=<date>``.  Dates that are
    stored already are left alone, and the others are written ``dates_at_once`` at a time, so
    a run after a stop goes on with what is missing.  To make a date again, remove its folder.
    """
    spark = lines.sparkSession
    dates = {r[0] for r in lines.select("file_date").distinct().collect()}
    try:
        done = {r[0] for r in spark.read.parquet(target).select("run_date").distinct().collect()}
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        done = set()
    missing = sorted(dates - done)
    if missing:
        first, days = min(dates), (max(dates) - min(dates)).days + 1
        periods = stored(customer_periods(lines, reviews, first, days), "periods")
        for at in range(0, len(missing), dates_at_once):
            wanted = spark.createDataFrame([(d,) for d in missing[at : at + dates_at_once]], "run_date date")
            rows = reports_as_of(periods, wanted, first, days).repartition("run_date")
            rows.write.partitionBy("run_date").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(target)
    schema = "report string, rank int, customer_id int, value double, run_date date"
    return spark.read.schema(schema).parquet(target).select("run_date", "report", "rank", "customer_id", "value")


def backfill_run_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three reports for every past run date, stored in a fresh workspace."""
    lines = spread(tables.purchase_file_lines(spark, source_dir))
    reviews = flag_reviews(tables.reviews(spark, source_dir))
    return backfill_reports(lines, reviews, new_workspace(spark, "backfill").path("reports"))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each invoice month's revenue changed with every file date that still brought lines for it."""
    landed = landed_lines(spread(tables.purchase_file_lines(spark, source_dir))).where("invoice_date is not null")
    month = F.trunc(F.to_date("invoice_date"), "month").alias("invoice_month")
    amount = F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast(AMOUNT_TYPE)
    daily = landed.groupBy(month, "file_date").agg(F.count("*").alias("lines"), amount.alias("amount_added"))
    so_far = Window.partitionBy("invoice_month").orderBy("file_date")
    return daily.withColumn("amount_known", F.sum("amount_added").over(so_far).cast(AMOUNT_TYPE))


# ---------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect, inputs as views)

_LANDED_SQL = RULES_SQL + """,
landed AS (
  SELECT min(file_date) AS file_date, any_value(c_t) AS customer_id, any_value(q_t) AS quantity,
         any_value(p_t) AS unit_price, any_value(d_t) AS invoice_date
  FROM r WHERE len(reasons) = 0
  GROUP BY file_name, line_number, invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country)
"""

BACKFILL_RUN_DATES_SQL = _LANDED_SQL + f""",
dates AS (SELECT DISTINCT file_date AS run_date FROM purchase_file_lines),
known AS (SELECT run_date, customer_id, SUM(quantity * unit_price) AS amount, COUNT(*) AS n
          FROM dates JOIN landed ON file_date <= run_date WHERE customer_id IS NOT NULL GROUP BY ALL),
reviewers AS (SELECT cid, COUNT(*) AS reviews, COUNT(review_str) AS positive FROM movie_review_raw WHERE cid IS NOT NULL GROUP BY cid),
m AS (SELECT run_date, customer_id, amount * reviews AS amount_spent, n * positive AS num_positive, n * reviews AS num_reviews
      FROM known JOIN reviewers ON cid = customer_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY amount_spent DESC NULLS LAST, customer_id) AS a,
                  row_number() OVER (PARTITION BY run_date ORDER BY num_positive DESC, customer_id) AS b FROM m)
SELECT run_date, '{REPORT_NAMES[0]}' AS report, CAST(a AS INTEGER) AS rank, customer_id, CAST(amount_spent AS DOUBLE) AS value
FROM ranked WHERE a <= 5
UNION ALL SELECT run_date, '{REPORT_NAMES[1]}', CAST(b AS INTEGER), customer_id, CAST(num_positive AS DOUBLE) FROM ranked WHERE b <= 5
UNION ALL SELECT run_date, '{REPORT_NAMES[2]}', 1, NULL,
                 CASE WHEN min(num_reviews) FILTER (amount_spent IS NOT NULL) < max(num_reviews) FILTER (amount_spent IS NOT NULL)
                       AND min(amount_spent) < max(amount_spent) THEN corr(CAST(amount_spent AS DOUBLE), CAST(num_reviews AS DOUBLE)) END
FROM dates LEFT JOIN m USING (run_date) GROUP BY run_date
"""

REVENUE_RESTATEMENTS_SQL = _LANDED_SQL + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month, file_date, COUNT(*) AS lines,
       coalesce(SUM(quantity * unit_price), 0) AS amount_added,
       SUM(coalesce(SUM(quantity * unit_price), 0)) OVER (PARTITION BY date_trunc('month', invoice_date) ORDER BY file_date) AS amount_known
FROM landed WHERE invoice_date IS NOT NULL GROUP BY date_trunc('month', invoice_date), file_date
"""
