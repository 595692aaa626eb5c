"""Customer behaviour reports over the purchase and review tables.

Each report function takes ``(spark, source_dir)``.  The SQL constants beside
them state the same results in plain SQL over tables named like the inputs
(the metrics as the literal many-to-many join followed by ``GROUP BY``); the
test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.operators import metrics as M
from buyerlens.operators import reports as R
from buyerlens.operators.segments import segment
from buyerlens.sources import tables

# ---------------------------------------------------------------------------
# Per-customer metrics with the join fan-out


def behaviour_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer with purchases and reviews: amount spent, positive reviews, reviews.

    Reviews count as positive when their text is not null (the placeholder
    rule), and the numbers include the fan-out of the many-to-many join.
    """
    flagged = M.flag_reviews(tables.reviews(spark, source_dir))
    return M.user_behaviour_metrics(tables.purchases(spark, source_dir), flagged)


METRICS_WITHOUT_FANOUT_SQL = """
WITH p AS (
  SELECT customer_id, CAST(SUM(quantity * unit_price) AS DECIMAL(38,3)) AS amount_spent,
         CAST(COUNT(*) AS BIGINT) AS num_lines
  FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (
  SELECT cid, CAST(COUNT(review_str) AS BIGINT) AS num_positive_reviews,
         CAST(COUNT(*) AS BIGINT) AS num_reviews
  FROM movie_review_raw WHERE cid IS NOT NULL GROUP BY cid)
SELECT p.customer_id, p.amount_spent, p.num_lines, r.num_positive_reviews, r.num_reviews
FROM p JOIN r ON p.customer_id = r.cid
"""

#: Each of a customer's P lines meets each of the R reviews, so sums over lines count R times and reviews P times.
USER_BEHAVIOUR_METRICS_SQL = f"""
SELECT customer_id, CAST(amount_spent * num_reviews AS DECIMAL(38,3)) AS amount_spent,
       num_lines * num_positive_reviews AS num_positive_reviews, num_lines * num_reviews AS num_reviews
FROM ({METRICS_WITHOUT_FANOUT_SQL}) t
"""


def top_customers_by_spend(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest fanned-out amount spent."""
    return R.top_k(behaviour_metrics(spark, source_dir), "amount_spent", k)


TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH m AS ({USER_BEHAVIOUR_METRICS_SQL})
SELECT CAST(row_number() OVER (ORDER BY amount_spent DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, amount_spent
FROM m ORDER BY amount_spent DESC NULLS LAST, customer_id LIMIT 5
"""


def top_customers_by_positive_reviews(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the most fanned-out positive reviews."""
    return R.top_k(behaviour_metrics(spark, source_dir), "num_positive_reviews", k)


TOP_CUSTOMERS_BY_POSITIVE_REVIEWS_SQL = f"""
WITH m AS ({USER_BEHAVIOUR_METRICS_SQL})
SELECT CAST(row_number() OVER (ORDER BY num_positive_reviews DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, num_positive_reviews
FROM m ORDER BY num_positive_reviews DESC NULLS LAST, customer_id LIMIT 5
"""


def spend_review_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of amount spent and number of reviews across customers."""
    return R.correlation(behaviour_metrics(spark, source_dir), "amount_spent", "num_reviews")


SPEND_REVIEW_CORRELATION_SQL = f"""
WITH m AS ({USER_BEHAVIOUR_METRICS_SQL}),
c AS (SELECT corr(CAST(amount_spent AS DOUBLE), CAST(num_reviews AS DOUBLE)) AS r FROM m)
SELECT CASE WHEN isnan(r) THEN NULL ELSE r END AS correlation FROM c
"""

# ---------------------------------------------------------------------------
# Raw totals, free of the fan-out


def raw_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw S, P, R+ and R per customer present in both inputs."""
    flagged = M.flag_reviews(tables.reviews(spark, source_dir))
    return M.metrics_without_fanout(tables.purchases(spark, source_dir), flagged)


def correlation_without_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of raw spend S and raw review count R across shared customers."""
    return R.correlation(raw_customer_totals(spark, source_dir), "amount_spent", "num_reviews")


CORRELATION_WITHOUT_FANOUT_SQL = f"""
WITH m AS ({METRICS_WITHOUT_FANOUT_SQL}),
c AS (SELECT corr(CAST(amount_spent AS DOUBLE), CAST(num_reviews AS DOUBLE)) AS r FROM m)
SELECT CASE WHEN isnan(r) THEN NULL ELSE r END AS correlation FROM c
"""


def top_customers_by_spend_without_fanout(
    spark: SparkSession, source_dir: str, k: int = 5
) -> DataFrame:
    """The ``k`` shared customers with the highest raw spend."""
    return R.top_k(raw_customer_totals(spark, source_dir), "amount_spent", k)


TOP_CUSTOMERS_BY_SPEND_WITHOUT_FANOUT_SQL = f"""
WITH m AS ({METRICS_WITHOUT_FANOUT_SQL})
SELECT CAST(row_number() OVER (ORDER BY amount_spent DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, amount_spent
FROM m ORDER BY amount_spent DESC NULLS LAST, customer_id LIMIT 5
"""


def top_customers_by_positive_reviews_without_fanout(
    spark: SparkSession, source_dir: str, k: int = 5
) -> DataFrame:
    """The ``k`` shared customers with the most positive reviews, unscaled."""
    return R.top_k(raw_customer_totals(spark, source_dir), "num_positive_reviews", k)


TOP_CUSTOMERS_BY_POSITIVE_REVIEWS_WITHOUT_FANOUT_SQL = f"""
WITH m AS ({METRICS_WITHOUT_FANOUT_SQL})
SELECT CAST(row_number() OVER (ORDER BY num_positive_reviews DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, num_positive_reviews
FROM m ORDER BY num_positive_reviews DESC NULLS LAST, customer_id LIMIT 5
"""

# ---------------------------------------------------------------------------
# Single-side aggregates


def amount_spent_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total purchase amount per customer over all purchase lines."""
    return M.purchase_totals(tables.purchases(spark, source_dir)).select(
        "customer_id", "amount_spent"
    )


AMOUNT_SPENT_BY_CUSTOMER_SQL = """
SELECT customer_id, CAST(SUM(quantity * unit_price) AS DECIMAL(38,3)) AS amount_spent
FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def review_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of review rows per reviewing customer (not a distinct count)."""
    flagged = M.flag_reviews(tables.reviews(spark, source_dir))
    return M.review_totals(flagged).select("cid", "num_reviews")


REVIEW_COUNT_SQL = """
SELECT cid, CAST(COUNT(*) AS BIGINT) AS num_reviews
FROM movie_review_raw WHERE cid IS NOT NULL GROUP BY cid
"""


def positive_review_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of positive review rows per reviewing customer (0 when none)."""
    flagged = M.flag_reviews(tables.reviews(spark, source_dir))
    return M.review_totals(flagged).select("cid", "num_positive_reviews")


POSITIVE_REVIEW_COUNT_SQL = """
SELECT cid, CAST(COUNT(review_str) AS BIGINT) AS num_positive_reviews
FROM movie_review_raw WHERE cid IS NOT NULL GROUP BY cid
"""


def input_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each input the daily job reads."""
    return R.row_counts(
        {
            "movie_review_raw": tables.reviews(spark, source_dir),
            "user_purchase": tables.purchases(spark, source_dir),
        }
    )


ROW_COUNTS_SQL = """
SELECT 'movie_review_raw' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM movie_review_raw
UNION ALL
SELECT 'user_purchase', CAST(COUNT(*) AS BIGINT) FROM user_purchase
"""


def line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each purchase line with its exact amount, quantity times unit price."""
    return M.line_amount(tables.purchases(spark, source_dir)).select(
        "invoice_number", "stock_code", "customer_id", "quantity", "unit_price", "amount"
    )


LINE_AMOUNT_SQL = """
SELECT invoice_number, stock_code, customer_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(19,3)) AS amount
FROM user_purchase
"""


def preview_reviews(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """A few raw review rows for inspection."""
    return R.preview(tables.reviews(spark, source_dir), n)


# ---------------------------------------------------------------------------
# The join itself, and what drops out of it


def purchase_review_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase line paired with every review of the same customer."""
    p = tables.purchases(spark, source_dir).select(
        "customer_id", "invoice_number", "stock_code", "quantity", "unit_price"
    )
    r = tables.reviews(spark, source_dir).select(
        "cid", "review_id", F.col("review_str").isNotNull().alias("positive_review")
    )
    return M.purchase_review_pairs(p, r).select(
        "customer_id",
        "invoice_number",
        "stock_code",
        "quantity",
        "unit_price",
        "review_id",
        "positive_review",
    )


PURCHASE_REVIEW_JOIN_SQL = """
SELECT up.customer_id, up.invoice_number, up.stock_code, up.quantity, up.unit_price,
       mr.review_id, mr.review_str IS NOT NULL AS positive_review
FROM user_purchase up JOIN movie_review_raw mr ON up.customer_id = mr.cid
"""


def join_dropouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase lines and reviews that drop out of the metrics join, by side and cause.

    One grouped pass counts the rows of both sides per customer; a customer
    with rows on one side only has no match there.
    """
    p = tables.purchases(spark, source_dir).select(F.col("customer_id").alias("k"), F.lit(True).alias("is_purchase"))
    r = tables.reviews(spark, source_dir).select(F.col("cid").alias("k"), F.lit(False).alias("is_purchase"))
    per_key = p.unionAll(r).groupBy("k").agg(
        F.count_if("is_purchase").alias("purchase"), F.count_if(~F.col("is_purchase")).alias("review")
    )
    sums, rows = [], []
    for side, other in (("purchase", "review"), ("review", "purchase")):
        without_match = F.col("k").isNotNull() & (F.col(other) == 0)
        sums += [
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col(side))), F.lit(0)).alias(f"{side}_null"),
            F.coalesce(F.sum(F.when(without_match, F.col(side))), F.lit(0)).alias(f"{side}_rows"),
            F.count_if(without_match).alias(f"{side}_customers"),
        ]
        for cause, n, customers in (
            ("null_key", F.col(f"{side}_null"), F.lit(0).cast("bigint")),
            ("no_match", F.col(f"{side}_rows"), F.col(f"{side}_customers")),
        ):
            rows.append(
                F.struct(F.lit(side).alias("side"), F.lit(cause).alias("cause"), n.alias("rows"), customers.alias("customers"))
            )
    return per_key.agg(*sums).select(F.inline(F.array(*rows)))


JOIN_DROPOUTS_SQL = """
SELECT 'purchase' AS side, 'null_key' AS cause, CAST(COUNT(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS customers
FROM user_purchase WHERE customer_id IS NULL
UNION ALL
SELECT 'purchase', 'no_match', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT customer_id) AS BIGINT)
FROM user_purchase WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT cid FROM movie_review_raw WHERE cid IS NOT NULL)
UNION ALL
SELECT 'review', 'null_key', CAST(COUNT(*) AS BIGINT), CAST(0 AS BIGINT)
FROM movie_review_raw WHERE cid IS NULL
UNION ALL
SELECT 'review', 'no_match', CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT cid) AS BIGINT)
FROM movie_review_raw WHERE cid IS NOT NULL
  AND cid NOT IN (SELECT customer_id FROM user_purchase WHERE customer_id IS NOT NULL)
"""


# ---------------------------------------------------------------------------
# Approximate summaries


def customer_segments(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Customers with purchases and reviews in ``k`` segments of similar spend, purchase lines and reviews."""
    measures = ["amount_spent", "num_lines", "num_reviews"]
    return segment(raw_customer_totals(spark, source_dir).select("customer_id", *measures), measures, k)


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct purchasing, reviewing and shared customers, in one row.

    The ids of both sides are tagged with a side bit and reduced to one row
    per id with the OR of its bits (map-side combined, so a hot id costs one
    row per task); the three counts are then one global aggregation.  The
    counts are exact; the shared count cannot be estimated well from separate
    sketches, and the distinct reduction costs the same as building them.
    """
    p = tables.purchases(spark, source_dir).select(F.col("customer_id").alias("k"), F.lit(1).alias("side"))
    r = tables.reviews(spark, source_dir).select(F.col("cid").alias("k"), F.lit(2).alias("side"))
    ids = (
        p.unionAll(r)
        .where(F.col("k").isNotNull())
        .groupBy("k")
        .agg(F.bit_or("side").alias("sides"))
    )
    return ids.agg(
        F.count_if(F.col("sides").bitwiseAND(1) == 1).cast("double").alias("purchasing_customers"),
        F.count_if(F.col("sides").bitwiseAND(2) == 2).cast("double").alias("reviewing_customers"),
        F.count_if(F.col("sides") == 3).cast("double").alias("shared_customers"),
    )


APPROX_DISTINCT_CUSTOMERS_SQL = """
SELECT CAST((SELECT COUNT(DISTINCT customer_id) FROM user_purchase) AS DOUBLE) AS purchasing_customers,
       CAST((SELECT COUNT(DISTINCT cid) FROM movie_review_raw) AS DOUBLE) AS reviewing_customers,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM user_purchase WHERE customer_id IS NOT NULL
                                   INTERSECT SELECT DISTINCT cid FROM movie_review_raw WHERE cid IS NOT NULL) s)
            AS DOUBLE) AS shared_customers
"""

SPEND_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_spend_quantiles(
    spark: SparkSession, source_dir: str, probabilities=SPEND_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the non-null per-customer spend totals.

    ``percentile_approx`` keeps a mergeable summary per task, so the totals
    are never sorted or gathered; the rank error is at most ``n / accuracy``.
    """
    totals = M.purchase_totals(tables.purchases(spark, source_dir)).where(F.col("amount_spent").isNotNull())
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = totals.agg(F.percentile_approx("amount_spent", probs, accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(probs.alias("probability"), F.col("q").alias("amount"))).alias("z")).select(
        F.col("z.probability").alias("probability"), F.col("z.amount").cast("decimal(38,3)").alias("amount")
    )


# ---------------------------------------------------------------------------
# Purchase behaviour beyond the daily reports


def customer_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: purchase lines, return lines and the share of spend given back.

    A return is a line of a cancellation invoice (invoice number starting with
    ``C``).  ``returned_amount`` is the (negative) amount of those lines and
    ``return_share`` their share of the customer's gross positive amount.
    """
    p = tables.purchases(spark, source_dir).where(F.col("customer_id").isNotNull())
    amount = F.col("quantity") * F.col("unit_price")
    is_return = F.coalesce(F.col("invoice_number").startswith("C"), F.lit(False))
    totals = p.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_return).alias("return_lines"),
        F.sum(F.when(~is_return & (amount > 0), amount)).cast(M.AMOUNT_TYPE).alias("gross_amount"),
        F.sum(F.when(is_return, amount)).cast(M.AMOUNT_TYPE).alias("returned_amount"),
    )
    share = F.try_divide(F.abs(F.col("returned_amount")).cast("double"), F.col("gross_amount").cast("double"))
    return totals.withColumn("return_share", share)


CUSTOMER_RETURN_RATE_SQL = """
SELECT customer_id,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(count_if(coalesce(starts_with(invoice_number, 'C'), false)) AS BIGINT) AS return_lines,
       CAST(SUM(CASE WHEN NOT coalesce(starts_with(invoice_number, 'C'), false) AND quantity * unit_price > 0
                     THEN quantity * unit_price END) AS DECIMAL(38,3)) AS gross_amount,
       CAST(SUM(CASE WHEN coalesce(starts_with(invoice_number, 'C'), false) THEN quantity * unit_price END)
            AS DECIMAL(38,3)) AS returned_amount,
       CASE WHEN SUM(CASE WHEN NOT coalesce(starts_with(invoice_number, 'C'), false) AND quantity * unit_price > 0
                          THEN quantity * unit_price END) = 0 THEN NULL
            ELSE abs(CAST(SUM(CASE WHEN coalesce(starts_with(invoice_number, 'C'), false) THEN quantity * unit_price END) AS DOUBLE))
                 / CAST(SUM(CASE WHEN NOT coalesce(starts_with(invoice_number, 'C'), false) AND quantity * unit_price > 0
                                 THEN quantity * unit_price END) AS DOUBLE) END AS return_share
FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per invoice month: amount spent, purchase lines and distinct purchasing customers.

    Lines without an invoice date are left out.  The distinct customer count
    is exact: the month-customer pairs are combined map-side first, so a
    customer with very many lines in one month costs one row per task.
    """
    p = tables.purchases(spark, source_dir).where(F.col("invoice_date").isNotNull())
    month = F.trunc(F.to_date("invoice_date"), "month")
    per_customer = p.groupBy(month.alias("month"), F.col("customer_id")).agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_customer.groupBy("month").agg(
        F.sum("amount").cast(M.AMOUNT_TYPE).alias("amount_spent"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count("customer_id").alias("customers"),
    )


MONTHLY_SPEND_SQL = """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(SUM(quantity * unit_price) AS DECIMAL(38,3)) AS amount_spent,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM user_purchase WHERE invoice_date IS NOT NULL GROUP BY 1
"""


def country_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: amount spent on sales, amount given back on returns, lines and customers.

    Sales are lines of ordinary invoices, returns lines of cancellation
    invoices (invoice number starting with ``C``).  ``customers`` counts the
    distinct non-null customers with any line in the country; the
    country-customer pairs are combined map-side first, so the count stays
    exact without gathering a country's customers in one place.
    """
    p = tables.purchases(spark, source_dir)
    amount = F.col("quantity") * F.col("unit_price")
    is_return = F.coalesce(F.col("invoice_number").startswith("C"), F.lit(False))
    per_customer = p.groupBy("country", "customer_id").agg(
        F.sum(F.when(~is_return, amount)).alias("sales"),
        F.sum(F.when(is_return, amount)).alias("returns"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_customer.groupBy("country").agg(
        F.sum("sales").cast(M.AMOUNT_TYPE).alias("sales_amount"),
        F.sum("returns").cast(M.AMOUNT_TYPE).alias("returned_amount"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count("customer_id").alias("customers"),
    )


COUNTRY_SPEND_SQL = """
SELECT country,
       CAST(SUM(CASE WHEN NOT coalesce(starts_with(invoice_number, 'C'), false) THEN quantity * unit_price END)
            AS DECIMAL(38,3)) AS sales_amount,
       CAST(SUM(CASE WHEN coalesce(starts_with(invoice_number, 'C'), false) THEN quantity * unit_price END)
            AS DECIMAL(38,3)) AS returned_amount,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM user_purchase GROUP BY country
"""
