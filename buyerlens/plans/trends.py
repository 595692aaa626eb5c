"""How customers, baskets, reviews and labels develop: retention, products bought together,
review lengths and the agreement of labels over time.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerlens.functions.text import tokenize
from buyerlens.plans.text import TOKENS_SQL
from buyerlens.session import stored
from buyerlens.sources import tables

_NO_RETURN = "not coalesce(startswith(invoice_number, 'C'), false)"


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first purchase, how many customers buy again in each later month.

    Returns and lines without a customer or a date do not count.  Lines are reduced to one
    row per customer and month before anything else is computed.
    """
    lines = tables.purchases(spark, source_dir).where("customer_id is not null and invoice_date is not null").where(_NO_RETURN)
    active = lines.select("customer_id", F.trunc(F.to_date("invoice_date"), "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.withColumn("cohort_month", cohort).groupBy("cohort_month", later.alias("months_since"))
    counts = counts.agg(F.count("*").alias("active_customers"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retained_share", F.col("active_customers") / size)


CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m FROM user_purchase
           WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
             AND NOT coalesce(starts_with(invoice_number, 'C'), false)),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY customer_id)
SELECT CAST(c AS DATE) AS cohort_month, CAST(date_diff('month', c, m) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, COUNT(*) / (SELECT COUNT(*) FROM f g WHERE g.c = f.c) AS retained_share
FROM a JOIN f USING (customer_id) GROUP BY c, m
"""


def products_bought_together(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Pairs of products on at least ``min_share`` of all invoices, with confidence and lift.

    A pair is only as frequent as its rarer product, so rare products are left out before the
    join.  The others are at most the mean basket size divided by ``min_share``, which
    also bounds the pairs of an invoice, however many lines it has.
    """
    lines = tables.purchases(spark, source_dir).where("invoice_number is not null and stock_code is not null")
    baskets = stored(lines.where(_NO_RETURN).select("invoice_number", "stock_code").distinct(), "baskets")
    total = baskets.agg(F.count_distinct("invoice_number")).first()[0]
    enough = F.lit(Decimal(str(min_share)) * total)
    products = baskets.groupBy("stock_code").agg(F.count("*").alias("n")).where(F.col("n") >= enough)
    frequent = baskets.join(products, "stock_code")
    one = frequent.select("invoice_number", F.col("stock_code").alias("product"), F.col("n").alias("n_product"))
    other = frequent.select("invoice_number", F.col("stock_code").alias("other_product"), F.col("n").alias("n_other"))
    pairs = one.join(other, "invoice_number").where("product <> other_product")
    pairs = pairs.groupBy("product", "other_product", "n_product", "n_other").agg(F.count("*").alias("baskets"))
    # One formula for both directions of a pair, so that rounding gives both the same lift.
    lift = F.col("baskets") * total / (F.col("n_product") * F.col("n_other"))
    return pairs.where(F.col("baskets") >= enough).select(
        "product",
        "other_product",
        "baskets",
        (F.col("baskets") / F.col("n_product")).alias("confidence"),
        lift.alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT invoice_number AS i, stock_code AS s FROM user_purchase
           WHERE stock_code IS NOT NULL AND NOT starts_with(invoice_number, 'C')),
t AS (SELECT COUNT(DISTINCT i) AS n FROM b),
c AS (SELECT s, COUNT(*) AS n FROM b GROUP BY s),
p AS (SELECT x.s AS product, y.s AS other_product, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.i = y.i AND x.s <> y.s GROUP BY ALL)
SELECT product, other_product, baskets, baskets / c.n AS confidence, baskets / c.n / (d.n / t.n) AS lift
FROM p JOIN c ON c.s = product JOIN c d ON d.s = other_product, t
WHERE 100 * baskets >= t.n
"""


def review_length_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the number of reviews and the quartiles of their lengths in tokens.

    Lengths are counted per customer first, so the exact quartiles come from a running total
    over a customer's distinct lengths, not from a sort of all reviews.
    """
    reviews = tables.reviews(spark, source_dir).where("cid is not null")
    length = F.when(F.col("review_str").isNotNull(), F.size(tokenize("review_str"))).cast("long")
    counts = reviews.groupBy("cid", length.alias("tokens")).agg(F.count("*").alias("n"))
    own = Window.partitionBy("cid")
    counts = counts.withColumns({
        "so_far": F.sum("n").over(own.orderBy(F.asc_nulls_last("tokens"))),
        "with_text": F.sum(F.when(F.col("tokens").isNotNull(), F.col("n"))).over(own),
    })
    quartiles = [
        F.min(F.when(4 * F.col("so_far") >= k * F.col("with_text"), F.col("tokens"))).alias(f"tokens_p{25 * k}") for k in (1, 2, 3)
    ]
    return counts.groupBy("cid").agg(F.sum("n").alias("num_reviews"), *quartiles, F.max("tokens").alias("tokens_max"))


REVIEW_LENGTH_PROFILE_SQL = f"""
WITH l AS (SELECT cid, len({TOKENS_SQL}) AS n FROM movie_review_raw WHERE cid IS NOT NULL),
s AS (SELECT cid, COUNT(*) AS num_reviews, list(n ORDER BY n) FILTER (WHERE n IS NOT NULL) AS ns FROM l GROUP BY cid)
SELECT cid, num_reviews, ns[CAST(ceil(len(ns) / 4) AS INTEGER)] AS tokens_p25,
       ns[CAST(ceil(len(ns) / 2) AS INTEGER)] AS tokens_p50,
       ns[CAST(ceil(3 * len(ns) / 4) AS INTEGER)] AS tokens_p75, ns[len(ns)] AS tokens_max
FROM s
"""


def label_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of labelling, how many labels repeat a review's label and how many overturn it.

    A label is compared with the answer at the latest earlier time; where both answers were
    given at that time there is nothing to overturn.  Undecided labels do not count.
    """
    labels = tables.review_labels(spark, source_dir).where("positive is not null")
    times = labels.groupBy("review_id", "labeled_at").agg(
        F.count_if("positive").alias("yes"), F.count_if(~F.col("positive")).alias("no")
    )
    before = Window.partitionBy("review_id").orderBy("labeled_at")
    was = F.when((F.col("yes") == 0) | (F.col("no") == 0), F.col("yes") > 0)
    times = times.withColumn("was", F.lag(was).over(before))
    relabels = F.when(F.col("was").isNotNull(), F.col("yes") + F.col("no")).otherwise(0)
    overturned = F.when(F.col("was"), F.col("no")).when(~F.col("was"), F.col("yes")).otherwise(0)
    days = times.groupBy(F.to_date("labeled_at").alias("day")).agg(
        F.sum(F.col("yes") + F.col("no")).alias("labels"),
        F.sum(relabels).alias("relabels"),
        F.sum(overturned).alias("overturned"),
    )
    return days.withColumn("overturned_share", F.try_divide("overturned", "relabels"))


LABEL_AGREEMENT_SQL = """
WITH l AS (SELECT * FROM review_labels WHERE positive IS NOT NULL),
p AS (SELECT *, (SELECT max(e.labeled_at) FROM l e WHERE e.review_id = l.review_id AND e.labeled_at < l.labeled_at) AS t FROM l),
c AS (SELECT labeled_at, positive,
             (SELECT CASE WHEN min(e.positive) = max(e.positive) THEN min(e.positive) END
              FROM l e WHERE e.review_id = p.review_id AND e.labeled_at = p.t) AS was FROM p)
SELECT CAST(labeled_at AS DATE) AS day, COUNT(*) AS labels, COUNT(was) AS relabels,
       COUNT(*) FILTER (WHERE was <> positive) AS overturned,
       CASE WHEN COUNT(was) > 0 THEN COUNT(*) FILTER (WHERE was <> positive) / COUNT(was) END AS overturned_share
FROM c GROUP BY 1
"""
