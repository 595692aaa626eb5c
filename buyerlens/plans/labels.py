"""Reports that use the human review labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.functions.text import remove_stop_words, tokenize
from buyerlens.operators import labels as L
from buyerlens.operators import metrics as M
from buyerlens.plans.behaviour import METRICS_WITHOUT_FANOUT_SQL
from buyerlens.plans.text import REMOVE_STOP_WORDS_SQL
from buyerlens.session import spread, stored
from buyerlens.sources import tables


def current_review_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current human label of each labelled review; the latest answer wins."""
    return L.current_labels(tables.review_labels(spark, source_dir))


_CURRENT_LABELS_SQL = """
SELECT review_id,
       CASE WHEN COUNT(DISTINCT coalesce(CAST(positive AS INTEGER), 2)) FILTER (WHERE labeled_at = t) = 1
            THEN bool_and(positive) FILTER (WHERE labeled_at = t) END AS positive,
       t AS labeled_at, CAST(COUNT(*) AS BIGINT) AS num_labels
FROM (SELECT *, max(labeled_at) OVER (PARTITION BY review_id) AS t FROM review_labels) x
GROUP BY review_id, t
"""

CURRENT_REVIEW_LABELS_SQL = _CURRENT_LABELS_SQL


def metrics_with_labelled_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behaviour metrics counting a review positive only when its current label is true."""
    r = L.labelled_review_totals(tables.reviews(spark, source_dir), tables.review_labels(spark, source_dir))
    p = M.purchase_totals(tables.purchases(spark, source_dir))
    return M.apply_fanout(M.join_totals(p, r))


METRICS_WITH_LABELLED_FLAG_SQL = f"""
WITH cl AS ({_CURRENT_LABELS_SQL}),
mr AS (SELECT r.cid, coalesce(cl.positive, false) AS positive_review
       FROM movie_review_raw r LEFT JOIN cl ON r.review_id = cl.review_id)
SELECT t.customer_id, t.amount_spent * t.num_reviews AS amount_spent,
       t.num_lines * r.positive AS num_positive_reviews, t.num_lines * t.num_reviews AS num_reviews
FROM ({METRICS_WITHOUT_FANOUT_SQL}) t
JOIN (SELECT cid, count_if(positive_review) AS positive FROM mr GROUP BY cid) r ON t.customer_id = r.cid
"""


def placeholder_flag_vs_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion table of the placeholder flag against the current human labels."""
    return L.flag_vs_label_counts(tables.reviews(spark, source_dir), tables.review_labels(spark, source_dir))


PLACEHOLDER_FLAG_VS_LABELS_SQL = f"""
WITH cl AS ({_CURRENT_LABELS_SQL})
SELECT r.review_str IS NOT NULL AS flag, cl.positive AS label, CAST(COUNT(*) AS BIGINT) AS rows
FROM movie_review_raw r JOIN cl ON r.review_id = cl.review_id
WHERE cl.positive IS NOT NULL
GROUP BY 1, 2
"""


def sentiment_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many positive and negative reviews have each term, and how much commoner it is in positive ones.

    Reviews count by their current label, and each term once per review.  One more is added to
    every count, so that terms of one kind of review only have a finite ratio.
    """
    current = L.current_labels(tables.review_labels(spark, source_dir)).where("positive is not null")
    reviews = spread(tables.reviews(spark, source_dir)).where("review_str is not null")
    reviews = reviews.join(current.select("review_id", "positive"), "review_id")
    terms = F.array_distinct(F.filter(remove_stop_words(tokenize("review_str")), lambda term: term != ""))
    # Every review also has the term null, whose counts are those of all reviews.
    terms = F.explode(F.array_append(terms, F.lit(None).cast("string"))).alias("term")
    counts = reviews.select("review_id", "positive", terms).distinct().groupBy("term")
    counts = counts.agg(F.count_if("positive").alias("positive_reviews"), F.count_if(~F.col("positive")).alias("negative_reviews"))
    counts = stored(counts, "terms")
    reviewed = counts.where("term is null").first()
    positive, negative = reviewed[1:] if reviewed else (0, 0)
    share = (F.col("positive_reviews") + 1) / (positive + 2)
    other_share = (F.col("negative_reviews") + 1) / (negative + 2)
    return counts.where("term is not null").withColumn("ratio", share / other_share)


SENTIMENT_TERMS_SQL = f"""
WITH l AS (SELECT review_id, positive FROM ({_CURRENT_LABELS_SQL}) x WHERE positive IS NOT NULL
           AND review_id IN (SELECT review_id FROM movie_review_raw WHERE review_str IS NOT NULL)),
t AS (SELECT DISTINCT review_id, token AS term FROM ({REMOVE_STOP_WORDS_SQL}) x WHERE token <> ''),
c AS (SELECT term, count_if(positive) AS p, count_if(NOT positive) AS n FROM t JOIN l USING (review_id) GROUP BY term)
SELECT term, CAST(p AS BIGINT) AS positive_reviews, CAST(n AS BIGINT) AS negative_reviews,
       ((p + 1) / ((SELECT count_if(positive) FROM l) + 2)) / ((n + 1) / ((SELECT count_if(NOT positive) FROM l) + 2)) AS ratio
FROM c
"""
