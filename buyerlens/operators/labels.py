"""Human review labels: the current answer per review and label-based flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_labels(labels: DataFrame) -> DataFrame:
    """The current label of each review: the answer with the latest ``labeled_at``.

    Columns ``review_id``, ``positive``, ``labeled_at`` and ``num_labels``.
    When several answers share the latest time and differ (null counts as an
    answer of its own), ``positive`` is null.

    One grouped aggregation: ``max(struct(labeled_at, code))`` picks the
    highest answer code among the latest rows and ``max(struct(labeled_at,
    -code))`` the lowest, so a tie with differing answers shows as two codes.
    Partial aggregation keeps a review with very many labels cheap.
    """
    code = F.when(F.col("positive").isNull(), F.lit(2)).otherwise(F.col("positive").cast("int"))
    agg = labels.groupBy("review_id").agg(
        F.max(F.struct(F.col("labeled_at").alias("t"), code.alias("c"))).alias("hi"),
        F.max(F.struct(F.col("labeled_at").alias("t"), (-code).alias("c"))).alias("lo"),
        F.count(F.lit(1)).alias("num_labels"),
    )
    hi = F.col("hi.c")
    lo = -F.col("lo.c")
    positive = F.when((hi == lo) & (hi < 2), hi == 1)
    return agg.select(
        "review_id",
        positive.alias("positive"),
        F.col("hi.t").alias("labeled_at"),
        "num_labels",
    )


def labelled_review_totals(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Per reviewing customer: ``num_reviews`` and ``num_positive_reviews`` by current label.

    Review rows are first reduced to one row per (customer, review id) with
    their count, so copies of a review cost one row each per task before the
    shuffle, and the join with the labels is on unique review ids per side.
    """
    per_review = (
        reviews.where(F.col("cid").isNotNull())
        .groupBy("cid", "review_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cur = current_labels(labels).select("review_id", F.col("positive").alias("label"))
    return (
        per_review.join(cur, "review_id", "left")
        .groupBy("cid")
        .agg(
            F.sum("n").alias("num_reviews"),
            F.sum(F.when(F.col("label"), F.col("n")).otherwise(F.lit(0))).alias("num_positive_reviews"),
        )
    )


def flag_vs_label_counts(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Review rows by (placeholder flag, current label), for reviews with a decided label."""
    per_review = reviews.groupBy("review_id", F.col("review_str").isNotNull().alias("flag")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cur = current_labels(labels).where(F.col("positive").isNotNull()).select(
        "review_id", F.col("positive").alias("label")
    )
    return (
        per_review.join(cur, "review_id")
        .groupBy("flag", "label")
        .agg(F.sum("n").alias("rows"))
    )


def labelled_flag(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Reviews with ``positive_review`` true only when their current label is true.

    Unlabelled reviews, undecided labels and tied differing answers are not
    positive.  Labels of reviews that do not exist are ignored.
    """
    cur = current_labels(labels).select("review_id", F.col("positive").alias("__label"))
    return reviews.join(cur, "review_id", "left").withColumn(
        "positive_review", F.coalesce(F.col("__label"), F.lit(False))
    ).drop("__label")
