"""Sentiment model reports: scores for every review and metrics with the learned flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.operators import metrics as M
from buyerlens.operators import sentiment as S
from buyerlens.operators.labels import current_labels
from buyerlens.session import new_workspace, spread
from buyerlens.sources import tables


def train_and_score(spark: SparkSession, source_dir: str) -> tuple[DataFrame, S.SentimentFit]:
    """Train on the labels, save the model, report holdout accuracy, score every review."""
    ws = new_workspace(spark, "sentiment")
    reviews = spread(tables.reviews(spark, source_dir))
    fit = S.fit_sentiment(reviews, tables.review_labels(spark, source_dir), ws.path("models", "sentiment"))
    print(
        f"Sentiment model: trained on {fit.training_size} labelled reviews; "
        f"holdout accuracy {fit.holdout_accuracy} on {fit.holdout_size} reviews"
    )
    spark.createDataFrame(
        [(fit.training_size, fit.holdout_size, fit.holdout_accuracy)],
        "training_reviews long, holdout_reviews long, holdout_accuracy double",
    ).write.mode("overwrite").parquet(ws.path("models", "sentiment_evaluation"))
    scores = S.score(fit.model, S.distinct_reviews(reviews))
    scored_path = ws.path("tables", "review_sentiment")
    scores.select("review_id", "positive_probability", "predicted_positive").write.mode("overwrite").parquet(
        scored_path
    )
    return spark.read.parquet(scored_path), fit


def sentiment_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted positive probability and flag for every distinct review with text."""
    scores, _ = train_and_score(spark, source_dir)
    return scores


def metrics_with_learned_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behaviour metrics counting a review positive when the model predicts it positive.

    Review rows are reduced to one row per (customer, review id) with their
    count before they meet the per-review predictions.
    """
    scores, _ = train_and_score(spark, source_dir)
    per_review = (
        tables.reviews(spark, source_dir)
        .where(F.col("cid").isNotNull())
        .groupBy("cid", "review_id", F.col("review_str").isNotNull().alias("has_text"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    positive = F.col("has_text") & F.coalesce(F.col("predicted_positive"), F.lit(False))
    r = (
        per_review.join(scores.select("review_id", "predicted_positive"), "review_id", "left")
        .groupBy("cid")
        .agg(
            F.sum("n").alias("num_reviews"),
            F.sum(F.when(positive, F.col("n")).otherwise(F.lit(0))).alias("num_positive_reviews"),
        )
    )
    return M.apply_fanout(M.join_totals(M.purchase_totals(tables.purchases(spark, source_dir)), r))


def sentiment_model_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the saved model on held-out reviews, per month of their current label.

    The model is trained once, without the held-out reviews, and scores all months alike.
    """
    scores, _ = train_and_score(spark, source_dir)
    labels = current_labels(tables.review_labels(spark, source_dir)).where("positive is not null").where(S.is_holdout())
    months = scores.join(labels, "review_id").groupBy(F.trunc(F.to_date("labeled_at"), "month").alias("month"))
    counts = months.agg(
        F.count("*").alias("reviews"), F.count_if(F.col("predicted_positive") == F.col("positive")).alias("correct")
    )
    return counts.withColumn("accuracy", F.col("correct") / F.col("reviews"))
