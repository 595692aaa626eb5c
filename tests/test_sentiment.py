"""The sentiment model: holdout kept out of training, accuracy on held-out labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from buyerlens.operators import sentiment as S
from buyerlens.plans import sentiment as P
from buyerlens.sources import tables

from .conftest import data_dir


def test_training_examples_use_current_labels_of_existing_reviews(spark, odd):
    reviews, labels = tables.reviews(spark, odd), tables.review_labels(spark, odd)
    ex = S.training_examples(reviews, labels)
    assert ex.select("review_id").distinct().count() == ex.count()
    known = reviews.where(F.col("review_str").isNotNull()).select("review_id").distinct()
    assert ex.join(known, "review_id", "left_anti").count() == 0
    assert ex.where(F.col("label").isNull()).count() == 0


@pytest.mark.skipif(not os.path.isdir(data_dir("sf0.1")), reason="needs the sf0.1 tables")
def test_holdout_accuracy_and_scores(spark):
    folder = data_dir("sf0.1")
    scores, fit = P.train_and_score(spark, folder)
    assert fit.holdout_size >= 200
    assert fit.holdout_accuracy >= 0.75
    reviews = tables.reviews(spark, folder).where(F.col("review_str").isNotNull())
    assert scores.count() == reviews.select("review_id").distinct().count()
    bounds = scores.agg(F.min("positive_probability"), F.max("positive_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert scores.where(F.col("predicted_positive") != (F.col("positive_probability") >= 0.5)).count() == 0


def test_holdout_is_not_trained_on(spark, small, monkeypatch):
    seen = {}
    real_fit = S.sentiment_pipeline

    def spy(**params):
        pipe = real_fit(**params)
        original = pipe.fit

        def fit(df, *a, **k):
            seen["holdout_rows"] = df.where(S.is_holdout()).count()
            return original(df, *a, **k)

        pipe.fit = fit
        return pipe

    monkeypatch.setattr(S, "sentiment_pipeline", spy)
    P.train_and_score(spark, small)
    assert seen["holdout_rows"] == 0


def test_learned_flag_metrics_keep_exact_amounts(spark, small):
    from buyerlens.plans.behaviour import behaviour_metrics

    learned = {r["customer_id"]: r for r in P.metrics_with_learned_flag(spark, small).collect()}
    base = {r["customer_id"]: r for r in behaviour_metrics(spark, small).collect()}
    assert learned.keys() == base.keys()
    for c, row in learned.items():
        assert row["amount_spent"] == base[c]["amount_spent"]
        assert row["num_reviews"] == base[c]["num_reviews"]
        assert 0 <= row["num_positive_reviews"] <= row["num_reviews"]


def test_saved_model_scores_like_the_fitted_one(spark, small, tmp_path):
    reviews, labels = tables.reviews(spark, small), tables.review_labels(spark, small)
    fit = S.fit_sentiment(reviews, labels, str(tmp_path / "model"))
    again = S.load_model(str(tmp_path / "model"))
    docs = S.distinct_reviews(reviews)
    a = {r["review_id"]: r["positive_probability"] for r in S.score(fit.model, docs).collect()}
    b = {r["review_id"]: r["positive_probability"] for r in S.score(again, docs).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_training_without_labels_says_so(spark, small, tmp_path):
    labels = tables.review_labels(spark, small)
    with pytest.raises(ValueError, match="labelled reviews"):
        S.fit_sentiment(tables.reviews(spark, small), labels.where("false"), str(tmp_path / "model"))


def test_monthly_accuracy_covers_the_whole_holdout(spark, medium):
    months = P.sentiment_model_drift(spark, medium).collect()
    examples = S.training_examples(tables.reviews(spark, medium), tables.review_labels(spark, medium))
    assert sum(m["reviews"] for m in months) == examples.where(S.is_holdout()).count()
    assert len({m["month"] for m in months}) == len(months)
    assert all(m["month"].day == 1 and 0 <= m["correct"] <= m["reviews"] for m in months)
