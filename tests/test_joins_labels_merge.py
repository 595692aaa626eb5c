"""The skew-splitting join, current labels and the batch-merge totals store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from buyerlens.operators import labels as L
from buyerlens.operators import metrics as M
from buyerlens.operators.merge import CustomerTotalsStore
from buyerlens.session import new_workspace
from buyerlens.sources import tables

from .conftest import bag


def test_current_labels_latest_wins_and_ties_differ_to_null(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (1, True, t1), (1, False, t2),          # latest is false
        (2, True, t2), (2, False, t2),          # tie with different answers
        (3, None, t1),                          # undecided
        (4, True, t2), (4, True, t2), (4, False, t1),  # tie that agrees
        (5, None, t2), (5, True, t2),           # tie of undecided and true
    ]
    df = spark.createDataFrame(rows, "review_id long, positive boolean, labeled_at timestamp_ntz")
    got = {r["review_id"]: (r["positive"], r["labeled_at"], r["num_labels"]) for r in L.current_labels(df).collect()}
    assert got == {1: (False, t2, 2), 2: (None, t2, 2), 3: (None, t1, 1), 4: (True, t2, 3), 5: (None, t2, 2)}


def test_labelled_flag_ignores_labels_of_missing_reviews(spark):
    reviews = spark.createDataFrame([(1, 10, "a"), (2, 10, "b"), (2, 10, "b")], "review_id long, cid int, review_str string")
    labels = spark.createDataFrame(
        [(2, True, dt.datetime(2024, 1, 1)), (99, True, dt.datetime(2024, 1, 1))],
        "review_id long, positive boolean, labeled_at timestamp_ntz",
    )
    got = sorted((r["review_id"], r["positive_review"]) for r in L.labelled_flag(reviews, labels).collect())
    assert got == [(1, False), (2, True), (2, True)]


def test_merge_store_upserts_and_ignores_repeated_batches(spark, odd):
    ws = new_workspace(spark, "test-merge")
    store = CustomerTotalsStore(spark, ws.path("state"))
    purchases = tables.purchases(spark, odd)
    reviews = M.flag_reviews(tables.reviews(spark, odd))
    first = purchases.where(F.month("invoice_date") <= 6)
    rest = purchases.where((F.month("invoice_date") > 6) | F.col("invoice_date").isNull())
    assert store.merge(0, first, reviews)
    assert store.merge(1, rest, None)
    assert not store.merge(1, rest, None)
    assert not store.merge(0, first, reviews)
    want = M.user_behaviour_metrics(purchases, reviews)
    assert bag(store.metrics().collect()) == bag(want.collect())
