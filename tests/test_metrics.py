"""Per-customer metrics: golden rows, the join law and the plan shape."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buyerlens.operators import metrics as M
from buyerlens.operators import reports as R
from buyerlens.schemas import USER_PURCHASE

from .conftest import bag

PURCHASES = [  # (customer_id, quantity, unit_price)
    (1, 2, "2.5"),
    (1, 1, "10"),
    (2, 4, "2.5"),
    (2, -1, "2.5"),
    (3, 3, "5"),
    (None, 1, "5"),
    (4, None, "1"),
    (5, 3, "10"),
]
REVIEW_CIDS = [1, 1, 1, 2, 4, 5, 5, 9, None]


def purchases_df(spark, rows):
    data = [
        ("inv", "code", "item", q, None, None if p is None else Decimal(p), c, "UK") for c, q, p in rows
    ]
    return spark.createDataFrame(data, USER_PURCHASE)


def reviews_df(spark, cids, flags=None):
    flags = flags or [True] * len(cids)
    return spark.createDataFrame(list(zip(cids, flags)), "cid int, positive_review boolean")


def test_golden_metrics_with_fanout(spark):
    m = M.user_behaviour_metrics(purchases_df(spark, PURCHASES), reviews_df(spark, REVIEW_CIDS))
    got = {r["customer_id"]: (r["amount_spent"], r["num_positive_reviews"], r["num_reviews"]) for r in m.collect()}
    assert got == {
        1: (Decimal("45.000"), 6, 6),
        2: (Decimal("7.500"), 2, 2),
        4: (None, 1, 1),
        5: (Decimal("60.000"), 2, 2),
    }
    assert m.schema.simpleString() == (
        "struct<customer_id:int,amount_spent:decimal(38,3),num_positive_reviews:bigint,num_reviews:bigint>"
    )


def test_golden_metrics_without_fanout(spark):
    m = M.metrics_without_fanout(purchases_df(spark, PURCHASES), reviews_df(spark, REVIEW_CIDS))
    got = {r["customer_id"]: (r["amount_spent"], r["num_lines"], r["num_reviews"]) for r in m.collect()}
    assert got == {
        1: (Decimal("15.000"), 2, 3),
        2: (Decimal("7.500"), 2, 1),
        4: (None, 1, 1),
        5: (Decimal("30.000"), 1, 2),
    }


def test_golden_reports(spark):
    m = M.user_behaviour_metrics(purchases_df(spark, PURCHASES), reviews_df(spark, REVIEW_CIDS))
    by_amount = [r["customer_id"] for r in R.top_k(m, "amount_spent").orderBy("rank").collect()]
    by_reviews = [r["customer_id"] for r in R.top_k(m, "num_positive_reviews").orderBy("rank").collect()]
    assert by_amount == [5, 1, 2, 4]
    assert by_reviews == [1, 2, 5, 4]
    corr = R.correlation(m, "amount_spent", "num_reviews").first()["correlation"]
    assert corr == pytest.approx(0.240192, abs=1e-6)
    raw = M.metrics_without_fanout(purchases_df(spark, PURCHASES), reviews_df(spark, REVIEW_CIDS))
    assert R.correlation(raw, "amount_spent", "num_reviews").first()[0] == pytest.approx(0.327327, abs=1e-6)


def test_correlation_degenerate_cases_are_null(spark):
    empty = spark.createDataFrame([], "x double, y double")
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    constant = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    for df in (empty, one, constant):
        assert R.correlation(df, "x", "y").first()[0] is None


def test_mixed_flags_count_only_true(spark):
    flags = [True, False, None, True, False, True, None, True, True]
    m = M.user_behaviour_metrics(purchases_df(spark, PURCHASES), reviews_df(spark, REVIEW_CIDS, flags))
    got = {r["customer_id"]: r["num_positive_reviews"] for r in m.collect()}
    # P * R+: customer 1 has 2 lines and 1 true flag, 2 has 2 lines and 1, 4 has 1 and 0, 5 has 1 and 1.
    assert got == {1: 2, 2: 2, 4: 0, 5: 1}


def direct_join_metrics(purchases, reviews):
    j = purchases.join(reviews, purchases["customer_id"] == reviews["cid"])
    return j.groupBy("customer_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,3)").alias("amount_spent"),
        F.sum(F.when(F.col("positive_review"), 1).otherwise(0)).cast("bigint").alias("num_positive_reviews"),
        F.count("cid").alias("num_reviews"),
    )


@settings(max_examples=15, deadline=None)
@given(
    p=st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(0, 4)),
            st.one_of(st.none(), st.integers(-5, 5)),
            st.one_of(st.none(), st.sampled_from(["0", "1.5", "-2.25", "99999.999"])),
        ),
        max_size=25,
    ),
    r=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.booleans())), max_size=15),
)
def test_pre_aggregated_metrics_equal_direct_join(spark, p, r):
    purchases = purchases_df(spark, p)
    reviews = spark.createDataFrame(r, "cid int, positive_review boolean")
    assert bag(M.user_behaviour_metrics(purchases, reviews).collect()) == bag(
        direct_join_metrics(purchases, reviews).collect()
    )


def test_result_does_not_depend_on_partitioning(spark, medium):
    from buyerlens.plans.behaviour import behaviour_metrics

    a = bag(behaviour_metrics(spark, medium).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = bag(behaviour_metrics(spark, medium).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_plan_aggregates_below_join_without_python_or_cartesian(spark, medium):
    from buyerlens.plans.behaviour import behaviour_metrics, top_customers_by_spend

    plan = behaviour_metrics(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    optimized = behaviour_metrics(spark, medium)._jdf.queryExecution().optimizedPlan().toString()
    # Both aggregates sit under the join: the join's children are Aggregate nodes.
    join_at = optimized.find("Join Inner")
    assert join_at >= 0 and optimized.count("Aggregate") >= 2
    assert optimized.find("Aggregate", join_at) > join_at
    top = top_customers_by_spend(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top


def test_scan_prunes_columns_and_pushes_not_null(spark, medium):
    from buyerlens.plans.behaviour import amount_spent_by_customer

    plan = amount_spent_by_customer(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<quantity:int,unit_price:decimal(8,3),customer_id:int>" in plan
    assert "IsNotNull(customer_id)" in plan


def test_correlation_of_a_constant_column_is_null(spark):
    # Sums of 0.1 round differently in each partition.
    df = spark.range(98).repartition(2).selectExpr("0.1D AS x", "CAST(id AS DOUBLE) AS y")
    assert R.correlation(df, "x", "y").first()[0] is None
    assert R.correlation(df, "y", "x").first()[0] is None
