"""Per-customer purchase and review metrics.

The daily job joins every purchase line with every review of the same
customer and then aggregates per customer.  Neither side is unique per
customer, so the join fans out: for a customer with ``P`` purchase lines worth
``S`` in total and ``R`` reviews of which ``R+`` are positive, the joined
aggregate is

    amount_spent = S * R,  num_reviews = P * R,  num_positive_reviews = P * R+

These functions return exactly those numbers, but compute them by reducing
each side to one row per customer first and joining the two small results
one-to-one.  The partial aggregation runs map-side, so a customer who owns a
large share of all rows is combined inside each task before the shuffle, and
the ``P * R`` joined rows are never materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.functions.text import has_text

AMOUNT_TYPE = "decimal(38,3)"


def line_amount(purchases: DataFrame) -> DataFrame:
    """Add ``amount = quantity * unit_price`` (exact, DECIMAL(19,3), null if either is null)."""
    return purchases.withColumn("amount", F.col("quantity") * F.col("unit_price"))


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """One row per non-null customer: ``amount_spent`` (S) and ``num_lines`` (P).

    S sums the line amounts where quantity and price are both present and is
    null when none is; P counts every line, including those without an amount.
    """
    return (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("quantity") * F.col("unit_price")).cast(AMOUNT_TYPE).alias("amount_spent"),
            F.count(F.lit(1)).alias("num_lines"),
        )
    )


def flag_reviews(raw_reviews: DataFrame, text_col: str = "review_str") -> DataFrame:
    """The ``movie_review`` table: ``cid`` and the placeholder ``positive_review`` flag."""
    return raw_reviews.select("cid", has_text(text_col).alias("positive_review"))


def review_totals(reviews: DataFrame, flag: Column | str = "positive_review") -> DataFrame:
    """One row per non-null ``cid``: ``num_reviews`` (R) and ``num_positive_reviews`` (R+).

    ``flag`` is a boolean column; false and null both count as not positive.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    return (
        reviews.where(F.col("cid").isNotNull())
        .groupBy("cid")
        .agg(
            F.count(F.lit(1)).alias("num_reviews"),
            F.count_if(flag).alias("num_positive_reviews"),
        )
    )


def customer_totals(
    purchases: DataFrame, reviews: DataFrame, flag: Column | str = "positive_review"
) -> DataFrame:
    """Raw totals S, P, R and R+ for each customer present on both sides."""
    return join_totals(purchase_totals(purchases), review_totals(reviews, flag))


def join_totals(p: DataFrame, r: DataFrame) -> DataFrame:
    """Join per-customer purchase totals (S, P) with review totals (R, R+), one-to-one."""
    return p.join(r, p["customer_id"] == r["cid"], "inner").select(
        p["customer_id"],
        "amount_spent",
        "num_lines",
        "num_positive_reviews",
        "num_reviews",
    )


def apply_fanout(totals: DataFrame) -> DataFrame:
    """Turn raw totals into the joined-and-aggregated metrics (S*R, P*R+, P*R)."""
    return totals.select(
        "customer_id",
        (F.col("amount_spent") * F.col("num_reviews")).cast(AMOUNT_TYPE).alias("amount_spent"),
        (F.col("num_lines") * F.col("num_positive_reviews")).alias("num_positive_reviews"),
        (F.col("num_lines") * F.col("num_reviews")).alias("num_reviews"),
    )


def user_behaviour_metrics(
    purchases: DataFrame, reviews: DataFrame, flag: Column | str = "positive_review"
) -> DataFrame:
    """Metrics per customer with both purchases and reviews, with the join fan-out.

    ``reviews`` needs ``cid`` and a boolean flag column (``positive_review`` by
    default, as in the ``movie_review`` table).
    """
    return apply_fanout(customer_totals(purchases, reviews, flag))


def metrics_without_fanout(
    purchases: DataFrame, reviews: DataFrame, flag: Column | str = "positive_review"
) -> DataFrame:
    """Raw S, P, R+ and R per customer present in both inputs."""
    return customer_totals(purchases, reviews, flag)


def purchase_review_pairs(purchases: DataFrame, flagged_reviews: DataFrame, **kwargs) -> DataFrame:
    """Every purchase line paired with every review of the same customer.

    This is the many-to-many join itself, for callers that need the pairs.
    Customers whose pair count is large are split across tasks; see
    :func:`buyerlens.operators.joins.fanout_join`.
    """
    from buyerlens.operators.joins import fanout_join

    return fanout_join(purchases, flagged_reviews, "customer_id", "cid", **kwargs)
