"""Approximate summaries checked against exact answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from buyerlens.plans import behaviour as B
from buyerlens.plans import text as T
from buyerlens.sources import tables

from .conftest import data_dir
from .test_text import py_terms


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spend_quantiles_within_rank_tolerance(spark, folder):
    folder = data_dir(folder)
    vals = sorted(r["amount_spent"] for r in B.amount_spent_by_customer(spark, folder).collect() if r["amount_spent"] is not None)
    n = len(vals)
    rows = B.approx_spend_quantiles(spark, folder).collect()
    assert [r["probability"] for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        target = math.ceil(r["probability"] * n)
        lo, hi = max(1, math.ceil(target - 0.01 * n)), min(n, math.floor(target + 0.01 * n))
        assert r["amount"] in vals[lo - 1 : hi]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_terms_within_tolerance(spark, folder):
    folder = data_dir(folder)
    counts = Counter()
    for row in tables.reviews(spark, folder).collect():
        counts.update(t for t in (py_terms(row["review_str"]) or []) if t != "")
    total = sum(counts.values())
    got = {r["term"]: r["occurrences"] for r in T.approx_top_terms(spark, folder).collect()}
    assert len(got) == min(20, len(counts))
    for term, occ in got.items():
        assert abs(occ - counts[term]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    for term, c in counts.items():
        if c > twentieth + 0.002 * total:
            assert term in got


def test_distinct_customers_are_exact(spark, odd):
    p = {r["customer_id"] for r in tables.purchases(spark, odd).collect() if r["customer_id"] is not None}
    r = {x["cid"] for x in tables.reviews(spark, odd).collect() if x["cid"] is not None}
    row = B.approx_distinct_customers(spark, odd).first()
    assert (row["purchasing_customers"], row["reviewing_customers"], row["shared_customers"]) == (
        float(len(p)), float(len(r)), float(len(p & r))
    )
