"""Customer segments: complete, settled and never empty."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from buyerlens.operators.segments import segment
from buyerlens.plans.behaviour import customer_segments, raw_customer_totals


def scaled(rows: list[tuple]) -> list[tuple]:
    columns = []
    for values in zip(*rows, strict=True):
        x = [math.copysign(math.log1p(abs(v)), v) if v else 0.0 for v in map(float, (v or 0 for v in values))]
        mean = sum(x) / len(x)
        sd = math.sqrt(sum((v - mean) ** 2 for v in x) / len(x))
        columns.append([(v - mean) / sd if sd else 0.0 for v in x])
    return list(zip(*columns, strict=True))


def strays(rows: list[tuple], segments: list[int]) -> int:
    """Points that are nearer to another segment's mean than to their own."""
    points, sizes = scaled(rows), Counter(segments)
    centres = {s: [sum(p[i] for p, own in zip(points, segments, strict=True) if own == s) / n for i in range(len(points[0]))] for s, n in sizes.items()}
    return sum(min(math.dist(p, c) for c in centres.values()) < math.dist(p, centres[s]) - 1e-9 for p, s in zip(points, segments, strict=True))


@pytest.mark.parametrize("k", [1, 4, 7])
def test_customers_are_grouped_and_the_groups_have_settled(spark, odd, k):
    rows = customer_segments(spark, odd, k).collect()
    assert len(rows) == raw_customer_totals(spark, odd).count()
    assert {r.segment for r in rows} == set(range(k))
    assert strays([tuple(r)[1:4] for r in rows], [r.segment for r in rows]) <= 0.01 * len(rows)


def test_few_different_rows_and_constant_measures(spark):
    same = spark.createDataFrame([(k, 5, None if k % 2 else 0) for k in range(6)], "id int, a int, b int")
    assert {r.segment for r in segment(same, ["a", "b"], 3).collect()} == {0}
    three = spark.createDataFrame([(k, max(k - 50, 0), 1) for k in range(53)], "id int, a int, b int")
    assert {r.segment for r in segment(three, ["a", "b"], 3).collect()} == {0, 1, 2}
    assert segment(three.limit(0), ["a", "b"], 3).count() == 0
