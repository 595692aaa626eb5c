"""Product reports and review rings on small made-up rows, worked out by hand or step by step."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from buyerlens.plans import products, rings
from buyerlens.schemas import USER_PURCHASE
from buyerlens.session import new_workspace

from .conftest import bag


def purchase(code="a", quantity=1, at=(1, 1), price="2", customer=1, detail="x"):
    when = at if at is None or isinstance(at, dt.datetime) else dt.datetime(2024, *at)
    price = None if price is None else Decimal(price)
    return ("1", code, detail, quantity, when, price, customer, "c")


@pytest.fixture
def folder_of(spark):
    """Write rows as the purchase table of a new folder."""

    def write(rows) -> str:
        folder = new_workspace(spark, "products").root
        spark.createDataFrame(rows, USER_PURCHASE).write.parquet(folder + "/user_purchase.parquet")
        return folder

    return write


def test_catalogue_takes_the_usual_description(spark, folder_of):
    rows = [purchase(detail=d) for d in ("Red  mug", " red mug\n", "RED MUG", "blue mug", "Blue mug", None, " ")]
    rows += [purchase("b", detail=d, at=None) for d in (None, "\t")] + [purchase("c", detail=d) for d in ("bb", "ab", "abc")]
    got = products.product_catalogue(spark, folder_of(rows)).select("stock_code", "detail", "spellings", "lines", "first_sold")
    day = dt.date(2024, 1, 1)
    assert bag(got.collect()) == bag([("a", "RED MUG", 3, 7, day), ("b", None, 0, 2, None), ("c", "AB", 1, 3, day)])


def test_price_that_comes_back_starts_a_new_period(spark, folder_of):
    days = [(1, "2"), (1, "2"), (1, "9"), (3, "2"), (5, "3"), (5, "2"), (9, "2"), (10, None)]
    got = products.product_price_history(spark, folder_of([purchase(at=(1, d), price=p) for d, p in days]))
    date = lambda d: dt.date(2024, 1, d)
    want = [("a", date(1), date(4), 2, 2, 4), ("a", date(5), date(8), 3, 1, 2), ("a", date(9), None, 2, 1, 1)]
    assert [(*r[:3], int(r[3]), *r[4:]) for r in got.orderBy("valid_from").collect()] == want


def test_uncovered_returns_equal_a_walk_through_the_lines(spark, folder_of):
    draw = random.Random(5)
    rows = [
        purchase(draw.choice("ab"), draw.randint(-9, 9), (1, draw.randint(1, 25)), customer=draw.choice([1, 2, None])) for _ in range(300)
    ]
    times, balance, want = defaultdict(lambda: [0, 0]), Counter(), []
    for _, code, _, quantity, when, _, customer, _ in rows:
        if customer is not None:
            times[when, customer, code][quantity < 0] += abs(quantity)
    for (when, customer, code), (bought, returned) in sorted(times.items()):
        left = balance[customer, code] + bought - returned
        balance[customer, code] = max(left, 0)
        if returned:
            want.append((customer, code, when, returned, max(-left, 0)))
    assert bag(products.returns_without_purchase(spark, folder_of(rows)).collect()) == bag(want)


def test_forecast_uses_earlier_periods_only(spark, folder_of):
    last = dt.datetime(2024, 12, 31)
    history = [purchase(quantity=q, at=last - dt.timedelta(28 * k + 5)) for k, q in enumerate([5, 4, 900, 6, 7, 5], 1)]
    forecasts = []
    for sold in (1, 10_000):
        rows = [*history, purchase(quantity=sold, at=last), purchase("new", at=last), purchase("old", at=last - dt.timedelta(30))]
        got = {r[0]: r[1:] for r in products.product_demand_forecast(spark, folder_of(rows)).collect()}
        assert set(got) == {"a", "old"} and got["a"][:2] == (5, sold) and got["old"][:2] == (1, 0)
        forecasts.append(got["a"][2])
    assert forecasts[0] == forecasts[1] and 4 <= forecasts[0] <= 6
    assert products.product_demand_forecast(spark, folder_of([])).collect() == []


def test_forecast_is_nearer_than_the_period_before(spark, medium):
    rows = products.product_demand_forecast(spark, medium).collect()
    error = lambda k: sum(abs(math.log1p(r[k]) - math.log1p(r.units_sold)) for r in rows)
    assert all(r.units_forecast >= 0 for r in rows) and error("units_forecast") <= 0.9 * error("units_before")


def test_rings_follow_long_chains(spark):
    """Customer n shares one text with n + 1; a text with 500 writers and a pair stay apart from the chain."""
    chain = [(n + k, f"chain {n}") for n in range(1, 200) for k in (0, 1)]
    links = chain + [(1000 + n, "common") for n in range(500)] + [(1, "alone"), (2001, "pair"), (2000, "pair")]
    links = spark.createDataFrame(links, "cid int, text string")
    found = defaultdict(set)
    for cid, ring in rings.connected(links).collect():
        found[ring].add(cid)
    assert sorted(found.values(), key=min) == [set(range(1, 201)), set(range(1000, 1500)), {2000, 2001}]
    assert rings.connected(links.limit(0)).collect() == []
