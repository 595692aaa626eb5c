"""Reports of past run dates on small made-up files."""

from __future__ import annotations

import datetime as dt

import pytest

from buyerlens.plans.landings import backfill_reports, landed_lines
from buyerlens.schemas import PURCHASE_FILE_LINES
from buyerlens.session import new_workspace


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def line(number: int, date: int, customer: str, quantity: str = "1", price: str = "2"):
    return ("f", number, day(date), "1", "a", "d", quantity, "1/1/2024 9:00", price, customer, "c")


@pytest.fixture(scope="module")
def inputs(spark):
    lines = [
        line(1, 1, "7"), line(1, 4, "7"), line(2, 4, "7", "5"), line(3, 4, "8"), line(4, 9, "8", "-4"),
        line(5, 9, "9", "x"), line(6, 9, "10"), line(7, 9, ""),
    ]
    reviews = [(7, True), (7, False), (8, True), (11, True), (None, True)]
    return spark.createDataFrame(lines, PURCHASE_FILE_LINES), spark.createDataFrame(reviews, "cid int, positive_review boolean")


def test_a_line_counts_from_the_first_file_that_brought_it(inputs):
    got = sorted((r.file_date, r.customer_id or 0, r.quantity) for r in landed_lines(inputs[0]).collect())
    assert got == [(day(1), 7, 1), (day(4), 7, 5), (day(4), 8, 1), (day(9), 0, 1), (day(9), 8, -4), (day(9), 10, 1)]


def test_a_run_after_a_stop_adds_only_missing_dates(spark, inputs):
    lines, reviews = inputs
    target = new_workspace(spark, "test-backfill").path("reports")
    # The first run knew only the first date.
    backfill_reports(lines.where("file_date = date'2024-01-01'"), reviews, target)
    files = {r[0] for r in spark.read.parquet(target).select("_metadata.file_path").collect()}
    got = backfill_reports(lines, reviews, target, dates_at_once=1)
    assert files < {r[0] for r in spark.read.parquet(target).select("_metadata.file_path").collect()}
    spend = {(r.run_date.day, r["rank"]): (r.customer_id, r.value) for r in got.where("report like '%amount_spent'").collect()}
    assert spend == {(1, 1): (7, 4.0), (4, 1): (7, 24.0), (4, 2): (8, 2.0), (9, 1): (7, 24.0), (9, 2): (8, -6.0)}
    ties = {(r.run_date.day, r["rank"]): (r.customer_id, r.value) for r in got.where("report like '%positive_reviews'").collect()}
    assert ties == {(1, 1): (7, 1.0), (4, 1): (7, 2.0), (4, 2): (8, 1.0), (9, 1): (7, 2.0), (9, 2): (8, 2.0)}
    correlation = {r.run_date.day: r.value for r in got.where("report like 'correlation%'").collect()}
    assert correlation[1] is None and correlation[4] == correlation[9] == pytest.approx(1)
    assert got.count() == backfill_reports(lines, reviews, target).count()
