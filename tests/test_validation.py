"""Typing rules for landed purchase lines, per-file loads and de-duplication."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from buyerlens.functions import purchase_rules as rules
from buyerlens.functions.purchase_rules import failure_reasons
from buyerlens.operators import validation as V
from buyerlens.plans import quality as Q
from buyerlens.schemas import PURCHASE_FILE_LINES

BASE = {
    "invoice_number": "536365",
    "stock_code": "85123A",
    "detail": "WHITE HANGING HEART",
    "quantity": "6",
    "invoice_date": "12/1/2010 8:26",
    "unit_price": "2.55",
    "customer_id": "17850",
    "country": "United Kingdom",
}

# (overrides, expected reasons, expected typed values for checked fields)
CASES = [
    ({}, [], {"quantity": 6, "unit_price": Decimal("2.550"), "invoice_date": dt.datetime(2010, 12, 1, 8, 26)}),
    ({"unit_price": "1.2345"}, [], {"unit_price": Decimal("1.235")}),
    ({"unit_price": "-0.0005"}, [], {"unit_price": Decimal("-0.001")}),
    ({"unit_price": "99999.9994"}, [], {"unit_price": Decimal("99999.999")}),
    ({"unit_price": "99999.9995"}, ["bad_unit_price"], {}),
    ({"unit_price": "100000.5"}, ["bad_unit_price"], {}),
    ({"unit_price": "N/A"}, ["bad_unit_price"], {}),
    ({"unit_price": ""}, [], {"unit_price": None}),
    ({"quantity": "12.5"}, ["bad_quantity"], {}),
    ({"quantity": "twelve"}, ["bad_quantity"], {}),
    ({"quantity": "-36"}, [], {"quantity": -36}),
    ({"quantity": "2147483648"}, ["bad_quantity"], {}),
    ({"quantity": "-2147483648"}, [], {"quantity": -2147483648}),
    ({"customer_id": "12345.0"}, ["bad_customer_id"], {}),
    ({"customer_id": ""}, [], {"customer_id": None}),
    ({"invoice_date": "13/45/2023 25:61"}, ["bad_invoice_date"], {}),
    ({"invoice_date": "2/29/2023 10:00"}, ["bad_invoice_date"], {}),
    ({"invoice_date": "2/29/2024 10:00"}, [], {"invoice_date": dt.datetime(2024, 2, 29, 10, 0)}),
    ({"invoice_date": "2023-08-08 14:10:00"}, ["bad_invoice_date"], {}),
    ({"invoice_date": "1/5/2023 9:07"}, [], {"invoice_date": dt.datetime(2023, 1, 5, 9, 7)}),
    ({"country": "x" * 21}, ["country_too_long"], {}),
    ({"country": " united kingdom"}, [], {"country": " united kingdom"}),
    ({"invoice_number": "C" + "1" * 10}, ["invoice_number_too_long"], {}),
    ({"stock_code": "S" * 21, "detail": "d" * 1001}, ["detail_too_long", "stock_code_too_long"], {}),
    ({"detail": 'with "quotes", commas\nand a line break'}, [], {"detail": 'with "quotes", commas\nand a line break'}),
    (
        {"quantity": "x", "customer_id": "y", "unit_price": "z", "invoice_date": "w"},
        ["bad_customer_id", "bad_invoice_date", "bad_quantity", "bad_unit_price"],
        {},
    ),
]


def lines_df(spark):
    rows = []
    for i, (over, _, _) in enumerate(CASES):
        rec = {**BASE, **over}
        rows.append(("landing/f.csv", i + 2, dt.date(2010, 12, 2), *[rec[c] for c in BASE]))
    return spark.createDataFrame(rows, PURCHASE_FILE_LINES)


def test_golden_rules(spark):
    lines = lines_df(spark)
    reasons = {r["line_number"]: r["reasons"] for r in V.with_reasons(lines).collect()}
    typed = {r["line_number"]: r.asDict() for r in V.typed_valid_lines(lines).collect()}
    for i, (over, want_reasons, want_values) in enumerate(CASES):
        assert reasons[i + 2] == want_reasons, over
        if not want_reasons:
            for k, v in want_values.items():
                assert typed[i + 2][k] == v, over
        else:
            assert i + 2 not in typed


def test_valid_plus_quarantined_equals_input(spark, odd):
    from buyerlens.sources import tables

    lines = tables.purchase_file_lines(spark, odd)
    assert V.typed_valid_lines(lines).count() + V.quarantined_lines(lines).count() == lines.count()


def test_all_or_nothing_file_load(spark, tmp_path):
    lines = lines_df(spark)
    clean = lines.where(F.size(failure_reasons()) == 0).withColumn("file_name", F.lit("landing/clean.csv"))
    both = lines.unionByName(clean)
    status = {
        r["file_name"]: r
        for r in Q.load_files_all_or_nothing(both, str(tmp_path / "typed"), str(tmp_path / "status")).collect()
    }
    assert status["landing/f.csv"]["status"] == "rejected"
    assert status["landing/clean.csv"]["status"] == "loaded"
    assert status["landing/clean.csv"]["bad_line_count"] == 0
    loaded = spark.read.parquet(str(tmp_path / "typed"))
    assert loaded.count() == clean.count()
    assert loaded.where(F.col("file_name") != "landing/clean.csv").count() == 0


def test_dedupe_keeps_one_row_per_line_key(spark, odd):
    from buyerlens.sources import tables

    lines = tables.purchase_file_lines(spark, odd)
    out = V.dedupe_deliveries(lines)
    assert out.count() == lines.select("file_name", "line_number").distinct().count()
    # Every kept row is one of the deliveries of its key.
    delivered = set(tuple(r) for r in lines.collect())
    assert all(tuple(r) in delivered for r in out.collect())


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), ("x", None), ("x", None), ("x", None), ("y", "b")], "k string, v string")
    got = {(r["k"], r["v"]): r["copies"] for r in V.duplicate_rows(df).collect()}
    assert got == {(None, "a"): 2, ("x", None): 3}


def test_rows_that_occur_once_stay_where_they_are_also_beside_many_repeated_ones(spark):
    rows = spark.range(6000).selectExpr("if(id < 4000, id div 2, id) as k", "cast(null as string) as v")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    # No list of repeated rows is short enough to be broadcast by its size.
    spark.conf.set(threshold, "-1")
    try:
        found = V.duplicate_rows(rows)
        assert sorted((r.k, r.v, r.copies) for r in found.collect()) == [(k, None, 2) for k in range(2000)]
        plan = found._jdf.queryExecution().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_numbers_and_dates_end_with_their_last_digit_and_prices_round_once(spark):
    # Made-up fields with a line break at the end, and a price just under a half.
    df = spark.createDataFrame([("1\n", "1.5\n", "1/5/2023 9:07\n"), ("1", "1.2344999999999999999", "1/5/2023 9:07")], "q string, p string, d string")
    got = df.select(rules.parse_int("q"), rules.parse_price("p").cast("string"), rules.parse_timestamp("d").isNull()).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "1.234", False), (None, None, True)]
