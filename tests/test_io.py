"""CSV, JDBC, catalog tables, views and dated outputs."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from buyerlens.plans import jobs
from buyerlens.session import new_workspace
from buyerlens.sources import catalog
from buyerlens.sources import tables

from .conftest import bag

TRICKY_TEXTS = [
    '7" frame, red',
    "line one\nline two",
    "crlf\r\nend",
    " a ",
    "\ttabbed\t",
    "",
    None,
    "é 日本 😀 кино",
    '""',
    ",",
]

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_overwrite_leaves_no_stale_rows_and_refuses_self_read(spark, small):
    ws = new_workspace(spark, "test-overwrite")
    name = ws.table("movie_review")
    raw = tables.reviews(spark, small)
    catalog.overwrite_table(raw.select("cid", F.lit(False).alias("positive_review")), name)
    catalog.overwrite_table(jobs.flagged_reviews(raw), name)
    assert bag(spark.table(name).collect()) == bag(jobs.flagged_reviews(raw).collect())
    with pytest.raises(Exception):
        catalog.overwrite_table(spark.table(name).where("cid > 0"), name)


def test_view_follows_table_columns(spark):
    ws = new_workspace(spark, "test-view")
    table, view = ws.table("m"), ws.table("m_view")
    catalog.overwrite_table(spark.createDataFrame([(1, 2)], "a int, b int"), table)
    catalog.create_or_replace_view(spark, view, table)
    catalog.overwrite_table(spark.createDataFrame([(1, 2, 3)], "a int, b int, c int"), table)
    assert spark.table(view).columns == ["a", "b", "c"]


def test_dated_outputs_rerun_replaces_only_its_date(spark, small):
    ws = new_workspace(spark, "test-dated")
    reviews, purchases = tables.reviews(spark, small), tables.purchases(spark, small)
    for day in ("2024-01-01", "2024-01-02", "2024-01-01"):
        jobs.write_clean_outputs(reviews, purchases, ws.root, day)
    counts = {
        (r["dataset"], r["run_date"]): r["row_count"]
        for r in catalog.dated_row_counts(spark, f"{ws.root}/clean", ["movie_review", "user_purchase"]).collect()
    }
    n_r, n_p = reviews.count(), purchases.count()
    assert counts == {
        ("movie_review", dt.date(2024, 1, 1)): n_r,
        ("movie_review", dt.date(2024, 1, 2)): n_r,
        ("user_purchase", dt.date(2024, 1, 1)): n_p,
        ("user_purchase", dt.date(2024, 1, 2)): n_p,
    }


def test_full_refresh_twice_gives_same_reports_and_tables(spark, small):
    ws = new_workspace(spark, "test-refresh")
    inputs = jobs.RefreshInputs(
        reviews=tables.table_path(small, "movie_review_raw"), purchases=tables.table_path(small, "user_purchase")
    )
    first = bag(jobs.full_refresh(spark, inputs, ws).collect())
    metrics_first = bag(spark.table(ws.table("user_behaviour_metrics")).collect())
    second = bag(jobs.full_refresh(spark, inputs, ws).collect())
    assert first == second
    assert metrics_first == bag(spark.table(ws.table("user_behaviour_metrics")).collect())
    assert spark.table(ws.table("user_purchase")).count() == tables.purchases(spark, small).count()
    for name in jobs.REPORT_NAMES:
        assert spark.table(name).count() >= 1
    assert spark.read.parquet(f"{ws.root}/clean/user_purchase").count() == tables.purchases(spark, small).count()


def test_create_table_as_replaces_and_scans_by_name(spark):
    ws = new_workspace(spark, "test-ctas")
    spark.createDataFrame([(1, 2), (3, 4)], "a int, b int").createOrReplaceTempView("ctas_source")
    t = catalog.create_table_as(spark, ws.table("t"), "SELECT a, a + b AS s FROM ctas_source")
    assert sorted(tuple(r) for r in t.collect()) == [(1, 3), (3, 7)]
    catalog.create_table_as(spark, ws.table("t"), "SELECT a, b AS s FROM ctas_source WHERE a = 1")
    assert [tuple(r) for r in catalog.read_table(spark, ws.table("t")).collect()] == [(1, 2)]


def test_preview_and_external_style_overwrite(spark, small, tmp_path):
    from buyerlens.operators.reports import preview

    r = tables.reviews(spark, small)
    rows = preview(r).collect()
    assert len(rows) == 5
    all_rows = set(tuple(x) for x in r.collect())
    assert all(tuple(x) in all_rows for x in rows)
    ordered = [x["review_id"] for x in preview(r, 3, ["review_id"]).collect()]
    assert ordered == sorted(x["review_id"] for x in r.collect())[:3]
    # A file format stands in for a connector addressed through options.
    catalog.overwrite_external(r, "parquet", {"path": str(tmp_path / "ext")})
    catalog.overwrite_external(r.limit(2), "parquet", {"path": str(tmp_path / "ext")})
    assert spark.read.parquet(str(tmp_path / "ext")).count() == 2
