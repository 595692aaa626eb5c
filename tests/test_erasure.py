"""Erasing customers leaves what a run without them would have stored."""

from __future__ import annotations

from buyerlens.plans import erasure, jobs
from buyerlens.plans.erasure import DATASETS, erase_customers, erase_rows
from buyerlens.session import new_workspace
from buyerlens.sources import tables

from .conftest import bag


def test_erased_run_equals_a_run_without_the_customers(spark, odd):
    ids = [10007, 10008, -1]
    ws, other = new_workspace(spark, "test-erase"), new_workspace(spark, "test-without")
    names = {"movie_review_raw": "cid", "user_purchase": "customer_id"}
    for name, key in names.items():
        rows = tables.read_input(spark, odd, name)
        rows.where(f"{key} is null or {key} not in (10007, 10008)").write.parquet(other.path("source", name))
    jobs.full_refresh(spark, jobs.RefreshInputs(*(other.path("source", n) for n in names)), other)
    want = {name: bag(spark.table(name).collect()) for name in jobs.REPORT_NAMES}
    jobs.full_refresh(spark, jobs.RefreshInputs(*(tables.table_path(odd, n) for n in names)), ws)
    first = {r.dataset: r for r in erase_customers(spark, ws, ids).collect()}
    again = {r.dataset: r for r in erase_customers(spark, ws, ids).collect()}
    for name, (folder, key, table) in DATASETS.items():
        left = spark.read.parquet(ws.path(folder))
        assert bag(left.collect()) == bag(spark.read.parquet(other.path(folder)).collect())
        assert first[name].rows_erased > 0 and first[name].rows_kept == left.count()
        assert (again[name].rows_erased, again[name].rows_kept) == (0, left.count())
        if table:
            assert spark.table(ws.table(table)).where(f"{key} = 10007").count() == 0
    assert {name: bag(spark.table(name).collect()) for name in jobs.REPORT_NAMES} == want


def test_only_dates_with_the_customer_are_written_anew(spark):
    path = new_workspace(spark, "test-dates").path("d")
    rows = [(1, "2024-01-01"), (2, "2024-01-01"), (2, "2024-01-02"), (None, "2024-01-02"), (1, "2024-01-03")]
    df = spark.createDataFrame(rows, "k int, ds string").selectExpr("k", "cast(ds as date) ds")
    df.write.partitionBy("ds").parquet(path)

    def files(date: str) -> set:
        return {r[0] for r in spark.read.parquet(path).where(f"ds = '{date}'").select("_metadata.file_path").collect()}

    second = files("2024-01-02")
    # The third date holds nothing but customer 1; a value found nowhere changes nothing.
    assert erase_rows(spark, path, "k", [9]) == (0, 5) and files("2024-01-02") == second
    df.where("ds < '2024-01-03'").write.partitionBy("ds").parquet(path + "2")
    assert erase_rows(spark, path, "k", [1]) == (2, 3)
    assert sorted((r.k or 0, r.ds.day) for r in spark.read.parquet(path).collect()) == [(0, 2), (2, 1), (2, 2)]
    path += "2"
    second = files("2024-01-02")
    assert erase_rows(spark, path, "k", [1]) == (1, 3) and files("2024-01-02") == second


def test_rows_of_a_date_are_not_sorted_by_it(spark, monkeypatch):
    path = new_workspace(spark, "test-unsorted").path("d")
    df = spark.range(6).selectExpr("cast(id % 3 as int) k", "if(id < 3, date'2024-01-01', null) ds")
    df.write.partitionBy("ds").parquet(path)
    calls, replace = [], erasure._replace

    def noted(spark, kept, path, options, date):
        # Spark sorts by a date that is a column, but not by a constant.
        calls.append((kept.columns, date._jc.toString()))
        replace(spark, kept, path, options, date)

    monkeypatch.setattr(erasure, "_replace", noted)
    assert erase_rows(spark, path, "k", [1]) == (2, 4)
    assert [columns for columns, _ in calls] == [["k"], ["k"]] and all("CAST" in date for _, date in calls)
    assert bag(spark.read.parquet(path).collect()) == bag(df.where("k <> 1").collect())
