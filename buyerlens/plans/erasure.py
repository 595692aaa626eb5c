"""Erase customers from everything that a daily run has stored."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.plans import jobs
from buyerlens.session import Workspace, new_workspace, remove_made, shared_dir
from buyerlens.sources import tables

#: The stored datasets of a run: folder in its workspace, column with the customer, and table if it is one.
DATASETS = {
    "landed_reviews": ("raw/movie_review", "cid", None),
    "movie_review": ("tables/movie_review", "cid", "movie_review"),
    "user_purchase": ("tables/user_purchase", "customer_id", "user_purchase"),
    "clean/movie_review": ("clean/movie_review", "cid", None),
    "clean/user_purchase": ("clean/user_purchase", "customer_id", None),
    "user_behaviour_metrics": ("tables/user_behaviour_metrics", "customer_id", "user_behaviour_metrics"),
}
_DATE = "ds"


def erase_rows(spark: SparkSession, path: str, key: str, values: list[int]) -> tuple[int, int]:
    """Rewrite a stored Parquet dataset without the rows whose ``key`` is one of ``values``.

    Returns the numbers of rows erased and kept.  A dataset, or a date of a dated one, that
    holds none of the values is left as it is.  The kept rows are first written aside, and that
    copy goes only after the dataset has been replaced, so a failure in between loses nothing.
    """
    rows = spark.read.parquet(path)
    dated = _DATE in rows.columns
    hit = F.coalesce(F.col(key).isin(values), F.lit(False))
    parts = rows.groupBy(F.col(_DATE) if dated else F.lit(0).alias(_DATE))
    counts = parts.agg(F.count_if(hit).alias("erased"), F.count_if(~hit).alias("kept")).collect()
    affected = [r[_DATE] for r in counts if r.erased]
    # A date that loses all its rows has nothing to replace it, so then the whole dataset is written anew.
    if affected and (not dated or any(r.erased and not r.kept for r in counts)):
        _replace(spark, rows.where(~hit), path, {"partitionOverwriteMode": "static"}, F.col(_DATE) if dated else None)
    else:
        for date in affected:
            # Written with its date as a constant, a date's rows need no sorting by it.
            own = F.lit(date).cast(rows.schema[_DATE].dataType)
            kept = rows.where(~hit & F.col(_DATE).eqNullSafe(own)).drop(_DATE)
            _replace(spark, kept, path, {"partitionOverwriteMode": "dynamic"}, own)
    return sum(r.erased for r in counts), sum(r.kept for r in counts)


def _replace(spark: SparkSession, kept: DataFrame, path: str, options: dict[str, str], date: Column | None) -> None:
    """Write ``kept`` aside and then in place of what is at ``path``, under ``date`` if there is one."""
    aside = f"{shared_dir(spark)}/buyerlens/kept-{uuid.uuid4().hex[:12]}"
    kept.write.parquet(aside)
    copy = spark.read.schema(kept.schema).parquet(aside)
    writer = (copy if date is None else copy.withColumn(_DATE, date)).write.mode("overwrite").options(**options)
    (writer if date is None else writer.partitionBy(_DATE)).parquet(path)
    remove_made(spark, aside)
    spark.catalog.refreshByPath(path)


def erase_customers(spark: SparkSession, workspace: Workspace, customers: list[int]) -> DataFrame:
    """Erase ``customers`` from all datasets of a finished :func:`jobs.full_refresh` and renew its reports.

    Returns dataset, rows_erased and rows_kept.  Afterwards every dataset and report is as if
    the run had never seen these customers; a customer's metrics depend on no other, so the
    metrics of the rest stay.  Doing it again, also after a failure, does no harm.
    """
    result = []
    for name, (folder, key, table) in DATASETS.items():
        result.append((name, *erase_rows(spark, workspace.path(folder), key, customers)))
        if table:
            spark.catalog.refreshTable(workspace.table(table))
    for name, report in jobs.reports(spark.table(workspace.table("user_behaviour_metrics_view"))).items():
        report.createOrReplaceTempView(name)
    return spark.createDataFrame(result, "dataset string, rows_erased long, rows_kept long")


def erased_customers(spark: SparkSession, source_dir: str, customers: tuple[int, ...] = (10007,)) -> DataFrame:
    """Run the daily refresh into a fresh workspace and erase ``customers`` from it."""
    ws = new_workspace(spark, "erase")
    inputs = jobs.RefreshInputs(tables.table_path(source_dir, "movie_review_raw"), tables.table_path(source_dir, "user_purchase"))
    jobs.full_refresh(spark, inputs, ws)
    return erase_customers(spark, ws, list(customers))


ERASED_CUSTOMERS_SQL = """
WITH p AS (SELECT count_if(customer_id = 10007) AS gone, COUNT(*) AS n FROM user_purchase),
r AS (SELECT count_if(cid = 10007) AS gone, COUNT(*) AS n FROM movie_review_raw),
m AS (SELECT count_if(customer_id = 10007) AS gone, COUNT(*) AS n
      FROM (SELECT customer_id FROM user_purchase INTERSECT SELECT cid FROM movie_review_raw) WHERE customer_id IS NOT NULL)
SELECT dataset, gone AS rows_erased, n - gone AS rows_kept FROM (
  SELECT unnest(['landed_reviews', 'movie_review', 'clean/movie_review']) AS dataset, gone, n FROM r
  UNION ALL SELECT unnest(['user_purchase', 'clean/user_purchase']), gone, n FROM p
  UNION ALL SELECT 'user_behaviour_metrics', gone, n FROM m)
"""
