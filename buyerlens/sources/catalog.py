"""Warehouse tables and views in the Spark catalog, and dated output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Replace the named table with ``df``; no row of the old content remains.

    ``path`` makes the table external at that location.  Spark refuses to
    overwrite a table that the same plan reads, which protects against
    deleting the input of the write.  For an external connector, pass its
    format and options.
    """
    writer = df.write.format(fmt).mode("overwrite").options(**(options or {}))
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def overwrite_external(df: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Replace a table held by an external connector (named in its ``options``).

    For warehouse connectors that address tables through options rather than
    the Spark catalog, for example ``{"table": "project.dataset.name"}``.
    """
    df.write.format(fmt).options(**options).mode("overwrite").save()


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view by its (qualified) name."""
    return spark.table(name)


def create_table_as(spark: SparkSession, name: str, query: str, path: str | None = None) -> DataFrame:
    """Store the result of a SQL query as table ``name``, replacing any earlier one."""
    overwrite_table(spark.sql(query), name, path)
    return spark.table(name)


def create_or_replace_view(spark: SparkSession, view: str, table: str) -> DataFrame:
    """Publish a replaceable view over ``table`` that follows its columns.

    ``WITH SCHEMA EVOLUTION`` makes the view pick up new or changed columns
    when the table is rebuilt, instead of keeping the columns it was created
    with.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {view} WITH SCHEMA EVOLUTION AS SELECT * FROM {table}")
    return spark.table(view)


def write_dated(df: DataFrame, root: str, dataset: str, run_date: str, date_col: str = "ds") -> str:
    """Write ``df`` as the ``run_date`` partition of ``root/dataset``.

    Dynamic partition overwrite replaces only that date's folder
    (``<root>/<dataset>/ds=<run_date>``), so a rerun of one date neither
    doubles it nor touches other dates.  Returns the dataset folder.
    """
    target = f"{root.rstrip('/')}/{dataset}"
    (
        df.withColumn(date_col, F.lit(run_date).cast("date"))
        .write.partitionBy(date_col)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(target)
    )
    return target


def dated_row_counts(spark: SparkSession, root: str, datasets: list[str], date_col: str = "ds") -> DataFrame:
    """Rows stored per dataset and run date under ``root``."""
    parts = [
        spark.read.parquet(f"{root.rstrip('/')}/{d}")
        .groupBy(F.col(date_col).cast("date").alias("run_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(d).alias("dataset"), "run_date", "row_count")
        for d in datasets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out
