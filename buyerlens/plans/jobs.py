"""The daily customer-analytics jobs.

* :func:`review_job` turns raw reviews into the ``movie_review`` table.
* :func:`purchase_job` loads purchases into the ``user_purchase`` table.
* :func:`process_data_job` runs both for one run id, reviews first.
* :func:`publish_metrics` builds ``user_behaviour_metrics`` and its view.
* :func:`write_clean_outputs` keeps a dated copy of each dataset.
* :func:`full_refresh` is the whole daily run: land, load, publish, report.

Jobs run their actions in order and block on each, so the metrics table is
finished before the view and the reports read it.  Tables are replaced
whole, so rerunning a job (also after a failure half-way) leaves the same
tables as one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from buyerlens.functions.text import has_text, placeholder_sentiment, positive_flag
from buyerlens.operators import metrics as M
from buyerlens.operators import reports as R
from buyerlens.operators import text_features as TF
from buyerlens.plans.behaviour import USER_BEHAVIOUR_METRICS_SQL
from buyerlens.schemas import INPUT_SCHEMAS
from buyerlens.session import Workspace, new_workspace, spread
from buyerlens.sources import catalog, tables
from buyerlens.sources import csv as C

REPORT_NAMES = (
    "top_5_customers_by_amount_spent",
    "top_5_customers_by_positive_reviews",
    "correlation_amount_spent_vs_reviews",
)


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by the next action on ``df``."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def review_flags(reviews: DataFrame, with_features: bool = False, width: int = TF.DEFAULT_WIDTH) -> DataFrame:
    """``cid`` and ``positive_review`` for every review row.

    A review is positive when it has a text feature vector, which holds
    exactly when its text is not null.  With ``with_features`` the TF-IDF
    pipeline is fitted and applied and the flag is read off the vectors;
    otherwise the flag is taken from the text directly and the features are
    skipped, which gives the same flag without splitting the text.
    """
    if not with_features:
        return reviews.select("cid", has_text("review_str").alias("positive_review"))
    _, featured = TF.fit_text_features(TF.with_terms(reviews), width, keep=("cid",))
    # Rows without text get no vector, so the placeholder rule labels them neutral.
    return featured.select("cid", positive_flag(placeholder_sentiment("features")).alias("positive_review"))


def review_job(
    spark: SparkSession,
    reviews: DataFrame,
    table: str,
    path: str | None = None,
    with_features: bool = True,
) -> int:
    """Write ``table`` (cid, positive_review) from raw reviews; returns the input row count.

    The TF-IDF features are fitted and computed on the way and the flag is read
    from them; ``with_features=False`` skips them for the same flag in one pass
    over the text.  Null text does not fail the job; it gives a false flag.
    """
    # Every review gives one flag; counting flags leaves out the passes that fit the features.
    counted, obs = _counted(review_flags(reviews, with_features), "review_rows")
    catalog.overwrite_table(counted, table, path)
    rows = obs.get["rows"]
    print(f"Movie reviews count: {rows}")
    return rows


def purchase_job(spark: SparkSession, purchases: DataFrame, table: str, path: str | None = None) -> int:
    """Write ``table`` with every purchase row unchanged; returns the input row count.

    The rows are counted while they are written (in the writing tasks, so a
    retried stage does not count twice); a small input is spread over the
    cores first so that the write runs in parallel.
    """
    counted, obs = _counted(spread(purchases), "purchase_rows")
    catalog.overwrite_table(counted, table, path)
    rows = obs.get["rows"]
    print(f"User purchases count: {rows}")
    return rows


def table_counts(spark: SparkSession, names: dict[str, str], extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Row count of each written table, read back from the catalog."""
    parts = []
    for label, table in names.items():
        part = spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), *[v.alias(k) for k, v in (extra or {}).items()], "row_count"
        )
        parts.append(part)
    return reduce(DataFrame.unionAll, parts)


def process_data_job(
    spark: SparkSession,
    reviews: DataFrame,
    purchases: DataFrame,
    database: str,
    run_id: str,
    root: str | None = None,
) -> DataFrame:
    """The processing step of the daily run for one run id.

    Writes ``movie_review`` and then ``user_purchase`` in ``database``,
    replacing both, and returns each table's row count with the run id.  A
    failure in the second write leaves the first table new and the second
    old; rerunning the job replaces both.
    """
    print(f"Run ID: {run_id}")
    review_job(spark, reviews, f"{database}.movie_review", _path(root, "movie_review"))
    purchase_job(spark, purchases, f"{database}.user_purchase", _path(root, "user_purchase"))
    return table_counts(
        spark,
        {"movie_review": f"{database}.movie_review", "user_purchase": f"{database}.user_purchase"},
        {"run_id": F.lit(run_id)},
    ).select("table_name", "run_id", "row_count")


def _path(root: str | None, name: str) -> str | None:
    return None if root is None else f"{root.rstrip('/')}/tables/{name}"


def publish_metrics(spark: SparkSession, database: str, root: str | None = None) -> DataFrame:
    """Rebuild ``user_behaviour_metrics`` from the two tables and publish its view.

    The metrics are computed from ``user_purchase`` and ``movie_review`` in
    ``database``, stored as a table (replacing the old one) and exposed
    through ``user_behaviour_metrics_view``.  Returns the view.
    """
    metrics = M.user_behaviour_metrics(
        spark.table(f"{database}.user_purchase"), spark.table(f"{database}.movie_review")
    )
    catalog.overwrite_table(metrics, f"{database}.user_behaviour_metrics", _path(root, "user_behaviour_metrics"))
    return catalog.create_or_replace_view(
        spark, f"{database}.user_behaviour_metrics_view", f"{database}.user_behaviour_metrics"
    )


def reports(metrics: DataFrame, k: int = 5) -> dict[str, DataFrame]:
    """The three daily reports over the metrics, by report name."""
    return {
        "top_5_customers_by_amount_spent": R.top_k(metrics, "amount_spent", k),
        "top_5_customers_by_positive_reviews": R.top_k(metrics, "num_positive_reviews", k),
        "correlation_amount_spent_vs_reviews": R.correlation(metrics, "amount_spent", "num_reviews"),
    }


def report_rows(named: dict[str, DataFrame]) -> DataFrame:
    """The reports as one table of ``report, rank, customer_id, value``."""
    top_spend = named["top_5_customers_by_amount_spent"]
    top_reviews = named["top_5_customers_by_positive_reviews"]
    corr = named["correlation_amount_spent_vs_reviews"]
    return (
        top_spend.select(
            F.lit("top_5_customers_by_amount_spent").alias("report"),
            "rank",
            "customer_id",
            F.col("amount_spent").cast("double").alias("value"),
        )
        .unionAll(
            top_reviews.select(
                F.lit("top_5_customers_by_positive_reviews").alias("report"),
                "rank",
                "customer_id",
                F.col("num_positive_reviews").cast("double").alias("value"),
            )
        )
        .unionAll(
            corr.select(
                F.lit("correlation_amount_spent_vs_reviews").alias("report"),
                F.lit(1).alias("rank"),
                F.lit(None).cast("int").alias("customer_id"),
                F.col("correlation").alias("value"),
            )
        )
    )


def flagged_reviews(reviews: DataFrame) -> DataFrame:
    """The ``movie_review`` dataset: cid and the placeholder flag per review row."""
    return reviews.select("cid", has_text("review_str").alias("positive_review"))


def write_clean_outputs(reviews: DataFrame, purchases: DataFrame, root: str, run_date: str) -> None:
    """Dated copies: ``clean/movie_review/ds=<date>`` and ``clean/user_purchase/ds=<date>``."""
    catalog.write_dated(flagged_reviews(reviews), f"{root}/clean", "movie_review", run_date)
    catalog.write_dated(spread(purchases), f"{root}/clean", "user_purchase", run_date)


@dataclass(frozen=True)
class RefreshInputs:
    """Where the daily run reads its inputs (Parquet datasets or CSV files)."""

    reviews: str
    purchases: str
    fmt: str = "parquet"


def read_input(spark: SparkSession, path: str, fmt: str, name: str) -> DataFrame:
    """Read one input dataset (Parquet, CSV, ...) with its declared schema."""
    return _read(spark, path, fmt, name)


def _read(spark: SparkSession, path: str, fmt: str, name: str) -> DataFrame:
    if fmt == "csv":
        return C.read_csv(spark, path, INPUT_SCHEMAS[name])
    return spark.read.schema(INPUT_SCHEMAS[name]).format(fmt).load(path)


def land_raw(spark: SparkSession, source: str, target: str, fmt: str, name: str) -> DataFrame:
    """Copy an input dataset record by record into the raw zone, replacing the old copy."""
    df = _read(spark, source, fmt, name)
    if fmt == "csv":
        C.write_csv(df, target)
    else:
        df.write.mode("overwrite").format(fmt).save(target)
    return _read(spark, target, fmt, name)


def full_refresh(
    spark: SparkSession,
    inputs: RefreshInputs,
    workspace: Workspace,
    run_date: str = "2023-12-31",
) -> DataFrame:
    """The daily run for one run date; returns the three reports as rows.

    Steps, each finished before the next starts: land a raw copy of the review
    input; write ``movie_review`` and ``user_purchase``; rebuild
    ``user_behaviour_metrics`` and its view; write dated copies of both
    datasets under ``clean/<dataset>/ds=<run date>``; register the reports as
    temporary views named after them.
    """
    root, db = workspace.root, workspace.database
    landed = land_raw(spark, inputs.reviews, f"{root}/raw/movie_review", inputs.fmt, "movie_review_raw")
    purchases = _read(spark, inputs.purchases, inputs.fmt, "user_purchase")
    review_job(spark, landed, f"{db}.movie_review", _path(root, "movie_review"))
    purchase_job(spark, purchases, f"{db}.user_purchase", _path(root, "user_purchase"))
    view = publish_metrics(spark, db, root)
    write_clean_outputs(landed, purchases, root, run_date)
    named = reports(view)
    for name, df in named.items():
        df.createOrReplaceTempView(name)
    return report_rows(named)


def flag_landed_reviews(spark: SparkSession, source: str, workspace: Workspace, fmt: str = "csv") -> DataFrame:
    """Land a review file in the raw zone, write ``movie_review`` from the copy and return its reviews with their flags."""
    landed = land_raw(spark, source, f"{workspace.root}/raw/movie_review", fmt, "movie_review_raw")
    review_job(spark, landed, workspace.table("movie_review"), _path(workspace.root, "movie_review"), with_features=False)
    return landed.withColumn("positive_review", has_text("review_str"))


# ---------------------------------------------------------------------------
# Runs over a folder of input tables


def daily_refresh(spark: SparkSession, source_dir: str, run_date: str = "2023-12-31") -> DataFrame:
    """The daily run over ``source_dir`` into a fresh workspace; returns the reports."""
    ws = new_workspace(spark, "refresh")
    inputs = RefreshInputs(
        reviews=tables.table_path(source_dir, "movie_review_raw"),
        purchases=tables.table_path(source_dir, "user_purchase"),
    )
    return full_refresh(spark, inputs, ws, run_date)


def review_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the review job into a fresh workspace and return ``movie_review``."""
    ws = new_workspace(spark, "reviews")
    review_job(spark, tables.reviews(spark, source_dir), ws.table("movie_review"), ws.path("tables", "movie_review"))
    return spark.table(ws.table("movie_review"))


def purchase_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the purchase job into a fresh workspace and return ``user_purchase``."""
    ws = new_workspace(spark, "purchases")
    purchase_job(spark, tables.purchases(spark, source_dir), ws.table("user_purchase"), ws.path("tables", "user_purchase"))
    return spark.table(ws.table("user_purchase"))


def process_data(spark: SparkSession, source_dir: str, run_id: str = "manual") -> DataFrame:
    """Run the processing step over ``source_dir`` into a fresh workspace."""
    ws = new_workspace(spark, "process")
    return process_data_job(
        spark, tables.reviews(spark, source_dir), tables.purchases(spark, source_dir), ws.database, run_id, ws.root
    )


def stored_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the behaviour metrics from the inputs, store them as ``user_behaviour_metrics``
    in a fresh workspace (replacing any earlier table of that name) and return the table."""
    ws = new_workspace(spark, "metrics")
    metrics = M.user_behaviour_metrics(
        tables.purchases(spark, source_dir), flagged_reviews(tables.reviews(spark, source_dir))
    )
    name = ws.table("user_behaviour_metrics")
    catalog.overwrite_table(metrics, name, ws.path("tables", "user_behaviour_metrics"))
    return spark.table(name)


def published_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both tables, publish the metrics table and view, and read the view."""
    ws = new_workspace(spark, "publish")
    review_job(spark, tables.reviews(spark, source_dir), ws.table("movie_review"), ws.path("tables", "movie_review"))
    purchase_job(spark, tables.purchases(spark, source_dir), ws.table("user_purchase"), ws.path("tables", "user_purchase"))
    publish_metrics(spark, ws.database, ws.root)
    return spark.table(ws.table("user_behaviour_metrics_view"))


def dated_clean_outputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write dated copies for 2024-01-01, 2024-01-02 and 2024-01-01 again; count rows per date."""
    ws = new_workspace(spark, "dated")
    reviews = tables.reviews(spark, source_dir)
    purchases = tables.purchases(spark, source_dir)
    for day in ("2024-01-01", "2024-01-02", "2024-01-01"):
        write_clean_outputs(reviews, purchases, ws.root, day)
    return catalog.dated_row_counts(spark, f"{ws.root}/clean", ["movie_review", "user_purchase"])


# ---------------------------------------------------------------------------
# Plain SQL statements of what the jobs publish (DuckDB dialect, inputs as views)

REVIEW_JOB_SQL = """
SELECT cid, review_str IS NOT NULL AS positive_review FROM movie_review_raw
"""

PROCESS_DATA_JOB_SQL = """
SELECT 'movie_review' AS table_name, 'manual' AS run_id, CAST(COUNT(*) AS BIGINT) AS row_count FROM movie_review_raw
UNION ALL SELECT 'user_purchase', 'manual', CAST(COUNT(*) AS BIGINT) FROM user_purchase
"""

PURCHASE_JOB_SQL = """
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country
FROM user_purchase
"""

DATED_CLEAN_OUTPUTS_SQL = """
SELECT d.dataset, d.run_date, d.row_count
FROM (SELECT 'movie_review' AS dataset, CAST(COUNT(*) AS BIGINT) AS row_count FROM movie_review_raw
      UNION ALL SELECT 'user_purchase', CAST(COUNT(*) AS BIGINT) FROM user_purchase) c,
     LATERAL (SELECT c.dataset, run_date, c.row_count
              FROM (VALUES (DATE '2024-01-01'), (DATE '2024-01-02')) v(run_date)) d
"""

FULL_REFRESH_SQL = f"""
WITH m AS ({USER_BEHAVIOUR_METRICS_SQL}),
s AS (SELECT customer_id, amount_spent,
             row_number() OVER (ORDER BY amount_spent DESC NULLS LAST, customer_id) AS rk FROM m),
p AS (SELECT customer_id, num_positive_reviews,
             row_number() OVER (ORDER BY num_positive_reviews DESC NULLS LAST, customer_id) AS rk FROM m),
c AS (SELECT corr(CAST(amount_spent AS DOUBLE), CAST(num_reviews AS DOUBLE)) AS r FROM m)
SELECT 'top_5_customers_by_amount_spent' AS report, CAST(rk AS INTEGER) AS rank, customer_id,
       CAST(amount_spent AS DOUBLE) AS value FROM s WHERE rk <= 5
UNION ALL
SELECT 'top_5_customers_by_positive_reviews', CAST(rk AS INTEGER), customer_id,
       CAST(num_positive_reviews AS DOUBLE) FROM p WHERE rk <= 5
UNION ALL
SELECT 'correlation_amount_spent_vs_reviews', 1, CAST(NULL AS INTEGER),
       CASE WHEN isnan(r) THEN NULL ELSE r END FROM c
"""
