"""Keep per-customer totals up to date by merging batches into a keyed state table.

Instead of recomputing the behaviour metrics from all history, each new batch
of purchases and reviews is reduced to one row per customer and merged into
a stored table keyed by ``customer_id`` that holds the raw totals S, P, R and
R+.  Existing customers are updated, new ones inserted.  A log records every
merged batch id, so merging a batch again is a no-op.

Each merge writes a new version of the state table (copy-on-write, like a
``MERGE`` into a Parquet table without a transaction log) and then appends
the batch id and version to the log.  The log entry is the commit: a merge
that fails half-way leaves an unreferenced version folder that the retry
overwrites, and readers always see the last committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from buyerlens.operators.metrics import AMOUNT_TYPE, apply_fanout

STATE_COLUMNS = ("customer_id", "amount_spent", "num_lines", "num_reviews", "num_positive_reviews")

_LOG_SCHEMA = StructType([StructField("batch_id", LongType()), StructField("version", LongType())])


def batch_totals(purchases: DataFrame | None, reviews: DataFrame | None) -> DataFrame:
    """One row per customer of the batch with its S, P, R and R+ contributions.

    ``reviews`` needs ``cid`` and ``positive_review``.  Either side may be
    missing from a batch.
    """
    parts = []
    if purchases is not None:
        parts.append(
            purchases.where(F.col("customer_id").isNotNull()).select(
                "customer_id",
                (F.col("quantity") * F.col("unit_price")).cast(AMOUNT_TYPE).alias("amount"),
                F.lit(1).alias("line"),
                F.lit(0).alias("review"),
                F.lit(0).alias("positive"),
            )
        )
    if reviews is not None:
        parts.append(
            reviews.where(F.col("cid").isNotNull()).select(
                F.col("cid").alias("customer_id"),
                F.lit(None).cast(AMOUNT_TYPE).alias("amount"),
                F.lit(0).alias("line"),
                F.lit(1).alias("review"),
                F.col("positive_review").cast("int").alias("positive"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("customer_id").agg(
        F.sum("amount").cast(AMOUNT_TYPE).alias("amount_spent"),
        F.sum("line").cast("bigint").alias("num_lines"),
        F.sum("review").cast("bigint").alias("num_reviews"),
        F.coalesce(F.sum("positive"), F.lit(0)).cast("bigint").alias("num_positive_reviews"),
    )


def _add_amounts(a: F.Column, b: F.Column) -> F.Column:
    """Sum of two partial amounts where null means 'no line with an amount yet'."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b).cast(AMOUNT_TYPE)


def merge_totals(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` into ``state`` by ``customer_id``: add totals, insert new keys."""
    s = state.alias("s")
    d = delta.alias("d")
    joined = s.join(d, F.col("s.customer_id") == F.col("d.customer_id"), "full_outer")

    def add(c: str) -> F.Column:
        return (F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).cast("bigint")

    return joined.select(
        F.coalesce(F.col("s.customer_id"), F.col("d.customer_id")).alias("customer_id"),
        _add_amounts(F.col("s.amount_spent"), F.col("d.amount_spent")).alias("amount_spent"),
        add("num_lines").alias("num_lines"),
        add("num_reviews").alias("num_reviews"),
        add("num_positive_reviews").alias("num_positive_reviews"),
    )


class CustomerTotalsStore:
    """A versioned per-customer totals table with a log of merged batches."""

    def __init__(self, spark: SparkSession, root: str):
        """Open the store at ``root``, creating an empty batch log on first use."""
        self.spark = spark
        self.root = root.rstrip("/")
        # Appending no rows creates the log folder once and changes nothing after.
        spark.createDataFrame([], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path())

    def _log_path(self) -> str:
        return f"{self.root}/batches"

    def _version_path(self, version: int) -> str:
        return f"{self.root}/state/v={version:08d}"

    def _log(self) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path())

    def current_version(self) -> int | None:
        row = self._log().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def is_merged(self, batch_id: int) -> bool:
        return self._log().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def _empty_state(self) -> DataFrame:
        schema = batch_totals(
            self.spark.createDataFrame([], "customer_id int, quantity int, unit_price decimal(8,3)"), None
        ).schema
        return self.spark.createDataFrame([], schema)

    def state(self) -> DataFrame:
        """The committed totals: one row per customer seen so far."""
        version = self.current_version()
        if version is None:
            return self._empty_state()
        return self.spark.read.parquet(self._version_path(version))

    def merge(self, batch_id: int, purchases: DataFrame | None, reviews: DataFrame | None) -> bool:
        """Merge one batch; returns False when the batch was merged before."""
        log = self._log().agg(
            F.max("version").alias("v"), F.count_if(F.col("batch_id") == batch_id).alias("seen")
        ).first()
        if log["seen"] > 0:
            return False
        current = None if log["v"] is None else int(log["v"])
        new_version = 0 if current is None else current + 1
        state = self._empty_state() if current is None else self.spark.read.parquet(self._version_path(current))
        merged = merge_totals(state, batch_totals(purchases, reviews))
        merged.write.mode("overwrite").parquet(self._version_path(new_version))
        self.spark.createDataFrame([(batch_id, new_version)], _LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self._log_path())
        return True

    def metrics(self) -> DataFrame:
        """The published behaviour metrics: customers with both purchases and reviews."""
        both = self.state().where((F.col("num_lines") > 0) & (F.col("num_reviews") > 0))
        return apply_fanout(both)
