"""Read the corpus tables and keep intermediate results in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.session import shared_dir

#: Ids given to rows without a doc_id start here, above every real id.
NAMELESS = 1 << 62
#: Keys are marked in a table of two to this power words of 64 bits.
MARK_WORDS_LOG2 = 18


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one corpus table (documents, labels, pages, benchmark)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """Name a folder of its own, below the shared folder, for one run's files."""
    return f"{shared_dir(spark)}/corpus/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the written table.

    This cuts the lineage: later steps read the files, also after the loss of an
    executor, and row values that depend on the order of a shuffle stay fixed.
    """
    path = new_folder(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id="doc_id", text="text"):
    """The row's doc_id, or for a row without one an id above all real ids, made from its text."""
    made = F.xxhash64(F.coalesce(F.col(text), F.lit(""))).bitwiseAND(F.lit(NAMELESS - 1))
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NAMELESS) + made)


def with_marks(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add the column marked to ``rows``: true where their key is among ``keys`` (key), and for a few others.

    Each of the keys sets a bit in a table of fixed size that goes to the rows.  So only marked
    rows need a join with the keys, and all others stay where they are.
    """
    hashed = F.xxhash64("key")
    word = F.shiftrightunsigned(hashed, 64 - MARK_WORDS_LOG2)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(F.lit(63)).cast("int"))
    marks = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return rows.join(F.broadcast(marks), word == F.col("_word"), "left").select(*rows.columns, found.alias("marked"))
