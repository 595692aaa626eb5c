"""Count the tokens of documents, encoding each distinct text once.

Counts are kept in a table under the digest of the text and the digest of the tokenizer
file.  A run joins its documents to that table, encodes only the texts that it lacks and
appends their counts, so a text costs the tokenizer once however often it returns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.tables import new_folder, read, stored
from buyerlens.llm.tokens import encoder, tokenizer_path

CACHE_SCHEMA = "text_digest binary, tokenizer string, n_tokens long"


def _counts(tokenizer: str, digest: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = encoder(tokenizer).encode(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["text_digest"], pa.array([digest] * len(part)), pa.array([len(x) // 4 for x in ids], pa.int64())],
                    ["text_digest", "tokenizer", "n_tokens"],
                )

    return run


def _known(spark: SparkSession, cache: str, digest: str) -> DataFrame:
    """The counts stored for a tokenizer; none if the cache was never written."""
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    return rows.where(F.col("tokenizer") == digest)


def token_counts(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit for each row of ``docs`` (doc_id, text).

    ``cache`` is the folder of the count table; it is made if need be.  A null text counts
    as empty.  Two runs that fill the cache at once may store a text twice, which does no harm.
    """
    spark = docs.sparkSession
    digest = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("text_digest"))
    sizes = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text_digest")
    # Copies of a text are put together where they were read, so even a very frequent text meets
    # its count in a few rows.
    copies = sizes.withColumn("part", F.spark_partition_id()).groupBy("text_digest", "n_bytes", "part")
    rows = stored(copies.agg(F.collect_list(F.struct("doc_id")).alias("docs")), "digests")
    # Each task first drops its own copies, so a frequent text is not gathered in one.
    distinct = texts.select("text_digest", "text").dropDuplicates(["text_digest"])
    misses = distinct.join(_known(spark, cache, digest), "text_digest", "left_anti")
    misses.mapInArrow(_counts(tokenizer, digest), CACHE_SCHEMA).write.mode(
        "append"
    ).parquet(cache)
    counts = _known(spark, cache, digest).groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, "text_digest").select(F.inline("docs"), "n_bytes", "n_tokens").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level token counts of all documents, with a new cache."""
    docs = read(spark, source_dir, "documents")
    return token_counts(docs, tokenizer_path("byte_bpe_50k.json"), new_folder(spark, "token-counts"))
