"""Turn raw documents into packed training sequences.

Toxic documents go first, then near-copies and documents that hold benchmark texts;
personal data in the rest is masked, and the texts are packed into sequences.  Each stage
is written as Parquet and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from buyerlens.llm.tables import new_folder, read
from buyerlens.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic, by a model learnt from the toxic examples."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read(spark, source_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark text."""
    return decontamination.without_benchmarks(docs, read(spark, source_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return personal_data.masked(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and place every piece in a sequence; ids holds the tokens."""
    return packing.packed_documents(docs, tokenizer_path("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_benchmarks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir`` and return the packed pieces."""
    docs = read(spark, source_dir, "documents")
    folder = new_folder(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
