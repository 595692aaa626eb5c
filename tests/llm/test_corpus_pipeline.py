"""The whole pipeline on the smallest tables: what each stage keeps, and that the packed tokens are the kept texts."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from buyerlens.llm.tables import new_folder, read
from buyerlens.llm.tokens import tokenizer_path


def test_every_stage_passes_on_documents_and_the_last_packs_them(spark, small):
    docs = read(spark, small, "documents")
    columns, folder = docs.columns, new_folder(spark, "test-pipeline")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, before, small).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        if name != "packing":
            assert docs.columns == columns
            assert 0.5 * before.count() < docs.count() <= before.count(), name
            assert docs.join(before, "doc_id", "left_anti").isEmpty()
    plain = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in before.collect()}
    packed = docs.toPandas().sort_values(["doc_id", "piece"])
    assert set(packed.doc_id) == set(texts)
    for doc, own in packed.groupby("doc_id"):
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == plain.encode(texts[doc], add_special_tokens=False).ids + [1]
