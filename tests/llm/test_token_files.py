"""Token files: exact round trips and keyed access, on small made-up texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from buyerlens.llm.tables import new_folder
from buyerlens.llm.token_files import (
    PerfectHash, TokenFile, find_documents, read_token_files, unmixed, write_token_files,
)
from buyerlens.llm.tokens import tokenizer_path
from buyerlens.llm.words import mixed

NAME = "byte_bpe_50k.json"


def test_the_hash_numbers_all_keys_without_gaps():
    for n in (0, 1, 2, 63, 5000):
        keys = np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64)
        assert sorted(PerfectHash(PerfectHash.of(keys)).find(keys)) == list(range(n))
        assert (unmixed(mixed(keys)) == keys).all()


@pytest.fixture(scope="module")
def texts():
    texts = {k * 3 - 50: f"text {k} with words é {k % 7}\n" * (k % 5) for k in range(200)}
    return texts | {4: "word " * 20_000, 1 << 62: "!!! <|endoftext|>", -(1 << 62): None}


@pytest.fixture(scope="module")
def folder(spark, texts):
    rows = [(*x, "s", 0) for x in texts.items()] + [(7, "first copy", "s", 0), (7, "second copy", "s", 0), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, content string, row int")
    folder = new_folder(spark, "test-tokens")
    write_token_files(docs, folder, tokenizer_path(NAME), ids_per_file=500)
    return folder


def test_files_hold_every_document_in_order(spark, folder, texts):
    plain = Tokenizer.from_file(tokenizer_path(NAME))
    rows = sorted(read_token_files(spark, folder, with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *sorted([*texts, 7, 7])]
    start = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(r.ids))
        if r.doc_id in texts and r.doc_id != 7:
            assert ids == plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        start += len(ids)


def test_documents_are_found_by_their_ids(spark, folder, texts):
    plain = Tokenizer.from_file(tokenizer_path(NAME))
    got = find_documents(spark, folder, [7, 4, 1 << 62, 6, -50]).collect()
    assert sorted(r.doc_id for r in got) == [-50, 4, 7, 7, *([7] if 7 in texts else []), 1 << 62]
    found = {plain.decode(np.frombuffer(r.ids, "<u4")[:-1], skip_special_tokens=False) for r in got}
    assert {texts[4], texts[1 << 62], "first copy", "second copy"} <= found


def test_a_cut_off_file_is_refused_and_an_empty_table_gives_no_rows(spark, folder):
    content = spark.read.format("binaryFile").load(folder).where("length > 0").first().content
    with pytest.raises(ValueError):
        TokenFile(bytes(content[:-5]))
    empty = new_folder(spark, "test-tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), empty, tokenizer_path(NAME))
    assert read_token_files(spark, empty).count() == 0
