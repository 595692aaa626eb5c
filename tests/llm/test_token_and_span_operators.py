"""Packing, token counts, archives, personal data and the byte model on small made-up rows."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from buyerlens.llm import compression_model, packing, personal_data, token_counts, web_archive
from buyerlens.llm.tables import new_folder, stored
from buyerlens.llm.tokens import tokenizer_path

TEXTS = ["a  b   c", "It's\n\n two <|endoftext|> x", None, "", "word " * 3000, "\x1c !\x1f a \0", "a  b   c", " "]


def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_packed_sequences_hold_every_token_once(spark):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.packed_documents(documents(spark), path, capacity=64, with_ids=True).toPandas()
    plain = Tokenizer.from_file(path)
    for doc, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == plain.encode(TEXTS[doc] or "", add_special_tokens=False).ids + [1]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 64
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // 64)


def test_token_ids_are_written_once_and_never_shuffled(spark, monkeypatch):
    tables = []

    def watched(df, *args, **options):
        tables.append(df)
        return stored(df, *args, **options)

    monkeypatch.setattr(packing, "stored", watched)
    # Made-up texts of few different lengths, cut by several tasks.
    docs = spark.createDataFrame([(k, "word " * (k % 5)) for k in range(200)], "doc_id long, text string")
    rows = packing.packed_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=16, with_ids=True)
    (pieces,) = (df for df in tables if "ids" in df.columns)
    assert pieces.select("_part").distinct().count() > 1
    assert "Exchange" not in pieces._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    places = [(r.sequence_id, r.offset + k) for r in rows.collect() for k in range(r.length)]
    assert len(places) == len(set(places)) == rows.agg(F.sum("length")).first()[0]
    assert all(0 <= at < 16 for _, at in places)


def test_plans_come_close_to_the_fewest_sequences():
    lengths = np.random.default_rng(2).lognormal(6, 1, 20_000).astype(int).clip(1, 4096)
    rows, n = packing.plan_sequences(np.bincount(lengths, minlength=4097))
    assert rows[:, 2].sum() == len(lengths)
    assert n <= 1.002 * lengths.sum() / 4096 + 1


def test_token_counts_equal_the_library_and_fill_the_cache_once(spark):
    path, cache = tokenizer_path("byte_bpe_50k.json"), new_folder(spark, "test-cache")
    plain = Tokenizer.from_file(path)
    for _ in range(2):
        for row in token_counts.token_counts(documents(spark), path, cache).collect():
            text = TEXTS[row.doc_id] or ""
            assert row.n_tokens == len(plain.encode(text, add_special_tokens=False).ids)
            assert row.n_bytes == len(text.encode())
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


def test_archive_round_trip_resolves_revisits(spark):
    # Made-up pages; the shared one contains what looks like the end of a record.
    shared = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 60
    pages = [(1, "http://a/1", shared), (2, "http://a/2", shared), (3, "u\r\nX: y", "short"), (4, None, "short"), (5, "u", None), (None, "u", shared)]
    folder = new_folder(spark, "test-archive")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in web_archive.read_archive(spark, folder, with_html=True).collect()}
    assert len(got) == 6
    for page, _, html in pages:
        assert got[page].html == (html or "") and got[page].payload_bytes == len((html or "").encode())
    assert {k: v.refers_to for k, v in got.items() if v.record_type == "revisit"} == {1: 2, None: 2}


def test_archive_files_are_limited_by_bytes(spark):
    # Made-up pages of many sizes; payloads of over 100 bytes leave the files of 40 records.
    pages = [(k, "u", chr(97 + k % 26) * (k * k)) for k in range(120)]
    folder = new_folder(spark, "test-sizes")
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    web_archive.write_archive(df, folder, records_per_file=40, bytes_per_file=4000)
    got = web_archive.read_archive(spark, folder).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in got} == {
        k: (len(html), hashlib.sha1(html.encode()).hexdigest()) for k, _, html in pages
    }
    files = spark.read.format("binaryFile").load(folder).select("content").collect()
    sizes = [[int(n) for n in re.findall(rb"\r\n\r\nHTTP.*?Content-Length: (\d+)", gzip.decompress(f.content), re.S)] for f in files]
    assert sum(map(len, sizes)) == 120 == len(got)
    assert all(len(own) == 1 or (sum(own) <= 4000 and len(own) <= 40) for own in sizes)


def test_archive_of_no_pages(spark):
    folder = new_folder(spark, "test-no-pages")
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert web_archive.read_archive(spark, folder).count() == 0


def test_archive_dates_are_in_utc(spark):
    folder, before = new_folder(spark, "test-dates"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        web_archive.write_archive(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    lines = [r.value for r in spark.read.text(folder).collect() if r.value.startswith("WARC-Date: ")]
    written = dt.datetime.strptime(lines[0].strip(), "WARC-Date: %Y-%m-%dT%H:%M:%SZ")
    assert abs(dt.datetime.now(dt.UTC).replace(tzinfo=None) - written) < dt.timedelta(minutes=10)


def test_personal_data_is_found_and_masked(spark):
    # Made-up personal data.
    texts = [
        "é bob@mail.example.com, +1 (219) 555-0123 and 10.0.0.1",
        "card 4111 1111 1111 1111 but not 4111 1111 1111 1112, nor 999.1.1.1",
        None,
        "1 " * 5000 + "a" * 20000,
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_spans(df).collect()}
    assert found[0] == [("email", 2, 22), ("ip", 46, 54), ("phone", 24, 41)]
    assert found[1] == [("card", 5, 24)] and found[2] == found[3] == []
    clean = personal_data.masked(df)
    assert clean.columns == df.columns
    by_id = {r.doc_id: r.text for r in clean.collect()}
    assert by_id[0] == "é <email>, <phone> and <ip>"
    assert by_id[2] is None and by_id[3] == texts[3]


def test_byte_model_gives_probabilities_that_add_up(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["abracadabra", "abra", "cad", "", None])], "doc_id long, text string")
    counts = docs.select("text").mapInArrow(compression_model._counted(2), "kind byte, key long, n long")
    trie = compression_model.ContextTrie(counts.where("kind = 1").groupBy("key").agg(F.sum("n").alias("n")), 2)
    contexts = (b"ab", b"br", b"zz", b"za", b"\xff\xff")
    keys = [((int.from_bytes(context) << 8) + byte, context) for context in contexts for byte in range(256)]
    priced = trie.priced(spark.createDataFrame(keys, "key long, name binary"))
    for row in priced.groupBy("name").agg(F.sum(F.pow(F.lit(10.0), "score")).alias("p")).collect():
        assert abs(row.p - 1) < 1e-9
    scored = {r.doc_id: r for r in compression_model.text_scores(docs, docs, order=2).collect()}
    assert scored[3].score == scored[4].score < 0 and scored[0].n_tokens == 2
    assert compression_model.text_scores(docs, docs.limit(0), order=2).count() == 5
    assert compression_model.text_scores(docs.limit(0), docs).count() == 0


def test_counting_needs_no_more_memory_for_a_batch_with_much_text(monkeypatch):
    monkeypatch.setattr(compression_model, "HELD_KEYS", 100_000, raising=False)
    # Made-up letters without any order, so nearly every run of six occurs once.
    texts = ["".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyz ", k=200_000)) for k in range(12)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    try:
        runs = words = 0
        for part in compression_model._counted(5)(iter([batch])):
            kind, n = part["kind"].to_numpy(), part["n"].to_numpy()
            runs, words = runs + n[kind == 1].sum(), words + n[kind == 0].sum()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (runs, words) == (12 * 200_001, sum(len(t.split()) for t in texts))
    assert peak < 60_000_000


def test_scores_do_not_depend_on_what_the_tasks_hold(spark):
    # Made-up words; some texts are not learnt from.
    pick = random.Random(1)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(60)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(0, 80))) for _ in range(60)] + ["zzz \U0001f600 new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = docs.where("doc_id % 3 > 0 and doc_id < 60")
    every, few = ({r.doc_id: r for r in compression_model.text_scores(docs, training, most_runs=n).collect()} for n in (10**6, 50))
    counts = Counter(w for k, t in enumerate(texts[:60]) if k % 3 for w in [*t.lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    for k, text in enumerate(texts):
        assert abs(every[k].score - few[k].score) < 1e-9 * abs(every[k].score)
        tokens = [*text.lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens)
        assert abs(every[k].base_score - base) < 1e-9 * abs(base)
        assert (every[k].n_tokens, every[k].n_known, every[k].train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
