"""Tokens, stop words, hashed term counts, IDF weights and TF-IDF entries."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from buyerlens.functions.stopwords import ENGLISH_STOP_WORDS
from buyerlens.functions.text import remove_stop_words, tokenize
from buyerlens.operators import text_features as TF
from buyerlens.sources import tables

from .conftest import bag

GOLDEN = [
    ("The  Film, was GOOD.", ["the", "", "film,", "was", "good."], ["", "film,", "good."]),
    (" a b  ", ["", "a", "b"], ["", "b"]),
    ("a\tb\nc", ["a", "b", "c"], ["b", "c"]),
    ("a b", ["a b"], ["a b"]),
    ("", [""], [""]),
    ("   ", [], []),
    ("x\u000by\fz\r\n", ["x", "y", "z"], ["x", "y", "z"]),
    ("NOT bad. Didn't", ["not", "bad.", "didn't"], ["bad."]),
    (None, None, None),
]


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit written out in Python, as a signed 32-bit integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def mix(k: int) -> int:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        return (k * c2) & mask

    h = seed
    n = len(data)
    full = n - n % 4
    for i in range(0, full, 4):
        h ^= mix(int.from_bytes(data[i : i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    if n % 4:
        h ^= mix(int.from_bytes(data[full:], "little"))
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def py_tokens(text):
    if text is None:
        return None
    low = text.lower()
    if low == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_terms(text):
    toks = py_tokens(text)
    return None if toks is None else [t for t in toks if t not in set(ENGLISH_STOP_WORDS)]


def test_golden_tokens_and_terms(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in GOLDEN], "review_str string")
    rows = df.select(tokenize("review_str").alias("t"), remove_stop_words(tokenize("review_str")).alias("f")).collect()
    for (text, toks, terms), row in zip(GOLDEN, rows):
        assert row["t"] == toks, text
        assert row["f"] == terms, text


def test_stop_words_equal_spark_default_list(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokens_and_terms_equal_spark_ml_transformers(spark, folder):
    from .conftest import data_dir

    # Cached so that the filter runs before the ML tokenizer, which fails on null text.
    r = tables.reviews(spark, data_dir(folder)).where(F.col("review_str").isNotNull()).cache()
    ml = StopWordsRemover(inputCol="words", outputCol="ml_terms").transform(
        Tokenizer(inputCol="review_str", outputCol="words").transform(r)
    )
    ours = ml.select(
        F.col("words").alias("ml_tokens"), "ml_terms", tokenize("review_str").alias("t"),
        remove_stop_words(tokenize("review_str")).alias("f"),
    )
    bad = ours.where((F.col("ml_tokens") != F.col("t")) | (F.col("ml_terms") != F.col("f")))
    assert bad.count() == 0


def test_golden_buckets(spark):
    df = spark.createDataFrame(
        [(i, t) for i, t in enumerate(["", "good", "bad", "film", "film,", "great", "movie", "excellent", "é"])],
        "review_id long, review_str string",
    )
    got = {r["review_id"]: r["bucket"] for r in TF.bucket_term_counts(df).collect()}
    assert [got[i] for i in range(9)] == [12, 8, 16, 3, 19, 10, 19, 5, 3]
    for term, bucket in zip(["", "good", "bad", "film", "é"], [12, 8, 16, 3, 3]):
        assert murmur3_x86_32(term.encode("utf-8")) % 20 == bucket


def test_term_counts_equal_brute_force(spark, small):
    r = tables.reviews(spark, small)
    got = Counter((row["review_id"], row["bucket"], row["term_count"]) for row in TF.bucket_term_counts(r).collect())
    want = Counter()
    for row in r.collect():
        terms = py_terms(row["review_str"])
        if not terms:
            continue
        per_bucket = Counter(murmur3_x86_32(t.encode("utf-8")) % 20 for t in terms)
        for b, c in per_bucket.items():
            want[(row["review_id"], b, c)] += 1
    assert got == want


def test_counts_sum_to_kept_terms(spark, odd):
    r = tables.reviews(spark, odd).withColumn("row", F.monotonically_increasing_id())
    counts = TF.bucket_term_counts(r, keep=("row",)).groupBy("row").agg(F.sum("term_count").alias("s"))
    sizes = r.select("row", F.size(remove_stop_words(tokenize("review_str"))).alias("n")).where("n > 0")
    assert sizes.join(counts, "row", "full_outer").where(F.col("s") != F.col("n")).count() == 0
    assert sizes.join(counts, "row", "left_anti").count() == 0


def test_golden_idf_and_tfidf(spark):
    df = spark.createDataFrame(
        [(1, "good film"), (2, "bad film film"), (3, "   "), (4, None)], "review_id long, review_str string"
    )
    idf = {r["bucket"]: (r["doc_freq"], r["num_docs"], r["idf"]) for r in TF.idf_table(df).collect()}
    assert len(idf) == 20
    assert idf[3][0] == 2 and idf[3][1] == 3
    assert idf[3][2] == pytest.approx(math.log(4 / 3), abs=1e-6)
    assert idf[8][2] == pytest.approx(math.log(2), abs=1e-6)
    assert idf[0][2] == pytest.approx(math.log(4), abs=1e-6)
    entries = {(r["review_id"], r["bucket"]): r["weight"] for r in TF.tfidf_entries(df).collect()}
    assert entries[(2, 3)] == pytest.approx(2 * math.log(4 / 3), abs=1e-6)
    assert entries[(2, 16)] == pytest.approx(math.log(2), abs=1e-6)
    assert not any(k[0] in (3, 4) for k in entries)


def test_idf_equals_spark_ml_idf(spark, medium):
    r = tables.reviews(spark, medium)
    docs = TF.with_terms(r).where(F.col("review_str").isNotNull())
    model = TF.text_feature_pipeline().fit(docs).stages[-1]
    ours = {row["bucket"]: row for row in TF.idf_table(r).collect()}
    assert model.numDocs == ours[0]["num_docs"]
    for b in range(20):
        assert model.docFreq[b] == ours[b]["doc_freq"]
        assert model.idf[b] == pytest.approx(ours[b]["idf"], abs=1e-9)


def test_flag_from_features_equals_flag_from_text(spark, odd):
    from buyerlens.plans.jobs import review_flags

    r = tables.reviews(spark, odd)
    assert bag(review_flags(r, with_features=True).collect()) == bag(review_flags(r).collect())


def test_fitted_features_equal_the_plain_pipeline(spark, odd):
    terms = TF.with_terms(tables.reviews(spark, odd))
    model, featured = TF.fit_text_features(terms, keep=("review_id",))
    docs = terms.where(F.col("review_str").isNotNull())
    plain = TF.text_feature_pipeline().fit(docs).transform(docs)
    want = bag(plain.select("review_id", F.col("features").cast("string")).collect())
    assert bag(featured.where("features is not null").select("review_id", F.col("features").cast("string")).collect()) == want
    assert bag(model.transform(docs).select("review_id", F.col("features").cast("string")).collect()) == want
    assert featured.count() == terms.count()


def test_reviews_without_any_text_are_flagged_false(spark):
    from buyerlens.plans.jobs import review_flags

    for rows in ([], [(1, None), (1, None)]):
        df = spark.createDataFrame(rows, "cid int, review_str string")
        assert [tuple(r) for r in review_flags(df, with_features=True).collect()] == [(1, False)] * len(rows)
