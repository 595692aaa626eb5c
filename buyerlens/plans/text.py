"""Review text reports: tokens, stop-word removal, hashed counts, IDF and TF-IDF.

Each function takes ``(spark, source_dir)`` and reads ``movie_review_raw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.functions.stopwords import ENGLISH_STOP_WORDS
from buyerlens.functions.text import placeholder_sentiment, positive_flag, remove_stop_words, tokenize
from buyerlens.operators import text_features as TF
from buyerlens.session import spread
from buyerlens.sources import tables


def _reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review table, spread over the cores for the per-row text work."""
    return spread(tables.reviews(spark, source_dir))


def review_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per token of each review: ``review_id``, ``pos`` and ``token``."""
    r = _reviews(spark, source_dir)
    return r.select("review_id", F.posexplode(tokenize("review_str")).alias("pos", "token")).select(
        "review_id", F.col("pos").cast("int"), "token"
    )


# DuckDB: lower-case, drop trailing separators, split at each separator.
TOKENS_SQL = r"""
CASE WHEN review_str IS NULL THEN NULL
     WHEN lower(review_str) = '' THEN ['']
     WHEN regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split_regex(regexp_replace(lower(review_str), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
END
"""

TOKENIZE_REVIEWS_SQL = f"""
SELECT review_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM (SELECT review_id, {TOKENS_SQL} AS toks FROM movie_review_raw) t,
     range(1, len(toks) + 1) AS r(i)
"""


def review_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per token kept after stop-word removal, with its position among kept tokens."""
    r = _reviews(spark, source_dir)
    terms = remove_stop_words(tokenize("review_str"))
    return r.select("review_id", F.posexplode(terms).alias("pos", "token")).select(
        "review_id", F.col("pos").cast("int"), "token"
    )


_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)

REMOVE_STOP_WORDS_SQL = f"""
WITH toks AS (SELECT review_id, {TOKENS_SQL} AS toks FROM movie_review_raw),
kept AS (SELECT review_id, list_filter(toks, lambda x: NOT list_contains([{_STOP_LIST}], lower(x))) AS terms FROM toks)
SELECT review_id, CAST(i - 1 AS INTEGER) AS pos, terms[i] AS token
FROM kept, range(1, len(terms) + 1) AS r(i)
"""


# MurmurHash3 x86 32-bit (seed 42) of each term's UTF-8 bytes in DuckDB SQL,
# in unsigned 64-bit arithmetic reduced modulo 2^32 after every step.
_M32 = "4294967296::UBIGINT"


def _mix_k(k: str) -> str:
    k1 = f"(({k}) * 3432918353::UBIGINT) % {_M32}"
    k2 = f"((({k1}) << 15) | (({k1}) >> 17)) % {_M32}"
    return f"(({k2}) * 461845907::UBIGINT) % {_M32}"


def _step_h(h: str, k: str) -> str:
    x = f"xor({h}, {_mix_k(k)})"
    r = f"((({x}) << 13) | (({x}) >> 19)) % {_M32}"
    return f"((({r}) * 5::UBIGINT) + 3864292196::UBIGINT) % {_M32}"


def _bucket_counts_sql(width: int = 20) -> str:
    """CTEs ending in ``counts(rid, review_id, bucket, term_count)``, one row id per input row."""
    return f"""
toks AS (SELECT row_number() OVER () AS rid, review_id, {TOKENS_SQL} AS toks FROM movie_review_raw),
kept AS (SELECT rid, review_id, list_filter(toks, lambda x: NOT list_contains([{_STOP_LIST}], lower(x))) AS terms
         FROM toks WHERE toks IS NOT NULL),
occ AS (SELECT rid, review_id, unnest(terms) AS term FROM kept),
t AS (SELECT term, encode(term) AS e FROM (SELECT DISTINCT term FROM occ) d),
b AS (SELECT term, octet_length(e) AS n,
             list_transform(range(octet_length(e)), lambda i: ('0x' || substr(hex(e), 2 * i + 1, 2))::UBIGINT) AS bs
      FROM t),
k AS (SELECT term, n,
             list_transform(range(n // 4), lambda j: bs[4 * j + 1] + (bs[4 * j + 2] << 8)
                            + (bs[4 * j + 3] << 16) + (bs[4 * j + 4] << 24)) AS blocks,
             coalesce(list_sum(list_transform(range(n % 4), lambda i: bs[4 * (n // 4) + i + 1] << (8 * i))), 0)::UBIGINT AS tail
      FROM b),
h AS (SELECT term, n, tail, list_reduce(list_prepend(42::UBIGINT, blocks), lambda h, k: {_step_h('h', 'k')}) AS h0 FROM k),
f1 AS (SELECT term, xor(CASE WHEN n % 4 > 0 THEN xor(h0, {_mix_k('tail')}) ELSE h0 END, n::UBIGINT) AS a FROM h),
f2 AS (SELECT term, (xor(a, a >> 16) * 2246822507::UBIGINT) % {_M32} AS a FROM f1),
f3 AS (SELECT term, (xor(a, a >> 13) * 3266489909::UBIGINT) % {_M32} AS a FROM f2),
buckets AS (SELECT term, CAST(((CASE WHEN xor(a, a >> 16) >= 2147483648 THEN xor(a, a >> 16)::BIGINT - 4294967296
                                     ELSE xor(a, a >> 16)::BIGINT END) % {width} + {width}) % {width} AS INTEGER) AS bucket
            FROM f3),
counts AS (SELECT rid, review_id, bucket, CAST(COUNT(*) AS BIGINT) AS term_count
           FROM occ JOIN buckets USING (term) GROUP BY rid, review_id, bucket),
idf AS (SELECT r.bucket, CAST(coalesce(d.df, 0) AS BIGINT) AS doc_freq, CAST(m.m AS BIGINT) AS num_docs,
               ln((m.m + 1.0) / (coalesce(d.df, 0) + 1.0)) AS idf
        FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range({width})) r
        LEFT JOIN (SELECT bucket, COUNT(DISTINCT rid) AS df FROM counts GROUP BY bucket) d ON r.bucket = d.bucket,
             (SELECT COUNT(*) AS m FROM movie_review_raw WHERE review_str IS NOT NULL) m)
"""


HASHING_TERM_COUNTS_SQL = f"""
WITH {_bucket_counts_sql()}
SELECT review_id, bucket, term_count FROM counts
"""

IDF_WEIGHTS_SQL = f"""
WITH {_bucket_counts_sql()}
SELECT bucket, doc_freq, num_docs, idf FROM idf
"""

REVIEW_TFIDF_FEATURES_SQL = f"""
WITH {_bucket_counts_sql()}
SELECT c.review_id, c.bucket, c.term_count * i.idf AS weight FROM counts c JOIN idf i ON c.bucket = i.bucket
"""


def hashing_term_counts(spark: SparkSession, source_dir: str, width: int = TF.DEFAULT_WIDTH) -> DataFrame:
    """Per review row and hash bucket, the number of its kept terms in the bucket."""
    return TF.bucket_term_counts(_reviews(spark, source_dir), width)


def idf_weights(spark: SparkSession, source_dir: str, width: int = TF.DEFAULT_WIDTH) -> DataFrame:
    """The IDF weight of each hash bucket, fitted over the whole review corpus."""
    return TF.idf_table(_reviews(spark, source_dir), width)


def review_tfidf_features(spark: SparkSession, source_dir: str, width: int = TF.DEFAULT_WIDTH) -> DataFrame:
    """TF-IDF weight of each review row's non-zero buckets, fitted on the same corpus."""
    return TF.tfidf_entries(_reviews(spark, source_dir), width)


def sentiment_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """'positive' for reviews with a feature vector (text not null), else 'neutral'."""
    r = tables.reviews(spark, source_dir)
    return r.select("review_id", "cid", placeholder_sentiment("review_str").alias("sentiment"))


SENTIMENT_LABEL_SQL = """
SELECT review_id, cid, CASE WHEN review_str IS NOT NULL THEN 'positive' ELSE 'neutral' END AS sentiment
FROM movie_review_raw
"""


def positive_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The never-null ``positive_review`` flag derived from the sentiment label."""
    r = tables.reviews(spark, source_dir)
    return r.select(
        "review_id", "cid", positive_flag(placeholder_sentiment("review_str")).alias("positive_review")
    )


POSITIVE_FLAG_SQL = """
SELECT review_id, cid, review_str IS NOT NULL AS positive_review FROM movie_review_raw
"""


def approx_top_terms(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty review terms after stop-word removal.

    Counts are exact: a grouped count combines each term map-side, so even a
    very frequent term costs one row per task before the shuffle, and the top
    ``k`` is a bounded ``TakeOrderedAndProject``.
    """
    r = _reviews(spark, source_dir)
    terms = r.select(F.explode(remove_stop_words(tokenize("review_str"))).alias("term"))
    return (
        terms.where(F.col("term") != "")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy(F.desc("occurrences"), F.asc("term"))
        .limit(k)
    )


APPROX_TOP_TERMS_SQL = f"""
WITH toks AS (SELECT {TOKENS_SQL} AS toks FROM movie_review_raw),
kept AS (SELECT unnest(list_filter(toks, lambda x: NOT list_contains([{_STOP_LIST}], lower(x)))) AS term FROM toks)
SELECT term, CAST(COUNT(*) AS BIGINT) AS occurrences FROM kept WHERE term <> ''
GROUP BY term ORDER BY occurrences DESC, term LIMIT 20
"""
