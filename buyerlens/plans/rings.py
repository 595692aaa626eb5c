"""Rings of customers who published the same review texts, a sign of made-up reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.functions.text import tokenize
from buyerlens.plans.text import TOKENS_SQL
from buyerlens.session import spread, stored
from buyerlens.sources import tables


def shared_texts(reviews: DataFrame, min_words: int) -> DataFrame:
    """Each customer (``cid``) with the digest of every text that other customers wrote, too.

    Texts are compared by their words in order; those with fewer than ``min_words`` are left out.
    """
    words = F.filter(tokenize("review_str"), lambda word: word != "")
    texts = reviews.where("cid is not null").select("cid", words.alias("words")).where(F.size("words") >= min_words)
    texts = stored(texts.select("cid", F.sha2(F.array_join("words", " "), 256).alias("text")).distinct(), "texts")
    return _still_shared(texts)


def _still_shared(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose text occurs in more than one row."""
    return texts.join(texts.groupBy("text").count().where("count > 1").select("text"), "text", "left_semi")


def connected(links: DataFrame) -> DataFrame:
    """Each customer of ``links`` (cid, text) with a ``ring``: equal for all who are linked through texts.

    At first every customer is a ring.  In each turn all rings that share a text with others move
    into the first of them, and texts that are left with a single ring are done.  No pairs are
    made, so a text with many writers costs one row for each.  The order of the rings is drawn
    anew in each turn, so that long chains shrink by a share of their length, not by one ring.
    """
    rings = stored(links.select("cid", F.col("cid").alias("ring")).distinct(), "rings")
    links = stored(links.select(F.col("cid").alias("ring"), "text"), "links")
    turn = 0
    while not links.isEmpty():
        turn += 1
        place = F.struct(F.xxhash64("ring", F.lit(turn)).alias("place"), "ring")
        first = links.groupBy("text").agg(F.min(place).alias("first"))
        moves = links.join(first, "text").groupBy("ring").agg(F.min("first")["ring"].alias("into"))
        moves = stored(moves, "moves")
        rings = stored(rings.join(moves, "ring", "left").select("cid", F.coalesce("into", "ring").alias("ring")), "rings")
        links = stored(links.join(moves, "ring").select(F.col("into").alias("ring"), "text").distinct(), "links")
        links = stored(_still_shared(links), "links")
    return rings


def review_rings(spark: SparkSession, source_dir: str, min_words: int = 5) -> DataFrame:
    """Customers linked by copied review texts, with the size of their ring and their copied texts."""
    links = stored(shared_texts(spread(tables.reviews(spark, source_dir)), min_words), "shared-texts")
    members = connected(links).join(links.groupBy("cid").agg(F.count("*").alias("copied_texts")), "cid")
    rings = members.groupBy("ring").agg(F.min("cid").alias("first"), F.count("*").alias("customers"))
    return members.join(rings, "ring").select("cid", F.col("first").alias("ring"), "customers", "copied_texts")


REVIEW_RINGS_SQL = f"""
WITH RECURSIVE t AS (SELECT DISTINCT cid, list_filter({TOKENS_SQL}, lambda w: w <> '') AS words FROM movie_review_raw
                     WHERE cid IS NOT NULL AND review_str IS NOT NULL),
s AS (SELECT cid, words FROM t WHERE len(words) >= 5 QUALIFY COUNT(*) OVER (PARTITION BY words) > 1),
reached AS (SELECT cid, cid AS other FROM s
            UNION SELECT r.cid, b.cid FROM reached r JOIN s a ON a.cid = r.other JOIN s b ON b.words = a.words),
rings AS (SELECT cid, min(other) AS ring, COUNT(*) AS customers FROM reached GROUP BY cid)
SELECT cid, ring, customers, COUNT(*) AS copied_texts FROM rings JOIN s USING (cid) GROUP BY ALL
"""
