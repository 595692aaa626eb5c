"""Score texts by how well a byte model of the corpus predicts them.

The model is a trie of byte contexts.  A byte that was never seen after the longest
context is looked for after the next shorter one, at the price of an escape, and bytes
that the longer context offers are left out there.  The whole trie is a set of stored
tables.  Tasks hold the price of its most frequent byte runs, and all others are priced by
joins with these tables.  Beside it stands a plain word model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.tables import read, stored
from buyerlens.llm.toxicity import held_out
from buyerlens.llm.words import blocks, mixed, words

#: Bytes of context.  A byte that no UTF-8 text has stands before and after each text.
ORDER, EDGE = 5, 255
#: So many of the most frequent byte runs are priced within the tasks; the scores do not depend on it.
MOST_RUNS = 2_000_000
#: A task that counts keys holds about twice so many at once.
HELD_KEYS = 1_000_000
#: So many of the most frequent words are counted without a shuffle.
FREQUENT_WORDS = 1_000_000


def _runs(data: np.ndarray, bounds: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte, and the end, of each text with the ``order`` bytes before it as one number; bounds of the texts."""
    edge = bytes([EDGE]) * order
    joined = edge + edge.join(data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)) + edge
    symbols = np.frombuffer(joined, np.uint8).astype(np.uint64)
    runs = np.zeros(len(symbols) - order, np.uint64)
    for k in range(order + 1):
        runs = (runs << np.uint64(8)) | symbols[k : len(symbols) - order + k]
    lengths = np.diff(bounds) + 1
    wanted = np.ones(len(runs), bool)
    # After the end of a text, the rest of the edge predicts nothing.
    ends = np.cumsum(lengths + order - 1) - order + 1
    for k in range(order - 1):
        at = ends + k
        wanted[at[at < len(runs)]] = False
    return runs[wanted], np.concatenate([[0], np.cumsum(lengths)])


def _tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal keys."""
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counted(order: int):
    """Count words (kind 0) and byte runs (kind 1); each task adds up what it can hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list] = [[], []]

        def added(kind: int, least: int) -> Iterator[pa.RecordBatch]:
            """Add up the counts held, and hand them on if there are ``least`` keys or more."""
            keys, counts = _tally(parts[kind])
            parts[kind] = [(keys, counts)]
            if len(keys) < least:
                return
            parts[kind] = []
            for at in range(0, len(keys), 100_000):
                columns = [pa.array(x[at : at + 100_000].astype(np.int64)) for x in (keys.view(np.int64), counts)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), kind, np.int8)), *columns], ["kind", "key", "n"])

        def taken(kind: int, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
            parts[kind].append(np.unique(keys, return_counts=True))
            if sum(len(x[0]) for x in parts[kind]) > 2 * HELD_KEYS:
                yield from added(kind, HELD_KEYS)

        # A batch may hold far more text than its keys have room for, so keys are added up block by block.
        for batch in batches:
            for found in words(batch["text"]):
                yield from taken(0, found.hashes)
            for _, data, bounds in blocks(batch["text"]):
                yield from taken(1, _runs(data, bounds, order)[0])
        for kind in (0, 1):
            if parts[kind]:
                yield from added(kind, 0)

    return run


class Lookup:
    """Finds the positions of many keys at once in a table of distinct keys."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.at = np.full(1 << self.bits, -1, np.int32)
        self.keys = np.append(keys, np.uint64(0))
        left, slot = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.at[slot] < 0
            self.at[slot[free]] = left[free]
            wait = self.at[slot] != left
            left, slot = left[wait], (slot[wait] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (mixed(keys) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = self._slots(keys)
        found = self.at[slot]
        left = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(left):
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            found[left] = self.at[slot[left]]
            left = left[(found[left] >= 0) & (self.keys[found[left]] != keys[left])]
        return found


class ContextTrie:
    """Byte counts after each context of up to ``order`` bytes, as one stored table for each length.

    A table has a row for each context: context, total, kinds (distinct next bytes), counts (by
    next byte) and shorter (how often those bytes follow the context without its first byte).
    """

    def __init__(self, runs: DataFrame, order: int):
        """``runs`` has key (``order`` bytes of context and the next byte) and n (its count)."""
        self.order, self.levels = order, []
        shorter = None
        for k in range(order + 1):
            own = F.col("key").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("key")
            rows = runs if k == order else stored(runs.groupBy(own).agg(F.sum("n").alias("n")), "runs")
            both = rows.withColumn("m", F.lit(0))
            if shorter is not None:
                low = shorter.select(F.col("key").alias("low"), F.col("n").alias("m"))
                both = rows.join(low, F.col("key").bitwiseAND(F.lit((1 << 8 * k) - 1)) == F.col("low"))
            counts = F.map_from_entries(F.collect_list(F.struct(F.col("key").bitwiseAND(F.lit(255)).cast("int"), "n")))
            level = both.groupBy(F.shiftright("key", 8).alias("context")).agg(
                F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum("m").alias("shorter"), counts.alias("counts")
            )
            self.levels.insert(0, stored(level, "contexts"))
            shorter = rows

    def frequent(self, runs: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The runs with a count of ``least`` or more, and the log10 probability of their last bytes."""
        contexts = self.levels[0].select("context", "total", "kinds")
        rows = runs.where(F.col("n") >= least).join(contexts, F.shiftright("key", 8) == F.col("context"))
        rows = rows.select("key", F.log10(F.col("n") / (F.col("total") + F.col("kinds"))).alias("score")).toArrow()
        return rows["key"].to_numpy().view(np.uint64), rows["score"].to_numpy()

    def priced(self, keys: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of the last byte of each ``key`` after the bytes before it."""
        none = F.lit(0).cast("long")
        rows = keys.withColumns({"score": F.lit(0.0), "open": F.lit(True), "out_total": none, "out_kinds": none})
        byte = F.col("key").bitwiseAND(F.lit(255)).cast("int")
        for k, level in enumerate(self.levels):
            context = F.shiftright(F.col("key").bitwiseAND(F.lit((1 << 8 * (self.order - k + 1)) - 1)), 8)
            rows = rows.join(level, context == F.col("context"), "left")
            known = F.col("open") & F.col("context").isNotNull()
            n = F.try_element_at("counts", byte)
            kinds = F.col("kinds") - F.col("out_kinds")
            total = F.col("total") - F.col("out_total") + kinds
            price = F.when(known & n.isNotNull(), F.log10(n / total)).when(known & (kinds > 0), F.log10(kinds / total)).otherwise(0.0)
            rows = rows.select(
                *keys.columns, (F.col("score") + price).alias("score"), (F.col("open") & ~(known & n.isNotNull())).alias("open"),
                # What this context offers is left out of the next shorter one.
                F.when(known, F.col("shorter")).otherwise(0).alias("out_total"), F.when(known, F.col("kinds")).otherwise(0).alias("out_kinds"),
            )
        left = F.when(F.col("open"), F.log10(256 - F.col("out_kinds"))).otherwise(0.0)
        return rows.select(*keys.columns, (F.col("score") - left).alias("score"))


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The values between neighbouring edges, as one list each."""
    return pa.LargeListArray.from_arrays(edges.astype(np.int64), pa.array(values.view(np.int64))).cast(pa.list_(pa.int64()))


def _scored(frequent_runs, frequent_words, order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (run_lookup, prices), (word_lookup, counts) = frequent_runs.value, frequent_words.value
        # A key that is not found has position -1, and the value there is 0.
        prices, logs = np.append(prices, 0), np.append(np.log10(counts + 1.0), 0)
        # What is found for a text is larger than the text, so few texts are taken at a time.
        for batch in (whole.slice(at, 1_000) for whole in batches for at in range(0, len(whole), 1_000)):
            scores, n_words, n_known, known_logs, rare, runs_left = [], [], [], [], [], []
            for _, data, bounds in blocks(batch["text"]):
                runs, ends = _runs(data, bounds, order)
                at = run_lookup.find(runs)
                scores.append(np.add.reduceat(prices[at], ends[:-1]))
                left = np.flatnonzero(at < 0)
                runs_left.append(_lists(runs[left], np.searchsorted(left, ends)))
            for found in words(batch["text"]):
                at = word_lookup.find(found.hashes)
                edges = found.bounds
                n_words.append(np.diff(edges))
                n_known.append(np.diff(np.concatenate([[0], np.cumsum(at >= 0)])[edges]))
                known_logs.append(np.diff(np.concatenate([[0], np.cumsum(logs[at])])[edges]))
                left = np.flatnonzero(at < 0)
                rare.append(_lists(found.hashes[left], np.searchsorted(left, edges)))
            columns = [np.concatenate([*x, []]) for x in (scores, n_words, n_known, known_logs)]
            lists = [pa.concat_arrays(x) if x else pa.array([], pa.list_(pa.int64())) for x in (rare, runs_left)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array(columns[0]), pa.array(columns[1].astype(np.int64)),
                    pa.array(columns[2].astype(np.int64)), pa.array(columns[3]), *lists,
                ],
                ["doc_id", "score", "n_words", "n_known", "known_logs", "rare", "runs"],
            )

    return run


def text_scores(docs: DataFrame, training: DataFrame, order: int = ORDER, most_runs: int = MOST_RUNS) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) by models of the ``training`` texts (text).

    Returns doc_id, n_tokens (words and one end), n_known (tokens that the training texts
    have), train_tokens, base_score (log10 probability by smoothed word frequency) and score
    (log10 probability by the byte model).  A null text counts as empty.  Without training
    texts all bytes are equally likely.
    """
    spark = docs.sparkSession
    counts = training.select("text").mapInArrow(_counted(order), "kind byte, key long, n long")
    counts = stored(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    vocabulary, runs = (counts.where(F.col("kind") == k).select("key", "n") for k in (0, 1))
    texts = training.count()
    kinds, total = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    kinds, total = kinds + bool(texts), total + texts  # the end of a text is a token as well

    trie = ContextTrie(runs, order)
    keys, prices = trie.frequent(runs, _least_count(runs, most_runs))
    frequent = vocabulary.where(F.col("n") >= _least_count(vocabulary, FREQUENT_WORDS)).toArrow()
    frequent = (Lookup(frequent["key"].to_numpy().view(np.uint64)), frequent["n"].to_numpy())
    send = spark.sparkContext.broadcast
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scored(send((Lookup(keys), prices)), send(frequent), order),
        "doc_id long, score double, n_words long, n_known long, known_logs double, rare array<long>, runs array<long>",
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(vocabulary, "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    # Each of the other byte runs is priced once, however many texts have it.
    left = stored(scored.select("row", F.explode("runs").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times")), "missed")
    priced = trie.priced(left.select("key").distinct())
    left = left.join(priced.withColumnRenamed("score", "price"), "key").groupBy("row").agg(F.sum(F.col("times") * F.col("price")).alias("price"))
    scored = scored.drop("rare", "runs").join(left, "row", "left").withColumn("score", F.col("score") + F.coalesce("price", F.lit(0.0)))
    n_tokens = F.col("n_words") + 1
    logs = F.col("known_logs") + F.coalesce("logs", F.lit(0.0)) + F.lit(float(np.log10(texts + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - n_tokens * float(np.log10(total + kinds + 1))).alias("base_score"),
        "score",
    )


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest n for which at most ``most`` keys have a count of n or more."""
    sizes = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    held, least = 0, 10_001
    for row in sizes:
        held += row["count"]
        if held > most:
            return least
        least = row["n"]
    return 1


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    out = held_out("doc_id", 7, 2)
    scores = text_scores(docs, docs.where(~out))
    return scores.select("doc_id", out.alias("held_out"), *scores.columns[1:])
