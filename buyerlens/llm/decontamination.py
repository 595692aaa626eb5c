"""Find passages of benchmark texts in documents.

Windows of a document, each as long as a benchmark text, get a SimHash fingerprint.  The
fingerprints of benchmark texts of one length are indexed by as many bit blocks as the search
radius plus one, so any fingerprint within the radius agrees in a whole block and none is
missed.  The radius follows from the least similarity.  Candidates are confirmed by the exact
similarity of their shingle counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.tables import read, stored
from buyerlens.llm.words import shingles, words

SHINGLE_WORDS = 5
#: So many bytes of benchmark texts are sent to the tasks at once; a larger benchmark takes several passes.
PASS_BYTES = 16_000_000


def search_radius(least: float) -> int:
    """The bits in which fingerprints of texts with a shingle similarity of ``least`` may differ.

    Such texts have at most the share (1 - least) / (1 + least) of their words for themselves.
    That gives the angle between their word vectors, and each of the 64 bits differs with the
    angle's share of a half turn.  Three and a half standard deviations are added to the mean.
    """
    share = np.arccos(1 - (1 - least) / (1 + least)) / np.pi
    return int(np.ceil(64 * share + 3.5 * np.sqrt(64 * share * (1 - share))))


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """SimHash of each row of word hashes: bit k is set if most words have it set."""
    bits = np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8).reshape(*hashes.shape, 8), axis=-1)
    return np.packbits(2 * bits.sum(axis=-2, dtype=np.int32) > hashes.shape[-1], axis=-1).view(np.uint64)[..., 0]


class BlockIndex:
    """Looks up all fingerprints within a Hamming radius."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints, self.radius = fingerprints, radius
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = []
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            shift, mask = np.uint64(low), np.uint64((1 << int(high - low)) - 1)
            values = (fingerprints >> shift) & mask
            order = np.argsort(values, kind="stable")
            self.blocks.append((shift, mask, order, values[order]))

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, fingerprint), by position, that differ in at most ``radius`` bits."""
        pairs = []
        for shift, mask, order, values in self.blocks:
            own = (queries >> shift) & mask
            first, end = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
            n = end - first
            query = np.repeat(np.arange(len(queries)), n)
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
            item = order[at]
            close = np.bitwise_count(queries[query] ^ self.fingerprints[item]) <= self.radius
            pairs.append(query[close] * len(self.fingerprints) + item[close])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.fingerprints))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles in both texts over those in either, each counted as often as it occurs."""
    values, counts_a = np.unique(a, return_counts=True)
    others, counts_b = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    both = np.minimum(counts_a[i], counts_b[j]).sum()
    return both / (len(a) + len(b) - both)


@dataclass
class _Benchmark:
    """``by_size`` has, for each length in words, the numbers and the index of the texts that long."""

    ids: list[int]
    sets: list[np.ndarray]
    fingerprints: np.ndarray
    by_size: dict[int, tuple[np.ndarray, BlockIndex]]
    least: float
    shingles: np.ndarray
    maybe: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str], least: float) -> _Benchmark:
        sizes, sets, prints = [], [], []
        for found in words(pc.utf8_lower(pa.array(texts, pa.string()))):
            hashes, bounds = shingles(found, SHINGLE_WORDS)
            for k in range(len(bounds) - 1):
                own = found.hashes[found.bounds[k] : found.bounds[k + 1]]
                sizes.append(len(own))
                sets.append(hashes[bounds[k] : bounds[k + 1]])
                prints.append(fingerprint(own))
        sizes, prints, radius = np.array(sizes), np.array(prints), search_radius(least)
        by_size = {}
        for size in np.unique(sizes):
            items = np.flatnonzero(sizes == size)
            by_size[int(size)] = items, BlockIndex(prints[items], radius)
        every = np.unique(np.concatenate(sets))
        maybe = np.zeros(1 << 24, bool)
        maybe[every >> np.uint64(40)] = True
        return cls(ids, sets, prints, by_size, least, every, maybe)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Which shingles occur in any benchmark text."""
        hit = self.maybe[hashes >> np.uint64(40)]
        at = np.flatnonzero(hit)
        place = np.minimum(np.searchsorted(self.shingles, hashes[at]), len(self.shingles) - 1)
        hit[at] = self.shingles[place] == hashes[at]
        return hit

    def found_in(self, own: np.ndarray, runs: np.ndarray, hits: np.ndarray) -> list[int]:
        """Ids of the benchmark texts in a document with these words, shingles and shared shingles."""
        seen = np.concatenate([[0], np.cumsum(hits)])
        found: set[int] = set()
        for size, (items, index) in self.by_size.items():
            # A document that is shorter than the benchmark text is one window.
            window = min(size, len(own))
            n = max(1, window - SHINGLE_WORDS + 1)
            # A similar window has at least this share of the benchmark text's shingles.
            enough = self.least * max(1, size - SHINGLE_WORDS + 1) - 1e-9
            starts = np.flatnonzero(seen[n:] - seen[:-n] >= enough) if n >= enough else []
            for at in range(0, len(starts), 512):
                part = starts[at : at + 512]
                prints = fingerprint(own[part[:, None] + np.arange(window)])
                for k, item in zip(*index.near(prints), strict=True):
                    item = items[item]
                    if item not in found and similarity(runs[part[k] : part[k] + n], self.sets[item]) >= self.least - 1e-9:
                        found.add(item)
        return sorted({self.ids[k] for k in found})


def _finder(benchmark: _Benchmark):
    @F.arrow_udf("array<long>")
    def find(texts: pa.Array) -> pa.Array:
        result = []
        for found in words(pc.utf8_lower(texts)):
            runs, bounds = shingles(found, SHINGLE_WORDS)
            hits = benchmark.holds(runs)
            some = np.add.reduceat(np.append(hits, False).astype(np.int64), bounds[:-1]) if len(runs) else bounds[:-1]
            for k, n in enumerate(some):
                a, b = bounds[k], bounds[k + 1]
                if not n or a == b:
                    result.append([])
                else:
                    own = found.hashes[found.bounds[k] : found.bounds[k + 1]]
                    result.append(benchmark.found_in(own, runs[a:b], hits[a:b]))
        return pa.array(result, pa.list_(pa.int64()))

    return find


def _passes(benchmark: DataFrame, least: float) -> Iterator[_Benchmark]:
    """Parts of the benchmark that are small enough to be sent to the tasks, one at a time."""
    rows = benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(F.col("item_id").cast("long"), "text")
    ids, texts, size = [], [], 0
    for row in rows.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1].encode())
        if size >= PASS_BYTES:
            yield _Benchmark.of(ids, texts, least)
            ids, texts, size = [], [], 0
    if ids:
        yield _Benchmark.of(ids, texts, least)


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, column: str = "item_ids", least: float = 0.8) -> DataFrame:
    """Add the item_ids of the ``benchmark`` (item_id, text) whose text stands in ``text``, in ascending order.

    A benchmark text is found where a window of its length in words has a shingle similarity of
    ``least`` or more with it; a document shorter than that is compared as a whole.  Null and
    empty texts hold nothing and are found nowhere, and items that share an id count as one.
    ``column`` replaces a column of that name.  Each pass over a large benchmark is stored
    before the next one begins, so tasks and driver hold one part of it at a time.
    """
    items = F.array().cast("array<long>")
    for k, part in enumerate(_passes(benchmark, least)):
        if k:
            docs = stored(docs.withColumn(column, items), "benchmark-pass")
            items = F.col(column)
        items = F.array_sort(F.array_union(items, _finder(part)("text")))
    return docs.withColumn(column, items)


def without_benchmarks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the rows of ``docs``, with all their columns, whose text holds no benchmark text."""
    found = "_benchmark_items"
    while found in docs.columns:
        found += "_"
    return with_benchmark_items(docs, benchmark, found).where(F.size(found) == 0).drop(found)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the benchmark items in it: doc_id, item_ids, contaminated."""
    docs = with_benchmark_items(read(spark, source_dir, "documents").select("doc_id", "text"), read(spark, source_dir, "benchmark"))
    return docs.select("doc_id", "item_ids", (F.size("item_ids") > 0).alias("contaminated"))
