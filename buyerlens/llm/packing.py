"""Pack tokenized documents into training sequences of a fixed length.

Which lengths share a sequence depends only on how often each length occurs, and there
are no more lengths than tokens in a sequence.  So the plan is made from the histogram:
non-negative least squares finds how often to repeat each pattern of a few lengths,
the repeat counts are rounded down, and what is left over goes where it fits best.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerlens.llm.tables import read, stored
from buyerlens.llm.tokens import encoder, tokenizer_path

#: Patterns are made of lengths rounded up to this fraction of a sequence, and have up to so many parts.
UNITS, PARTS = 128, 3


def _pieces(tokenizer: str, capacity: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = []
                for doc, ids in zip(part["doc_id"].to_pylist(), encoder(tokenizer).encode(part["text"]), strict=True):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc, k, start // 4, length, zlib.crc32(own), seen[length], own if with_ids else None))
                        seen[length] += 1
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "earlier", "ids"],
                )

    return run


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each text with ``end_id`` and cut those over ``capacity`` tokens.

    One row per piece: doc_id, piece (from 0), start, length, ids_crc32, earlier (the number of
    pieces of this length that the same task cut before) and, if asked for, ids (little-endian
    unsigned 32-bit numbers).  A null text counts as empty.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, earlier long, ids binary"
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(tokenizer, capacity, end_id, with_ids), schema
    )
    return rows if with_ids else rows.drop("ids")


def patterns(units: int, parts: int) -> list[tuple[int, ...]]:
    """All ways to fill ``units`` with up to ``parts`` lengths, in falling order."""

    def fill(left: int, most: int, more: int) -> Iterator[tuple[int, ...]]:
        if not left:
            yield ()
        elif more:
            for x in range(min(left, most), (left - 1) // more, -1):
                for rest in fill(left - x, x, more - 1):
                    yield (x, *rest)

    return list(fill(units, units, parts))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, most_steps: int = 400) -> np.ndarray:
    """Minimise ``|a x - b|`` over x >= 0 by growing the set of columns in use."""
    x, used = np.zeros(a.shape[1]), []
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0))) * a.shape[0]
    for _ in range(most_steps):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= tolerance:
            break
        used.append(best)
        while True:
            solved = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if solved.min() > 0:
                break
            now = x[used]
            low = solved <= 0
            step = (now[low] / np.maximum(now[low] - solved[low], 1e-300)).min()
            now = now + step * (solved - now)
            x[:] = 0
            x[used] = now
            used = [k for k, v, bad in zip(used, now, low, strict=True) if not (bad and v <= tolerance)]
            x[[k for k in range(len(x)) if k not in set(used)]] = 0
            if not used:
                break
        x[:] = 0
        if used:
            x[used] = solved
    return x


class _Plan:
    """Runs of equally filled sequences, and which pieces of each length went into them."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64)
        self.taken = np.zeros(len(counts), np.int64)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []

    def open(self, n: int) -> tuple[int, int]:
        self.sequences += n
        return self.sequences - n, n

    def put(self, length: int, first: int, n: int, room: int) -> None:
        """Place one piece of ``length`` in each of the ``n`` sequences from ``first``."""
        self.rows.append((length, int(self.taken[length]), n, first, self.capacity - room))
        self.taken[length] += n
        self.left[length] -= n

    def keep(self, run: tuple[int, int], room: int) -> None:
        if room:
            if not self.room[room]:
                insort(self.rooms, room)
            self.room[room].append(run)

    def best_fit(self) -> None:
        """Place all pieces that are left, long ones first, where they leave the least room."""
        for length in range(self.capacity, 0, -1):
            while n := int(self.left[length]):
                at = bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    self.keep(self.open(-(-n // (self.capacity // length))), self.capacity)
                    continue
                room = self.rooms[at]
                first, size = self.room[room].pop()
                if not self.room[room]:
                    self.rooms.pop(at)
                used = min(size, n)
                self.put(length, first, used, room)
                if used < size:
                    self.keep((first + used, size - used), room)
                self.keep((first, used), room - length)


def plan_sequences(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Plan sequences for ``counts[n]`` pieces of n tokens, n up to the capacity ``len(counts) - 1``.

    Returns rows (length, first rank, pieces, first sequence, offset), sorted: the pieces of
    a length with these ranks go into consecutive sequences, at one offset.  Also returns the
    number of sequences.
    """
    plan = _Plan(counts)
    capacity = plan.capacity
    unit = -(-capacity // min(UNITS, capacity))
    units = capacity // unit
    by_class = [[n for n in range(min(k * unit, capacity), (k - 1) * unit, -1)] for k in range(1, units + 1)]
    wanted = np.array([sum(counts[n] for n in x) for x in by_class], float)
    kinds = patterns(units, PARTS)
    table = np.zeros((units, len(kinds)))
    for k, kind in enumerate(kinds):
        for x in kind:
            table[x - 1, k] += 1
    # Short pieces are easy to place afterwards, so a misfit counts in proportion to length.
    weight = np.arange(1, units + 1) / units
    repeats = np.floor(non_negative_least_squares(table * weight[:, None], wanted * weight) + 1e-6).astype(int)
    for k in sorted(np.flatnonzero(repeats), key=lambda k: (len(kinds[k]), k)):
        have = [int(sum(plan.left[n] for n in by_class[x - 1])) // kinds[k].count(x) for x in kinds[k]]
        times = min(int(repeats[k]), *have)
        if not times:
            continue
        runs = [(*plan.open(times), capacity)]
        for part, x in enumerate(kinds[k], 1):
            filled = []
            while runs:
                first, n, room = runs.pop()
                # The last part takes the longest piece that fits, so rounding leaves no gap.
                fits = range(room, 0, -1) if part == len(kinds[k]) > 1 else by_class[x - 1]
                length = next((m for m in fits if plan.left[m]), 0)
                if not length:
                    filled.append((first, n, room))
                    continue
                used = min(n, int(plan.left[length]))
                plan.put(length, first, used, room)
                filled.append((first, used, room - length))
                if used < n:
                    runs.append((first + used, n - used, room))
            runs = filled
        for first, n, room in runs:
            plan.keep((first, n), room)
    plan.best_fit()
    return np.array(sorted(plan.rows), np.int64).reshape(-1, 5), plan.sequences


def packed(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, as :func:`token_pieces` returns them, and drop earlier.

    Every sequence holds at most ``capacity`` tokens, without gaps.  The pieces are written
    once and never shuffled: a piece's number among all of its length is its number within
    the task that cut it, after those of the tasks before, and the plan says where it goes.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("_part", F.spark_partition_id()), "pieces", compression="zstd")
    sizes = stored(pieces.groupBy("length", "_part").agg(F.count("*").alias("_n")), "lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_n")).collect():
        counts[length] = n
    rows, _ = plan_sequences(counts)
    plan = pa.table(dict(zip(("_length", "_first", "_pieces", "_sequence", "offset"), rows.T, strict=True)))

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per task, with the numbers at which its pieces of each length begin.
    parts = sizes.groupBy("_part").agg(F.map_from_entries(F.collect_list(F.struct("length", "_before"))).alias("_before"))
    number = F.col("_before")[F.col("length")] + F.col("earlier")
    columns = [c for c in pieces.columns if c not in ("_part", "earlier")]
    numbered = pieces.join(F.broadcast(parts), "_part").select(*columns, number.alias("_number"))
    after = F.col("_number") - F.col("_first")
    own_run = (F.col("length") == F.col("_length")) & (after >= 0) & (after < F.col("_pieces"))
    placed = numbered.join(F.broadcast(spark.createDataFrame(plan)), own_run)
    return placed.select(*columns, (F.col("_sequence") + after).alias("sequence_id"), "offset")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place every piece in a training sequence."""
    return packed(token_pieces(docs, tokenizer, capacity, with_ids=with_ids), capacity)


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens."""
    return packed_documents(read(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
