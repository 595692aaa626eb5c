"""Write token ids as raw binary files with keyed access to every document.

A file holds the ids of consecutive documents, one after the other, and an index in front
of them: a minimal perfect hash gives each doc_id of the file a place of its own in a table
of fingerprints, which leads to the document's ids.  So a document is found in a few steps,
whatever the size of the file.

Layout, little-endian: a header of eight 64-bit numbers (format, order of the file among all
files, documents, documents without an id, distinct keys, bytes per id, words of the hash,
ids), the hash's bit words, the fingerprints, the keys' first documents, the documents' ends
in the ids, and the ids.  ``END`` closes the file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.tables import new_folder, read, stored
from buyerlens.llm.tokens import encoder, tokenizer_path
from buyerlens.llm.words import mixed

FORMAT, HEADER = 0x3130534E454B4F54, 8
END = "\nEND OF TOKENS\n"
#: A file is closed when it has so many ids; one document is never divided.
IDS_PER_FILE = 4_000_000

_UNMIX = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def unmixed(x: np.ndarray) -> np.ndarray:
    """The values that :func:`mixed` made these from."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * _UNMIX
    return x ^ (x >> np.uint64(32))


class PerfectHash:
    """Gives each of n keys its own number from 0 to n - 1, with a few bits a key.

    Keys that have a bit of the first level to themselves are placed there, and the others
    go on to the next.  A key's number is the count of set bits before its own.
    """

    def __init__(self, words: np.ndarray):
        """``words`` are the levels' bits, each level after its own number of words."""
        self.levels, at, before = [], 0, 0
        while at < len(words):
            bits = words[at + 1 : at + 1 + int(words[at])]
            counts = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, before + np.cumsum(counts) - counts))
            before += int(counts.sum())
            at += 1 + len(bits)

    @staticmethod
    def _places(keys: np.ndarray, level: int, words: int) -> tuple[np.ndarray, np.ndarray]:
        place = mixed(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(64 * words)
        return (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)

    @classmethod
    def of(cls, keys: np.ndarray) -> np.ndarray:
        """The words of a hash for these distinct keys."""
        found, level = [np.zeros(0, np.uint64)], 0
        while len(keys):
            words = -(-len(keys) // 32)
            word, bit = cls._places(keys, level, words)
            place = word * 64 + bit.astype(np.int64)
            alone = np.bincount(place, minlength=64 * words)[place] == 1
            bits = np.zeros(words, np.uint64)
            np.bitwise_or.at(bits, word[alone], np.uint64(1) << bit[alone])
            found += [np.array([words], np.uint64), bits]
            keys, level = keys[~alone], level + 1
        return np.concatenate(found)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; a key that the hash was not made for gets any number or -1."""
        result = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            word, bit = self._places(keys[left], level, len(bits))
            own = bits[word]
            hit = (own >> bit) & np.uint64(1) == 1
            below = own & ((np.uint64(1) << bit) - np.uint64(1))
            result[left[hit]] = (before[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return result


def file_content(order: int, doc_ids: list[int | None], ids: list[bytes], width: int) -> bytes:
    """The bytes of one file, without its end mark.

    ``doc_ids`` ascend, null ones first; ``ids`` has each document's ids as 32-bit numbers.
    """
    nameless = doc_ids.count(None)
    keys, first = np.unique(np.array(doc_ids[nameless:], np.int64), return_index=True)
    prints = mixed(keys.view(np.uint64))
    words = PerfectHash.of(prints)
    place = PerfectHash(words).find(prints)
    fingerprints, documents = np.zeros(len(keys), "<u8"), np.zeros(len(keys), "<u8")
    fingerprints[place], documents[place] = prints, first + nameless
    values = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}")
    ends = np.cumsum([len(x) // 4 for x in ids]).astype("<u8")
    header = np.array([FORMAT, order, len(ids), nameless, len(keys), width, len(words), len(values)], "<u8")
    return b"".join(x.tobytes() for x in (header, words.astype("<u8"), fingerprints, documents, ends, values))


class TokenFile:
    """Reads documents from the bytes of one file."""

    def __init__(self, content: bytes):
        header = np.frombuffer(content, "<u8", HEADER)
        if header[0] != FORMAT or not content.endswith(END.encode()):
            raise ValueError("not a whole file of tokens")
        self.order, documents, self.nameless, keys, width, words, size = (int(x) for x in header[1:])
        at, parts = 8 * HEADER, []
        for n in (words, keys, keys, documents):
            parts.append(np.frombuffer(content, "<u8", n, at))
            at += 8 * n
        self.hash = PerfectHash(parts[0])
        self.fingerprints, self.first = parts[1], parts[2].astype(np.int64)
        self.ends = np.concatenate([[0], parts[3].astype(np.int64)])
        self.ids = np.frombuffer(content, f"<u{width}", size, at)

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """The first document with each doc_id, as its number in this file, or -1."""
        if not len(self.fingerprints):
            return np.full(len(doc_ids), -1)
        prints = mixed(doc_ids.astype(np.int64).view(np.uint64))
        place = self.hash.find(prints)
        return np.where((place >= 0) & (self.fingerprints[place] == prints), self.first[place], -1)

    def tokens(self, document: int) -> np.ndarray:
        return self.ids[self.ends[document] : self.ends[document + 1]]

    def doc_ids(self) -> list[int | None]:
        """The doc_id of every document, read from the fingerprints by way of the hash."""
        keys = np.sort(unmixed(self.fingerprints).view(np.int64))
        first = self.find(keys)
        copies = np.diff(np.append(first, len(self.ends) - 1))
        return [None] * self.nameless + np.repeat(keys, copies).tolist()


def _files(tokenizer: str, end_id: int, width: int, ids_per_file: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, ids, size = [], [], 0
        order = TaskContext.get().partitionId() << 32

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([file_content(order, doc_ids, ids, width)], pa.binary())], ["content"])

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                for doc_id, own in zip(part["doc_id"].to_pylist(), encoder(tokenizer).encode(part["text"]), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(own + end)
                    size += len(own) // 4 + 1
                    if size >= ids_per_file:
                        yield closed()
                        doc_ids, ids, size, order = [], [], 0, order + 1
        if ids:
            yield closed()

    return run


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, width: int = 2, ids_per_file: int = IDS_PER_FILE
) -> None:
    """Tokenize ``docs`` (doc_id, text) and write the ids, ``end_id`` after each text, to a new folder.

    Documents stand in ascending order of doc_id over all files, null first; rows that share a
    doc_id stand in the order of the input, and even very many of them are dealt to several
    files.  A null text counts as empty.  ``width`` is the number of bytes per id: 2 for
    vocabularies of up to 65,536 ids, else 4.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
    rows = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").drop("row")
    content = rows.mapInArrow(_files(tokenizer, end_id, width, ids_per_file), "content binary")
    # The text writer puts out bytes as they are; its separator becomes the end mark.
    writer = content.select(F.col("content").cast("string").alias("value")).write
    writer.option("lineSep", END).option("maxRecordsPerFile", 1).text(folder)


def _read(spark: SparkSession, folder: str, function, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                if len(content.as_py()):
                    yield function(TokenFile(content.as_py()))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(run, schema)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Every document in the files of ``folder``: doc_id, start, n_tokens, ids_crc32 and ids.

    ``start`` is the number of ids before the document in all files, ``ids_crc32`` the checksum
    of its ids as little-endian 32-bit numbers, and ``ids`` is null unless asked for.
    """

    def documents(file: TokenFile) -> pa.RecordBatch:
        own = [file.tokens(k).astype("<u4").tobytes() for k in range(len(file.ends) - 1)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([file.order] * len(own), pa.int64()), pa.array(file.doc_ids(), pa.int64()), pa.array(file.ends[:-1], pa.int64()),
                pa.array([len(x) // 4 for x in own], pa.int64()), pa.array([zlib.crc32(x) for x in own], pa.int64()),
                pa.array(own if with_ids else [None] * len(own), pa.binary()),
            ],
            ["file", "doc_id", "place", "n_tokens", "ids_crc32", "ids"],
        )

    rows = _read(spark, folder, documents, "file long, doc_id long, place long, n_tokens long, ids_crc32 long, ids binary")
    rows = stored(rows, "token-rows")
    # One row per file, as in any listing of the folder.
    sizes = sorted((r.file, r.n) for r in rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect())
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    starts = spark.createDataFrame([(file, n) for (file, _), n in zip(sizes, before, strict=False)], "file long, before long")
    rows = rows.join(F.broadcast(starts), "file")
    return rows.select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "ids")


def find_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """The ids (32-bit numbers, in bytes) of the documents with these doc_ids: doc_id, ids.

    Every file is asked through its index, so only the ids of the documents found are read out.
    """
    keys = np.unique(np.array(doc_ids, np.int64))

    def found(file: TokenFile) -> pa.RecordBatch:
        rows = []
        ends = np.append(np.sort(file.first), len(file.ends) - 1)
        for doc_id, first in zip(keys.tolist(), file.find(keys).tolist(), strict=True):
            if first >= 0:
                last = int(ends[np.searchsorted(ends, first, "right")])
                rows += [(doc_id, file.tokens(k).astype("<u4").tobytes()) for k in range(first, last)]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["doc_id", "ids"]
        )

    return _read(spark, folder, found, "doc_id long, ids binary")


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents and read them back."""
    folder = new_folder(spark, "token-files")
    write_token_files(read(spark, source_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, folder).drop("ids")
