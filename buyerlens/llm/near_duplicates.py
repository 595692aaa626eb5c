"""Find near-copies of documents with circulant MinHash.

Two fixed permutations stand in for one per signature coordinate: the first spreads
the shingles over a table, the second is that table of values, and coordinate k reads
it k places further on.  Bands of coordinates that agree name candidate pairs, whose
full shingle sets are then compared.  Documents with equal sets are one class from
the start, so groups of copies cost one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.llm.tables import NAMELESS, read, row_key, stored, with_marks
from buyerlens.llm.words import mixed, shingles, words

#: With 28 bands of 6 coordinates, two sets of similarity 0.85 miss each other twice in a million.
BANDS, ROWS = 28, 6
#: Places in the permuted table.
PLACES_LOG2 = 20


def _table() -> np.ndarray:
    """Row p holds the values that a shingle at place p gives to each coordinate."""
    values = np.random.default_rng(11).permutation(1 << PLACES_LOG2).astype(np.uint32)
    circle = np.concatenate([values, values[: BANDS * ROWS - 1]])
    return np.lib.stride_tricks.sliding_window_view(circle, BANDS * ROWS)


def _signature(table: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate, read in pieces that fit the processor's cache."""
    places = (distinct >> np.uint64(64 - PLACES_LOG2)).astype(np.int64)
    least = [table[places[i : i + 2048]].min(axis=0) for i in range(0, len(places), 2048)]
    return np.min(least, axis=0)


def _band_hashes(signature: np.ndarray) -> np.ndarray:
    total = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T.astype(np.uint64):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total.view(np.int64)


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table()
        for batch in batches:
            sizes, sets, bands = [], [], []
            for found in words(batch["text"]):
                hashes, bounds = shingles(found, shingle_words)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    distinct = np.unique(hashes[a:b])
                    sizes.append(len(distinct))
                    if len(distinct):
                        # Two sums of well-mixed values tell sets apart in 128 bits.
                        sets.append([int(mixed(distinct ^ np.uint64(c)).sum().view(np.int64)) for c in (1, 2)])
                        bands.append(_band_hashes(_signature(table, distinct)))
                    else:
                        sets.append([0, 0])
                        bands.append(None)
            set_1, set_2 = zip(*sets, strict=True) if sets else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(sizes, pa.int64()), pa.array(set_1, pa.int64()), pa.array(set_2, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["key", "n_shingles", "set_1", "set_2", "bands"],
            )

    return run


def _shingle_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for found in words(batch["text"]):
                hashes, bounds = shingles(found, shingle_words)
                sets += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"])

    return run


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) can reach, as (node, component).

    Each round joins the neighbours of every node to the smallest of them, first those
    above the node and then those below, until every component is a star.  A round
    moves one row for each link, and a centre's neighbours need not meet in one task.
    """

    def stars(links: DataFrame) -> bool:
        """Whether every node has at most one smaller neighbour, which has none itself."""
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
        nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        return nodes.where("up > 1 or up = 1 and down = 1").agg(F.count("*")).first()[0] == 0

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a <> b").distinct(), "links")
    while not stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _odd_bits(elements: str) -> Column:
    """256 bits, each set if an odd number of the elements falls on it.

    Two sets have at least as many elements that are in only one of them as their bits differ.
    """

    folded = "aggregate({0}, 0L, (bits, x) -> bits ^ if(shiftrightunsigned(x, 62) = {1}, shiftleft(1L, int(x & 63)), 0L))"
    return F.array(*(F.expr(folded.format(elements, word)) for word in range(4)))


def _pairs_around_centres(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be similar, of nodes near one centre that are in different components.

    ``rows`` has a (the node), b (the centre), their shingle sets x and y, and component.  A node
    differs from its centre by a set of shingles.  Two similar nodes differ little from each
    other, so these sets have many elements in common, unless both are so small that the nodes
    are linked to the centre and in one component.  With all sets in one order, own shingles
    first, two sets with s elements in common share one among the first n - s + 1 of their n.
    So changes that a text has for itself never bring it together with the others.  Of the pairs
    that remain, those whose folded sets already differ too much are left out.
    """
    differences = F.concat(F.array_sort(F.array_except("x", "y")), F.array_sort(F.array_except("y", "x")))
    rows = rows.select("a", "b", "component", F.size("x").alias("n"), differences.alias("d"))
    rows = rows.withColumn("bits", _odd_bits("d"))
    most = (F.size("d") + F.col("n") * (100 - percent) / percent) / 2 + 1
    rows = rows.select("a", "b", "component", "n", "bits", F.size("d").alias("d"), F.posexplode(F.slice("d", F.lit(1), F.ceil(most).cast("int"))))
    rows = stored(rows, "differences")
    other = rows.select("b", "col", *(F.col(c).alias(f"{c}_2") for c in ("a", "component", "n", "bits", "d", "pos")))
    # The number of elements that similar nodes have in common at least.
    common = F.ceil((F.col("d") + F.col("d_2") - (F.col("n") + F.col("n_2")) * (100 - percent) / (100 + percent)) / 2 - 1e-6)
    near = (F.col("pos") <= F.col("d") - common) & (F.col("pos_2") <= F.col("d_2") - common)
    differ = sum(F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("bits_2")[k])) for k in range(4))
    near &= (100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("n_2"))
    pairs = rows.alias("r").join(other, ["b", "col"]).where((F.col("a") < F.col("a_2")) & (F.col("component") != F.col("component_2")) & near)
    pairs = pairs.select("a", F.col("a_2").alias("b"), F.col("component").alias("component_a"), F.col("component_2").alias("component_b"))
    return pairs.distinct()


def _grouped(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The key of each row of ``texts`` (key, text), the size of its shingle set and the smallest key that links reach."""
    signed = stored(
        texts.mapInArrow(_signatures(shingle_words), "key long, n_shingles long, set_1 long, set_2 long, bands array<long>"),
        "signatures",
    )
    same = signed.where("n_shingles > 0").groupBy("set_1", "set_2")
    classes = stored(same.agg(F.min(F.struct("key", "bands")).alias("x")).select("set_1", "set_2", F.col("x.key").alias("node"), "x.bands"), "classes")

    rows = classes.select("node", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(rows.join(shared, "bucket"), "members")
    # The text that others were copied from shares more buckets, with more texts, than its copies do.
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    members = members.join(weights, "node").select("bucket", "node", "weight")
    centres = members.groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("x"))
    members = stored(members.join(centres.select("bucket", F.col("x.node").alias("centre")), "bucket"), "members")

    nodes = stored(members.select(F.col("node").alias("key")).distinct(), "nodes")
    compared_texts = with_marks(texts, nodes).where("marked").drop("marked").join(nodes, "key")
    sets = stored(compared_texts.mapInArrow(_shingle_sets(shingle_words), "key long, shingles array<long>"), "sets")

    def compared(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) with both shingle sets, x and y."""
        left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
        return pairs.join(left, "a").join(right, "b")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        both = F.size(F.array_intersect("x", "y"))
        enough = (100 + percent) * both >= percent * (F.size("x") + F.size("y"))
        return compared(pairs).where(enough).drop("x", "y")

    # Every member of a bucket against the bucket's centre; most groups are whole after that.
    tried = members.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    tried = stored(tried.distinct(), "pairs")
    first = components(linked(tried))
    placed = tried.join(first.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    split = placed.groupBy("b").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("b")
    pairs = _pairs_around_centres(compared(placed.join(split, "b")), percent)
    links = linked(stored(pairs, "pairs")).select(F.col("component_a").alias("a"), F.col("component_b").alias("b"))
    second = components(links).select(F.col("node").alias("component"), F.col("component").alias("whole"))

    groups = classes.select("set_1", "set_2", "node").join(first, "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node")).join(second, "component", "left")
    groups = groups.select("set_1", "set_2", F.coalesce("whole", "component").alias("component"))
    result = signed.join(groups, ["set_1", "set_2"], "left")
    return result.select("key", "n_shingles", F.coalesce("component", "key").alias("component"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """Return each row of ``docs`` (doc_id, text) with the group of near-copies that it belongs to.

    Two documents are linked if at least ``percent`` hundredths of their distinct shingles
    are in both.  The result has doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links) and kept (true for the document that gives the group its id).
    Texts that are null, empty or without words are in no group and are kept.  Rows that
    repeat a doc_id count as one document.  Rows without a doc_id are compared as well;
    component_id is null where no member of the group has an id.
    """
    key, component = F.col("key"), F.col("component")
    return _grouped(docs.select(row_key().alias("key"), "text"), shingle_words, percent).select(
        F.when(key < NAMELESS, key).alias("doc_id"),
        "n_shingles",
        F.when(component < NAMELESS, component).alias("component_id"),
        (key == component).alias("kept"),
    )


def _keyed(docs: DataFrame, shared_ids: DataFrame) -> DataFrame:
    """Each row of ``docs`` as (row, key); where different texts share a doc_id, each text has a key of its own."""
    rows = docs.select(
        F.struct("*").alias("row"),
        row_key().alias("key"),
        F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(NAMELESS - 1)).alias("made"),
    )
    own = F.when(F.col("shared_id").isNull(), F.col("key")).otherwise(F.lit(NAMELESS) + F.col("made"))
    return rows.join(shared_ids, F.col("key") == F.col("shared_id"), "left").select("row", own.alias("key"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near-copies, with all its columns, and every text without words.

    Rows are told apart by doc_id and text, so merged corpora whose documents share ids lose no text.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("shared_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text"))
    ids = ids.where("shared_id is not null").groupBy("shared_id").agg(F.min("text").alias("x"), F.max("text").alias("y"))
    shared_ids = stored(ids.where("x < y").select("shared_id"), "shared-ids")
    texts = _keyed(docs.select("doc_id", "text"), shared_ids).select("key", "row.text")
    groups = stored(_grouped(texts, shingle_words, percent), "groups")
    copies = stored(groups.where("key <> component").select("key").distinct(), "copies")
    repeated = groups.where("n_shingles > 0").groupBy("key").count().where("count > 1").select("key")
    repeated = stored(repeated, "repeated")
    rows = with_marks(_keyed(docs, shared_ids), copies.union(repeated))
    marked = rows.where("marked").join(copies, "key", "left_anti")
    once = marked.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    kept = rows.where("not marked").union(marked.join(repeated, "key", "left_anti").select(rows.columns))
    return kept.union(once.select(rows.columns)).select("row.*")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, source_dir, "documents"))
