"""Prove that single documents of a dataset are unchanged, with one digest for the whole.

Each document is a leaf.  The leaves of a source form a tree, and the sources' roots form
one more.  A document's proof is its siblings on the way to the root.  Leaves are handled in
blocks: a first pass reduces every block to one node and these nodes to the root; on the
way back each block meets the few outer nodes that its proofs need, in one task, which
builds the inner levels, completes the proofs and folds them.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerlens.llm.tables import read, stored

#: So many neighbours become one node, and a block holds so many levels.
FANOUT, BLOCK_LEVELS = 16, 3
BLOCK = FANOUT**BLOCK_LEVELS

_NODE = "tree string, position long, total long, digest string"
_OUTER = "tree string, block long, before array<string>, after array<string>, top string, root string"


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row's values; each is written with its length, so no two rows look alike."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def joined_digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(digests: list[str], total: int) -> list[list[str]]:
    """The nodes of a block, lowest level first; ``total`` is the size of its whole level."""
    levels = [digests]
    while total > 1 and len(levels) <= BLOCK_LEVELS:
        own = levels[-1]
        levels.append([joined_digest(*own[k : k + FANOUT]) for k in range(0, len(own), FANOUT)])
        total = -(-total // FANOUT)
    return levels


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's position (from 0) in its ``tree``, in this order, and the tree's total.

    Rows are sorted in ranges over all trees, so a large tree is dealt to many tasks.
    """
    keys = ["tree", *order]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The number of a sorted row grows by one within a range.
    rows = stored(rows.withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "sorted")
    ranges = rows.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumns({
        "_before": F.coalesce(F.sum("_n").over(before), F.lit(0)), "total": F.sum("_n").over(Window.partitionBy("tree")),
    })
    rows = rows.join(ranges, ["tree", "_range"])
    return rows.withColumn("position", F.col("_row") - F.col("_first") + F.col("_before")).drop("_range", "_row", "_first", "_before", "_n")


def _with_block(rows: DataFrame) -> DataFrame:
    return rows.withColumn("block", F.floor(F.col("position") / BLOCK))


def _reduced(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("position")
    top = rows.iloc[0]
    total = int(top["total"])
    digest = _levels(rows["digest"].tolist(), total)[-1][0]
    return pd.DataFrame({"tree": [top["tree"]], "position": [top["block"]], "total": [-(-total // BLOCK)], "digest": [digest]})


def _paths(digests: list[str], total: int, outer: pd.Series) -> list[tuple[list[str], list[str]]]:
    """For each node of a block, the siblings before and after it on every level up to the root."""
    levels, paths = _levels(digests, total), []
    for k in range(len(digests)):
        before, after = [], []
        for nodes in levels[:-1]:
            start = k - k % FANOUT
            before.append("".join(nodes[start:k]))
            after.append("".join(nodes[k + 1 : start + FANOUT]))
            k //= FANOUT
        paths.append((before + list(outer["before"]), after + list(outer["after"])))
    return paths


def _outer(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """What the blocks under these nodes need: each node's own siblings and those above them."""
    rows, above = rows.sort_values("position"), outer.iloc[0]
    before, after = zip(*_paths(rows["digest"].tolist(), int(rows["total"].iloc[0]), above), strict=True)
    return pd.DataFrame({
        "tree": rows["tree"], "block": rows["position"], "before": before, "after": after, "top": above["top"], "root": above["root"],
    })


def _folded(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Prove and check the leaves of a block."""
    rows, above = rows.sort_values("position"), outer.iloc[0]
    proofs, roots = [], []
    paths = _paths(rows["digest"].tolist(), int(rows["total"].iloc[0]), above)
    for digest, (before, after) in zip(rows["claimed"], paths, strict=True):
        proofs.append(joined_digest(*(x for level in zip(before, after, strict=True) for x in level)))
        for left, right in zip(before, after, strict=True):
            digest = joined_digest(left, digest, right)
        roots.append(digest)
    return pd.DataFrame({
        "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": above["top"], "root": above["root"],
        "proof_sha256": proofs, "folded_root": roots,
    })


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and, above them, one node for each block, until every tree has a single node."""
    tiers = [nodes]
    while not tiers[-1].where("total > 1").isEmpty():
        blocks = _with_block(tiers[-1].select("tree", "position", "total", "digest"))
        tiers.append(stored(blocks.groupBy("tree", "block").applyInPandas(_reduced, _NODE), "nodes"))
    return tiers


def _exchanged(nodes: DataFrame, outer: DataFrame, function, schema: str) -> DataFrame:
    """Bring the nodes of each block together with the outer nodes that the block needs."""
    return _with_block(nodes).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(function, schema)


def _descended(tiers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The outer nodes for the blocks of the lowest tier, given those of the highest."""
    for nodes in reversed(tiers[1:]):
        outer = stored(_exchanged(nodes.select("tree", "position", "total", "digest"), outer, _outer, _OUTER), "outer")
    return outer


def verified_leaves(leaves: DataFrame) -> DataFrame:
    """Build the trees over ``leaves`` (source, doc_id, digest, claimed) and check ``claimed`` against them.

    ``digest`` is the leaf as recorded and ``claimed`` the digest of a copy to check.  Per row:
    doc_id, leaf, subroot (of the source), root, proof_sha256 (digest of the leaf's siblings,
    level by level), folded_root (what the claimed leaf and the siblings lead to) and verified.

    A source's leaves stand by doc_id, null first; rows with one doc_id stand by their digests.
    Rows without a source form a tree of their own, before all others.
    """
    # The prefix keeps rows without a source apart from those with an empty name.
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    leaves = stored(leaves.select(tree.alias("tree"), F.col("doc_id").cast("long"), "digest", "claimed"), "leaves")
    leaves = stored(numbered(leaves, ["doc_id", "digest", "claimed"]), "positions")
    tiers = _tiers(leaves)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    subroots = stored(numbered(subroots, ["source"]), "subroots")
    above = _tiers(subroots)
    nothing = F.array().cast("array<string>")
    root = above[-1].select(
        "tree", F.lit(0).cast("long").alias("block"), nothing.alias("before"), nothing.alias("after"), F.lit("").alias("top"), F.col("digest").alias("root")
    )
    # The way down through the sources' tree ends with the outer nodes of each source.
    root = _exchanged(subroots.select("tree", "position", "total", "digest"), _descended(above, root), _outer, _OUTER)
    sources = subroots.select("source", "digest", F.col("position").alias("block")).join(root.drop("tree", "top"), "block")
    outer = sources.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("block"), "before", "after", F.col("digest").alias("top"), "root")
    rows = _exchanged(
        leaves, _descended(tiers, stored(outer, "outer")), _folded,
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
    )
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaves, proofs and roots of all documents, checked against a copy with some texts in lower case."""
    docs = read(spark, source_dir, "documents")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = ["doc_id", "source", "lang", "n_chars"]
    digest = leaf_digest(*fields, "text")
    claimed = F.when(altered, leaf_digest(*fields, lower)).otherwise(digest)
    return verified_leaves(docs.select("source", "doc_id", digest.alias("digest"), claimed.alias("claimed")))
