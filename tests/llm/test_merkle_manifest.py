"""Manifest trees against a plain version, on small made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from buyerlens.llm.merkle_manifest import leaf_digest, verified_leaves

SCHEMA = "source string, doc_id long, digest string, claimed string, tree string, position long"


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([h(*found[-1][k : k + 16]) for k in range(0, len(found[-1]), 16)])
    return found


def siblings(tree: list[list[str]], k: int) -> list[tuple[str, str]]:
    path = []
    for nodes in tree[:-1]:
        start = k - k % 16
        path.append(("".join(nodes[start:k]), "".join(nodes[k + 1 : start + 16])))
        k //= 16
    return path


def plainly(rows: list[tuple]) -> set[tuple]:
    sources = defaultdict(list)
    for source, doc_id, digest, claimed, *_ in rows:
        sources[source].append((doc_id is not None, doc_id or 0, digest, claimed))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([x[2] for x in sorted(sources[s])]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    result = set()
    for k, s in enumerate(names):
        for at, (known, doc_id, digest, claimed) in enumerate(sorted(sources[s])):
            path = siblings(trees[s], at) + siblings(top, k)
            folded = claimed
            for before, after in path:
                folded = h(before, folded, after)
            root = top[-1][0]
            proof = h(*(x for level in path for x in level))
            result.add((doc_id if known else None, digest, trees[s][-1][0], root, proof, folded, folded == root))
    return result


@pytest.mark.parametrize("sizes", [[1], [16, 1], [4096, 17, 1, 1], [4097, 33, 256, *[2] * 20]])
def test_proofs_equal_the_plain_version(spark, sizes):
    names = [None, "", "é", "Z", *(f"s{k}" for k in range(30))]
    rows = []
    for name, n in zip(names, sizes, strict=False):
        for k in range(n):
            digest = h(f"{name} {k}")
            rows.append((name, None if k == 1 else 7 * len(rows), digest, h("changed") if k % 5 == 3 else digest, "t", 1))
    rows.append(rows[0])
    got = verified_leaves(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == plainly(rows)


def test_no_leaves_give_no_rows(spark):
    assert verified_leaves(spark.createDataFrame([], SCHEMA)).count() == 0


def test_leaf_digests_tell_null_empty_and_shifted_values_apart(spark):
    rows = [(1, None, "a"), (1, "", "a"), (1, "a", ""), (1, "-", "a"), (None, "é", None)]
    got = [r[0] for r in spark.createDataFrame(rows, "a long, b string, c string").select(leaf_digest("a", F.col("b"), "c")).collect()]
    assert len(set(got)) == len(rows)
    assert got[4] == h("-2:é-") and got[1] == h("1:10:1:a")
