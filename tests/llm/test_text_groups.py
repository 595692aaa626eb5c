"""Near-duplicates, benchmark passages, licences, quality and toxicity on small made-up texts."""

from __future__ import annotations

import itertools
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from buyerlens.llm import decontamination, licences, line_frequency, near_duplicates, toxicity
from buyerlens.llm.tables import with_marks
from buyerlens.llm.words import words as hashed_words

SCHEMA = "doc_id long, text string, source string, key string"


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n)]


def edited(words: list[str], seed: int, edits: int) -> str:
    words, pick = list(words), random.Random(seed)
    for k in pick.sample(range(len(words)), edits):
        words[k] = f"x{seed}y{k}"
    return " ".join(words)


def odd_rows(spark, texts):
    """Made-up documents, with null, empty and repeated rows and a column name that the operators use."""
    rows = [(i, t, "s", "k") for i, t in enumerate(texts)]
    rows += [(100, None, None, None), (101, "", "s", "k"), (102, " \n\t", "s", "k"), (0, texts[0], "s", "k"), (None, texts[0], "s", "k")]
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(texts: list[str], size: int, percent: int) -> list[int]:
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))})
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def test_near_duplicate_groups_equal_brute_force(spark):
    base = prose(1, 120)
    texts = [edited(base, s, s % 8) for s in range(40)] + [" ".join(prose(s, 30)) for s in range(2, 8)] + ["one", "ONE", "two"]
    df = odd_rows(spark, texts)
    got = near_duplicates.near_duplicate_groups(df).collect()
    want = brute_force(texts, 3, 85)
    assert len(got) == df.count()
    for row in got:
        if row.doc_id is None:
            assert row.component_id == 0 and not row.kept
        elif row.doc_id >= 100:
            assert (row.n_shingles, row.component_id, row.kept) == (0, row.doc_id, True)
        else:
            assert row.component_id == want[row.doc_id]
            assert row.kept == (row.doc_id == row.component_id)
    assert near_duplicates.near_duplicate_groups(df.limit(0)).count() == 0


def test_one_row_of_each_group_stays_with_its_columns(spark):
    df = odd_rows(spark, ["a b c d e f g", "a b c d e f g", "other text"])
    got = near_duplicates.without_near_duplicates(df)
    assert got.columns == df.columns
    assert sorted(r.doc_id for r in got.collect()) == [0, 2, 100, 101, 102]


def test_marks_are_on_all_keys_and_few_others(spark):
    rows = spark.range(100_000).select(F.col("id").alias("key")).union(spark.sql("select cast(null as long)"))
    marked = {r.key for r in with_marks(rows, rows.where("key % 10 = 0")).where("marked").collect()}
    assert marked >= set(range(0, 100_000, 10)) and len(marked) < 10_500
    assert with_marks(rows, rows).count() == 100_001
    assert with_marks(rows, rows.limit(0)).where("marked").isEmpty()


def test_different_texts_with_one_id_all_stay(spark):
    # Made-up rows as of two merged corpora, each with its own numbering.
    texts = [" ".join(prose(s, 30)) for s in range(40, 46)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2]), (2, texts[0]), (3, texts[3]), (4, texts[3]), (4, None), (5, texts[4])]
    got = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text or "" for r in got) == sorted(["", *texts[:5]])


def test_benchmark_passages_are_found_where_they_stand(spark):
    passage = prose(5, 40)
    texts = [
        " ".join(prose(6, 200) + passage + prose(7, 50)),
        " ".join(passage).upper(),
        edited(passage, 3, 1),
        " ".join(passage[:15] + prose(8, 60)),
        " ".join(prose(9, 3000)),
    ]
    items = spark.createDataFrame([(7, " ".join(passage)), (8, None), (9, "")], "item_id long, text string")
    df = odd_rows(spark, texts)
    found = {r.doc_id: r.items for r in decontamination.with_benchmark_items(df, items, "items").collect()}
    assert found[0] == found[1] == [7]
    assert found[3] == found[4] == found[100] == found[101] == []
    clean = decontamination.without_benchmarks(df, items)
    assert clean.columns == df.columns and {0, 1}.isdisjoint(r.doc_id for r in clean.collect())
    assert decontamination.without_benchmarks(df, items.limit(0)).count() == df.count()


def test_passages_just_above_the_least_similarity_are_found(spark, monkeypatch):
    # Made-up benchmark texts, and documents with one run of their words replaced by others.
    pick, items, texts, want = random.Random(4), [], [], []
    for k in range(400):
        n = pick.choice([15, 30, 60, 100, 200, 400])
        passage = prose(1000 + k, n)
        items.append((k, " ".join(passage)))
        size = n - 4
        most = int(size * 0.2 / 1.8)
        at = pick.choice([0, n - most, pick.randrange(n - most + 1)])
        # A run inside the passage takes more shingles with it than one at its end.
        changed = most if at in (0, n - most) else max(most - 4, 0)
        own = passage[:at] + prose(5000 + k, changed) + passage[at + changed :]
        a, b = ([tuple(x[i : i + 5]) for i in range(size)] for x in (passage, own))
        assert len(set(a) & set(b)) >= 0.8 * len(set(a) | set(b))
        texts.append(" ".join(prose(9000 + k, pick.randrange(50)) + own + prose(20_000 + k, pick.randrange(50))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once = {r.doc_id: r.item_ids for r in decontamination.with_benchmark_items(docs, benchmark).collect()}
    assert sum(once[k] == [k] for k in once) >= 0.99 * len(once)
    monkeypatch.setattr(decontamination, "PASS_BYTES", 100_000)
    assert {r.doc_id: r.item_ids for r in decontamination.with_benchmark_items(docs, benchmark).collect()} == once


def test_block_index_finds_all_fingerprints_within_the_radius():
    some = np.random.default_rng(1)
    prints = some.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.array([sum(1 << int(k) for k in some.choice(64, n % 16, replace=False)) for n in range(300)], np.uint64)
    queries, items = decontamination.BlockIndex(prints, 11).near(prints ^ flips)
    want = {(q, i) for q in range(300) for i in range(300) if bin(int(prints[q] ^ flips[q] ^ prints[i])).count("1") <= 11}
    assert set(zip(queries.tolist(), items.tolist(), strict=True)) == want


def test_licences_survive_case_punctuation_and_copyright_lines(spark):
    mit = dict((len(t), t) for n, t in licences.KNOWN_TEXTS if n == "MIT")[max(len(t) for n, t in licences.KNOWN_TEXTS if n == "MIT")]
    texts = [
        "Copyright (c) 2021 Somebody\n\n" + mit.upper().replace("\n", "   "),
        "Some text.\nreleased under the MIT licence",
        "A text about a licence.",
    ]
    got = {r.doc_id: r.licences for r in licences.licences(odd_rows(spark, texts)).collect()}
    assert (got[0], got[1], got[2], got[100], got[101]) == (["MIT"], ["MIT"], [], [], [])


def test_full_licence_texts_are_found_inside_documents(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    names = ["Apache-2.0", "GPL-3.0", "BSD-3-Clause", "MPL-2.0", "LGPL-2.1"]
    full = [(folder / f"{name}.txt").read_text() for name in names]
    mit = next(t for n, t in licences.KNOWN_TEXTS if n == "MIT")
    # The holder is made up.
    full[2] = full[2].replace("the University", "Some Made-up Company").replace("THE REGENTS", "THE AUTHOR")
    texts = [*full, *(f"Some text.\n\n{t}\n\nMore text." for t in full), f"Before.\n{mit}\nAfter.", full[0][:3000]]
    got = {r.doc_id: r.licences for r in licences.licences(odd_rows(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == [[n] for n in names * 2] + [["MIT"], []]


def test_quality_counts_repeats_and_rejects_depleted_documents(spark):
    shared = " ".join(prose(1, 60))
    texts = [shared + f"\nonly {k}" for k in range(6)] + [shared + "\n" + " ".join(prose(20 + k, 80)) for k in range(3)]
    texts.append(" ".join(prose(50, 6) * 5))
    got = {r.doc_id: r for r in line_frequency.quality(odd_rows(spark, texts), line_limit=5).collect()}
    assert [got[k].kept for k in range(10)] == [False] * 6 + [True] * 3 + [False]
    assert got[9].n_repeat_words == 30 and got[9].base_failed
    assert got[100].n_words == 0 and got[100].base_failed


def test_common_lines_are_a_share_of_the_host_whatever_its_size(spark):
    footer = " ".join(prose(1, 60))
    rows = []
    for host, n in (("small", 50), ("large", 5000)):
        for k in range(n):
            # A tenth of the documents have little besides the footer; one in fifty has a line of its own kind.
            text = f"{footer}\nonly {k}" if k % 10 == 0 else " ".join(prose(k, 30)) + ("\n" + " ".join(prose(2, 200)) if k % 50 == 1 else "")
            rows.append((len(rows), text, host, str(k % 50)))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = line_frequency.quality(docs).join(docs, "doc_id").groupBy("source", "key").agg(F.collect_set("kept").alias("kept")).collect()
    kept = {(r.source, int(r.key)): r.kept for r in got}
    for k in range(50):
        assert kept["small", k] == kept["large", k] == [k % 10 != 0]


def test_common_lines_are_taken_out_of_texts(spark):
    footer = "All Rights  reserved by nobody"
    texts = [f"own line {k}\n{footer if k % 2 else footer.upper()}\n\nlast {k}" for k in range(30)] + ["alone", footer]
    docs = odd_rows(spark, texts)
    # The first text stands in three rows, which is below this limit.
    clean = line_frequency.without_common_lines(docs, line_limit=5)
    assert clean.columns == docs.columns
    got = {(r.doc_id, r.text) for r in clean.collect()}
    want = {(k, f"own line {k}\n\nlast {k}") for k in range(30)} | {(30, "alone"), (31, "")}
    assert got == want | {(100, None), (101, ""), (102, " \n\t"), (None, "own line 0\n\nlast 0")}
    assert line_frequency.without_common_lines(docs.limit(0)).count() == line_frequency.quality(docs.limit(0)).count() == 0


def test_quality_measures_equal_plain_counts(spark):
    pick = random.Random(8)
    parts = ["word", "é中", "#", "$x|", "\n", "\n\n", " ", "\t", "a b", "a b", "\x1c", "<b>"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(200)]
    rows = line_frequency.quality(spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, source string"))
    for r in rows.collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == want


def test_toxicity_is_learnt_from_positive_examples(spark):
    # Made-up texts; "grobhap" with any ending stands for an insult.
    pick = random.Random(3)
    rows, toxic = [], {}
    for k in range(600):
        words = prose(pick.randint(0, 60), 40)
        toxic[k] = int(k % 6 == 0)
        if toxic[k]:
            words[pick.randrange(40)] = "grobhap" + pick.choice("abcde") + str(k)
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, t) for k, t in toxic.items() if k % 5], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = docs.where("doc_id % 5 = 0").select("doc_id", toxicity.toxicity(model).alias("p")).collect()
    assert sum((r.p >= 0.5) == toxic[r.doc_id] for r in scored) >= 0.95 * len(scored)
    odd = odd_rows(spark, ["grobhapa", "fine"])
    assert toxicity.without_toxic(odd, model).columns == odd.columns
    assert odd.where(toxicity.toxicity(model).between(0, 1)).count() == odd.count()
    confirmed = toxicity.train(docs, labels.where("toxic = 1"))
    scored = docs.where("doc_id % 5 = 0").select("doc_id", toxicity.toxicity(confirmed).alias("p")).collect()
    assert sum((r.p >= 0.5) == toxic[r.doc_id] for r in scored) >= 0.95 * len(scored)
    nothing = toxicity.train(docs, labels.limit(0))
    assert docs.where(toxicity.toxicity(nothing) < 0.5).count() == 600


def test_memory_of_earlier_texts_is_given_back(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    assert [len(found.hashes) for found in hashed_words(pa.array(["two words", None]))] == [2] and released == [True]
