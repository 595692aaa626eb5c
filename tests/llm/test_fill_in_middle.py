"""Rearranged texts against a plain version, on small made-up texts."""

from __future__ import annotations

import hashlib

import pytest

from buyerlens.llm.fill_in_middle import fill_in_middle, restored

TEXTS = [
    None, "", "a", "é中😀 b", "has <S> inside", " \n\t ", "one two\nthree  four\n\n", "x" * 3000 + "é" * 3000,
    "ends with <", "P> starts", *(f"text number {k}\nwith a second line" for k in range(60)),
]


def plainly(doc_id, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "x", "y") for k, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, "y"), (None, "no id", "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, draw_1 string")


def test_characters_are_cut_and_joined_as_in_the_plain_version(docs):
    rows = fill_in_middle(docs).select("*", restored().alias("again")).collect()
    assert len(rows) == len(TEXTS) + 2 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert tuple(r)[1:6] == plainly("" if r.doc_id is None else r.doc_id, text)
        assert r.again == text


@pytest.mark.parametrize("unit", ["word", "line"])
def test_cuts_lie_between_units(docs, unit):
    for r in fill_in_middle(docs, unit=unit, plain_percent=0, spm_percent=0).select("*", restored().alias("again")).collect():
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.again == text
        if r.form != "plain":
            prefix = r.output[3 : r.output.index("<S>")]
            assert r.prefix_units + r.middle_units <= r.n
            if unit == "line":
                assert r.n == len(text.splitlines()) and (prefix in ("", text) or prefix.endswith("\n"))
            else:
                assert r.n >= len(text.split()) and (prefix in ("", text) or prefix[-1].isspace())


def test_an_empty_table_gives_no_rows(docs):
    assert fill_in_middle(docs.limit(0)).count() == 0
