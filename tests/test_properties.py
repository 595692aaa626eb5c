"""Property tests: tokenizer and typing rules against plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from buyerlens.functions import purchase_rules as R
from buyerlens.functions.text import tokenize

from .test_text import py_tokens

TEXT = st.text(alphabet=[" ", "\t", "\n", "\x0b", "\f", "\r", "a", "B", "é", ".", " ", "İ", "Σ"], max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_tokenize_matches_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "review_str string")
    got = [r[0] for r in df.select(tokenize("review_str")).collect()]
    assert got == [py_tokens(t) for t in texts]


def py_price(s: str):
    if s == "":
        return None
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return "bad"
    try:
        v = Decimal(s).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return "bad"
    return v if abs(v) < 100000 else "bad"


def py_int(s: str):
    if s == "":
        return None
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return "bad"
    v = int(s)
    return v if -(2**31) <= v < 2**31 else "bad"


def py_date(s: str):
    if s == "":
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", s)
    if not m:
        return "bad"
    mo, d, y, h, mi = (int(x) for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return "bad"


PRICES = st.one_of(
    st.decimals(min_value=-200000, max_value=200000, places=5, allow_nan=False).map(str),
    st.sampled_from(["", "N/A", "1.", ".5", "+2.0005", "-0.0005", "99999.9995", "1e3", "12,5", " 1.0"]),
)
INTS = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.sampled_from(["", "12.5", "twelve", "12345.0", "+7", "-0", "007", " 1"]),
)
DATES = st.one_of(
    st.builds(
        lambda mo, d, y, h, mi: f"{mo}/{d}/{y} {h}:{mi:02d}",
        st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2025), st.integers(0, 25), st.integers(0, 61),
    ),
    st.sampled_from(["", "2023-08-08 14:10:00", "1/5/2023 9:7", "01/05/2023 09:07"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(PRICES, INTS, DATES), min_size=1, max_size=25))
def test_typing_rules_match_python(spark, rows):
    df = spark.createDataFrame(rows, "unit_price string, quantity string, invoice_date string")
    got = df.select(
        R.parse_price("unit_price").alias("p"),
        R.parse_int("quantity").alias("q"),
        R.parse_timestamp("invoice_date").alias("d"),
    ).collect()
    for (p, q, d), row in zip(rows, got):
        for want, value in ((py_price(p), row["p"]), (py_int(q), row["q"]), (py_date(d), row["d"])):
            if want == "bad" or want is None:
                assert value is None, (p, q, d)
            else:
                assert value == want, (p, q, d)
