"""Personal data: strict spans against plain Python, and how well looser ones are told apart.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from buyerlens.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

PERSONAL = [
    "you can reach me at {phone} after five", "Tel. {phone}", "my mobile is {phone}", "just call {phone} and ask for Ann",
    "mail {address} for the details", "contact: {address}", "Write to {address} please",
]
OTHER = [
    "your order {phone} has been shipped", "Part {phone} fits most pumps", "see invoice {phone} of last week",
    "ISBN {phone}", "find it at example dot com", "tickets are available at venue dot org today",
]


def in_plain_python(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    tests = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (CARD, lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, test) in tests.items() for m in pattern.finditer(text) if test(m)]


def found(df) -> dict[int, list]:
    return {r.doc_id: r.spans for r in personal_data.personal_spans(df).collect()}


def test_strict_spans_equal_plain_python(spark):
    pick = random.Random(5)
    parts = [*"a.@-+ ()é\U0001f600\n19", "b@c.de", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111", "+1 219 555 0123", " at ", " dot ", "[at]", "(dot)",
             "219-555-0123", "(219) 555-0123", "0", "x"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(3000)]
    got = found(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for k, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in got[k] if s.strict] == in_plain_python(text), text


def made_up(n: int, seed: int) -> list[tuple[int, str, bool]]:
    pick = random.Random(seed)
    rows = []
    for k in range(n):
        personal = pick.random() < 0.4
        phone = pick.choice(["{}-{}-{:04}", "({}) {}-{:04}", "{}.{}.{:04}"]).format(
            pick.choice([212, 312, 541, 918, 605, 713]), pick.randint(200, 899), pick.randint(0, 9999)
        )
        name, place = pick.choice(["bob", "mary.k", "jqx", "t_lind"]), pick.choice(["gmail", "example", "uni-x"])
        address = name + pick.choice([" [at] {} [dot] com", "(at){}(dot)org", " at {} dot net"]).format(place)
        rows.append((k, pick.choice(PERSONAL if personal else OTHER).format(phone=phone, address=address), personal))
    return rows


def test_spelt_out_addresses_and_local_numbers_are_told_from_order_numbers(spark):
    rows = made_up(600, 1)
    got = found(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"))
    wrong = [text for k, text, personal in rows if bool(got[k]) != personal]
    assert len(wrong) <= 0.02 * len(rows), wrong[:10]


def test_few_or_one_sided_candidates_are_judged_alike(spark):
    for texts, personal in (
        (["order 212-555-0123"] * 20, False),
        (["part 541-555-0123", "mail bob@example.com, phone +1 219 555 0123"], False),
        (["call 212-555-0123"] * 20, True),
        (["mail bob [at] example [dot] com"], True),
    ):
        got = found(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert all(any(not s.strict for s in spans) == personal for k, spans in got.items() if "@" not in texts[k]), texts[0]


def test_words_that_no_labeler_knows_are_learnt(spark):
    # No list holds "dial" or "serie"; the classifier learns them from numbers that the lists know.
    texts = ["phone or dial 212-555-0123"] * 60 + ["order of serie 800-555-0123"] * 60 + ["dial 541-555-0123", "serie 541-555-0123"]
    got = found(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert got[120] and not got[121]


def test_masked_text_keeps_order_numbers(spark):
    rows = [(k, "order 212-555-0123, call 212-555-0199 or mail bob [at] example [dot] com") for k in range(3)] + [(3, None), (4, "")]
    clean = personal_data.masked(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.text for r in clean] == ["order 212-555-0123, call <phone> or mail <email>"] * 3 + [None, ""]


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.personal_spans(nothing).count() == 0 and personal_data.masked(nothing).count() == 0
