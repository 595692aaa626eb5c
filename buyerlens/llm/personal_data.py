"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns give spans that always count.  Looser patterns give candidates, on which
three labelers vote: one by format, one by lists of known parts and one by the words
around.  Expectation-maximisation estimates from their agreement how far each can be
trusted, and the votes so weighted train a classifier of spans that decides.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyerlens.functions.stopwords import ENGLISH_STOP_WORDS
from buyerlens.llm.tables import read, stored

KINDS = ("email", "ip", "card", "phone")

# A match can only begin where a run of its characters begins, or where the last match ended.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_NUMBER = r"(?:\G|(?<![0-9]))[0-9]++"
STRICT = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _NUMBER + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Addresses with the signs spelt out, and phone numbers without a country code.
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT) )"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) )"
LOOSE = {
    "email": _LOCAL + _AT + r"[A-Za-z0-9-]++(?:" + _DOT + r"[A-Za-z0-9-]++)++(?![A-Za-z0-9._%+@-])",
    "phone": r"(?<![0-9+().-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]|[ .-][0-9])",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Endings of addresses, beside the two letters of a country.
ENDINGS = "com net org edu gov mil int info biz name pro dev app xyz online example"
#: Providers of personal mailboxes.
PROVIDERS = "gmail googlemail yahoo ymail hotmail outlook live msn aol icloud protonmail proton gmx zoho fastmail mail yandex"
#: Given names that are frequent in English.
GIVEN_NAMES = """
    aaron adam alan albert alex alice amanda amy andrea andrew angela ann anna anne anthony barbara ben benjamin betty bob
    brandon brenda brian bruce carl carol caroline catherine charles chris christina christine christopher cynthia dan daniel
    david deborah dennis diana diane donald donna dorothy douglas edward elizabeth emily emma eric evelyn frank gary george
    gerald grace greg gregory hannah harold heather helen henry jack jacob james jane janet jason jean jeff jeffrey jennifer
    jerry jessica jim joan joe john jonathan jose joseph joshua joyce juan judith judy julia julie justin karen kate katherine
    keith kelly kenneth kevin kim larry laura lauren lisa louis margaret maria marie mark martha martin mary matthew megan
    melissa michael michelle mike nancy nathan nicholas nicole olivia pamela patricia patrick paul peter philip rachel ralph
    raymond rebecca richard robert roger ronald rose ruth ryan samantha samuel sandra sara sarah scott sharon sophia stephanie
    stephen steve steven susan teresa theresa thomas tim timothy tom tyler victoria virginia walter wayne william zachary
"""
#: Words before "at" that announce a site rather than name a mailbox, beside English stop words.
NO_MAILBOX = "available online hosted live found look looking website site page shop store stay meet arrive"
#: Area codes of large cities in the United States and Canada.
CITY_CODES = """
    202 204 206 210 212 213 214 215 216 219 267 281 303 305 310 312 313 314 317 321 323 346 347 402 403 404 405 407 408 410
    412 414 415 416 424 437 438 443 469 470 480 502 503 504 505 510 512 513 514 520 559 587 602 604 612 613 614 615 617 619
    623 628 646 647 667 678 682 702 704 713 718 720 737 770 773 778 780 786 808 813 816 817 818 832 857 858 872 901 904 916
    917 919 929 971 972 980 984
"""
#: No person has a number with these area codes: free and paid services, short service numbers, unused codes.
NO_AREA = r"^\(?(?:[01]|8(?:00|22|33|44|55|66|77|88)|900|[2-9]11|[2-9]9[0-9]|37[0-9]|96[0-9])"
#: Words before a span that speak for personal data, and those that speak against it; the nearest one counts.
FOR = "mail email contact write reach phone telephone tel call ring text fax mobile cell whatsapp"
AGAINST = "isbn issn order invoice version serial part item ref reference sku model ticket tracking batch lot code patent"

#: How often the labelers (format, lists, context) are taken to be right before any text is seen: about
#: personal data, and about other spans.
FIRST_TRUST = ((0.8, 0.7), (0.8, 0.6), (0.9, 0.9))
#: The first trust counts as much as so many votes for each candidate, so it weighs alike in any number of texts.
TRUST_SHARE = 1.0
#: The word before a span is known to the classifier by one of so many numbers.
WORD_NUMBERS = 1024

_CONTEXT = 40


def _pattern(kind: str) -> str:
    return "|".join(x[kind] for x in (STRICT, LOOSE) if kind in x)


def _let(value: Column, result) -> Column:
    """``result(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), result)[0]


def _candidates(text: Column, kind: str) -> Column:
    """All matches of a kind, each with the length of the text since the last match and its surroundings."""
    spans = _let(
        F.split(text, _pattern(kind), -1),
        lambda between: F.transform(
            F.regexp_extract_all(text, F.lit(_pattern(kind)), F.lit(0)),
            lambda match, k: F.struct(
                k.alias("at"), F.length(F.get(between, k)).alias("gap"), _span(kind, match, F.get(between, k)).alias("span")
            ),
        ),
    )
    return F.when(text.rlike(_pattern(kind)), spans).otherwise(F.array().cast(_CANDIDATE))


_CANDIDATE = "array<struct<at:int,gap:int,span:struct<kind:string,match:string,before:string>>>"


def _span(kind: str, match: Column, between: Column) -> Column:
    before = F.right(between, F.lit(_CONTEXT))
    return F.struct(F.lit(kind).alias("kind"), match.alias("match"), before.alias("before"))


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["match"], "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(
            2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_strict(span: Column) -> Column:
    """Whether a span (kind, match) meets all conditions of its kind's strict pattern."""
    kind, match, n = span["kind"], span["match"], F.length(_digits(span))
    return (
        F.when(kind == "email", F.contains(match, F.lit("@")))
        .when(kind == "ip", match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == "card", F.when(n.between(13, 19), _luhn(_digits(span))).otherwise(False))
        .otherwise(F.startswith(match, F.lit("+")) & n.between(9, 15))
    )


def _is_loose(span: Column) -> Column:
    """Whether a span matches one of the looser patterns; failed strict matches are none."""
    match = span["match"]
    return ((span["kind"] == "email") & ~F.contains(match, F.lit("@"))) | (
        (span["kind"] == "phone") & ~F.startswith(match, F.lit("+"))
    )


def _words(listed: str) -> Column:
    return F.lit(listed.split())


def _votes(span: Column) -> Column:
    """One character per labeler: 1 for personal data, 0 against it, - for no opinion.

    The format of a strict span is given, so the first labeler has no opinion on it.
    """
    kind, match = span["kind"], span["match"]
    mailbox = F.lower(F.regexp_extract(match, "^[A-Za-z0-9]*", 0))
    provider = F.lower(F.regexp_extract(match, "([A-Za-z0-9-]+)[^A-Za-z0-9-]+(?:(?:dot|DOT)[^A-Za-z0-9-]+)?[A-Za-z0-9-]+$", 1))
    ending = F.lower(F.regexp_extract(match, "[A-Za-z0-9-]+$", 0))
    by_format = (
        F.when(match.rlike(r"[\[(]"), True)
        .when((kind == "phone") & ~match.rlike(r"^[2-9][0-9]{2}([ .-])[2-9][0-9]{2}\1[0-9]{4}$"), False)
    )
    no_address = ~(ending.rlike("^[a-z]{2}$") | F.array_contains(_words(ENDINGS), ending)) | F.array_contains(
        F.lit([*ENGLISH_STOP_WORDS, *NO_MAILBOX.split()]), mailbox
    )
    someone = F.array_contains(_words(GIVEN_NAMES), mailbox) | F.array_contains(_words(PROVIDERS), provider)
    by_list = (
        F.when((kind == "email") & no_address, False)
        .when((kind == "email") & someone, True)
        .when((kind == "phone") & match.rlike(NO_AREA), False)
        .when((kind == "phone") & F.array_contains(_words(CITY_CODES), F.regexp_extract(match, "^[(]?([0-9]{3})", 1)), True)
    )
    cue = F.regexp_extract(F.lower(span["before"]), rf"(?s)^.*\b({'|'.join((FOR + ' ' + AGAINST).split())})\b", 1)
    by_context = F.when(cue != "", F.array_contains(_words(FOR), cue))
    vote = [F.coalesce(v.cast("int").cast("string"), F.lit("-")) for v in (by_format, by_list, by_context)]
    return F.when(is_strict(span), F.concat(F.lit("-"), *vote[1:])).otherwise(F.concat(*vote))


def _traits(span: Column) -> Column:
    """What the classifier sees of a span of a looser pattern; each trait has a bounded number of values."""
    signs = F.when(span["kind"] == "phone", F.regexp_replace(span["match"], "[0-9]", "")).otherwise(
        F.regexp_extract(span["match"], r"[ \[(]+", 0)
    )
    word = F.lower(F.regexp_extract(span["before"], r"(\w+)\W*$", 1))
    traits = {
        "all": F.lit(""),
        "votes": _votes(span),
        "signs": signs,
        "word": F.pmod(F.xxhash64(word), F.lit(WORD_NUMBERS)).cast("string"),
    }
    return F.array(*(F.concat(span["kind"], F.lit(f" {name} "), value) for name, value in traits.items()))


def reliabilities(open_votes: dict[str, int], sure_votes: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of personal data for each pattern of votes in ``open_votes``, by expectation-maximisation.

    Both arguments say how often each pattern occurs, ``sure_votes`` among spans that are personal
    data for certain.  Each labeler has one chance to be right about personal data and one about
    other spans.  They start at FIRST_TRUST, and a labeler never comes to speak against its own votes.
    """
    total, prior = sum(open_votes.values()), 0.5
    trust = TRUST_SHARE * total
    right = [list(x) for x in FIRST_TRUST]
    chance: dict[str, float] = {}
    for _ in range(rounds):
        for votes in open_votes:
            yes, no = prior, 1 - prior
            for vote, (about_yes, about_no) in zip(votes, right, strict=True):
                if vote != "-":
                    yes *= about_yes if vote == "1" else 1 - about_yes
                    no *= 1 - about_no if vote == "1" else about_no
            chance[votes] = yes / (yes + no)
        prior = (trust / 2 + sum(n * chance[v] for v, n in open_votes.items())) / (trust + total)
        personal = [(v, n * chance[v]) for v, n in open_votes.items()] + list(sure_votes.items())
        other = [(v, n * (1 - chance[v])) for v, n in open_votes.items()]
        for k, first in enumerate(FIRST_TRUST):
            for side, (truth, spans) in enumerate((("1", personal), ("0", other))):
                agreed = sum(n for v, n in spans if v[k] == truth)
                voted = sum(n for v, n in spans if v[k] != "-")
                right[k][side] = (trust * first[side] + agreed) / (trust + voted)
            right[k][1] = max(right[k][1], 1 - right[k][0])
    return chance


@dataclass
class SpanClassifier:
    """Naive Bayes over the traits of a span: the factor by which each trait changes the odds of personal data."""

    factors: dict[str, float]

    def accepts(self, span: Column) -> Column:
        """Strict spans always count; spans of the looser patterns by their odds."""
        if not self.factors:
            return is_strict(span)
        factors = F.from_json(F.lit(json.dumps(self.factors)), "map<string,double>")
        odds = F.aggregate(_traits(span), F.lit(1.0), lambda o, t: o * F.coalesce(F.element_at(factors, t), F.lit(1.0)))
        return is_strict(span) | (_is_loose(span) & (odds > 1))


def train(spans: DataFrame) -> SpanClassifier:
    """Learn from candidate spans (column span) without labels.

    Only counts reach the driver: there are few patterns of votes, and a bounded number of traits.
    """
    span = F.col("span")
    spans = spans.where(span.isNotNull()).where(is_strict(span) | _is_loose(span))
    traits = F.when(is_strict(span), F.array(F.lit(""))).otherwise(_traits(span))
    groups = spans.where(span["kind"].isin(*LOOSE)).select(span["kind"].alias("kind"), _votes(span).alias("votes"), F.explode(traits).alias("trait"))
    groups = groups.groupBy("kind", "votes", "trait").count().collect()
    factors: dict[str, float] = {}
    for kind in LOOSE:
        own = [(votes, trait, n) for k, votes, trait, n in groups if k == kind]
        open_votes = {votes: n for votes, trait, n in own if trait == f"{kind} all "}
        if not open_votes:
            continue
        chance = reliabilities(open_votes, {votes: n for votes, trait, n in own if not trait})
        yes: dict[str, float] = defaultdict(lambda: 0.5)
        no: dict[str, float] = defaultdict(lambda: 0.5)
        for votes, trait, n in own:
            if trait:
                yes[trait] += n * chance[votes]
                no[trait] += n * (1 - chance[votes])
        at_large = yes[f"{kind} all "] / no[f"{kind} all "]
        factors |= {trait: yes[trait] / no[trait] / at_large for trait in yes} | {f"{kind} all ": at_large}
    return SpanClassifier(factors)


def candidate_spans(docs: DataFrame) -> DataFrame:
    """All spans of ``docs`` (doc_id, text) that may be personal data, and at least one row per document.

    Columns: row (a number of the document), doc_id, at (the number of the match among those of
    its kind), gap (characters since the last one) and span (kind, match and the text before it).
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = F.concat(*(_candidates(F.col("text"), kind) for kind in KINDS))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), found.alias("found"))
    return rows.select("row", "doc_id", F.explode_outer("found").alias("x")).select("row", "doc_id", "x.*")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Return the personal data in each row of ``docs`` (doc_id, text).

    Columns: doc_id and spans, an array of (rank, start, end, kind, strict), sorted by kind in the
    order of KINDS and then by start; places count code points, the end exclusive.  A null text has none.
    """
    rows = stored(candidate_spans(docs), "spans")
    span, size = F.col("span"), F.length("span.match")
    so_far = Window.partitionBy("row", "span.kind").orderBy("at")
    placed = rows.where(span.isNotNull()).withColumn("end", F.sum(F.col("gap") + size).over(so_far))
    place = F.struct(
        F.array_position(F.lit(list(KINDS)), span["kind"]).alias("rank"),
        (F.col("end") - size).alias("start"),
        "end",
        span["kind"].alias("kind"),
        is_strict(span).alias("strict"),
    )
    found = placed.where(train(rows).accepts(span)).select("row", "doc_id", place.alias("place"))
    every = rows.where("at is null or at = 0").select("row", "doc_id", F.lit(None).cast(found.schema["place"].dataType))
    spans = F.array_sort(F.collect_list("place")).alias("spans")
    return found.union(every).groupBy("row", "doc_id").agg(spans).drop("row")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, and the kind in place of each piece of personal data in ``text``, as in ``<email>``."""
    classifier = train(stored(candidate_spans(docs.select(F.lit(None).alias("doc_id"), "text")), "spans"))

    def without(kind: str, text: Column) -> Column:
        def part(between: Column, match: Column) -> Column:
            span = _span(kind, match, between)
            return F.concat(between, F.when(match.isNull(), "").when(classifier.accepts(span), f"<{kind}>").otherwise(match))

        parts = F.zip_with(F.split(text, _pattern(kind), -1), F.regexp_extract_all(text, F.lit(_pattern(kind)), F.lit(0)), part)
        return F.when(text.rlike(_pattern(kind)), F.array_join(parts, "")).otherwise(text)

    text = F.col("text")
    for kind in KINDS:
        text = _let(text, partial(without, kind))
    return docs.withColumn("text", text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in every document: counts and places of strict spans, and all spans."""
    found = personal_spans(read(spark, source_dir, "documents"))
    strict = found.withColumn("strict", F.filter("spans", lambda s: s["strict"]))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == F.lit(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    places = F.sha2(_listed(F.col("strict")).cast("binary"), 256)
    return strict.select("doc_id", *counts, places.alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
