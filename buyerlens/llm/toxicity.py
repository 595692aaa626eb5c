"""Score texts for toxicity with a classifier learnt from confirmed toxic examples.

Only toxic examples count as labelled; every other text may be either.  The risk of such
a classifier can be written with the share of toxic texts, the confirmed examples and the
unlabelled texts.  Where the part that stands for clean texts falls below zero, the model
has begun to learn the examples by heart, and the step is reversed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from buyerlens.llm.tables import read, stored
from buyerlens.llm.words import Words, mixed, words

#: The classifier is fitted on at most so many toxic examples and on about so many documents
#: of the whole corpus, both chosen by a hash of their ids.
TRAINING_DOCUMENTS = 12_000
#: Words and word beginnings of so many bytes fall into 2**SLOTS_LOG2 features; the most telling are used.
BEGINNINGS, SLOTS_LOG2, FEATURES = (4, 5, 6), 20, 1024
#: How far, in standard deviations, a feature must stand out among the toxic examples.  The
#: training texts themselves decide which of these values is used.
LEAST_SURPLUS = (3, 4, 5, 6)


def _slots(found: Words) -> np.ndarray:
    """Feature numbers of each word, one row for whole words and one for each kind of beginning."""
    rows = [found.hashes, *(mixed(found.prefixes(n) + np.uint64(n)) for n in BEGINNINGS)]
    return (np.stack(rows) >> np.uint64(64 - SLOTS_LOG2)).astype(np.int32)


@F.arrow_udf(ArrayType(IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    """The distinct features of each text."""
    result = []
    for found in words(texts):
        slots = _slots(found)
        result += [np.unique(slots[:, a:b]) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
    return pa.array(result, pa.list_(pa.int32()))


@dataclass
class ToxicityModel:
    """``place[slot]`` is the slot's weight number, or -1 for slots without a weight."""

    place: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        result = []
        for found in words(texts):
            n = len(found.bounds) - 1
            text = np.repeat(np.arange(n), np.diff(found.bounds))
            place = self.place[_slots(found)]
            kind, word = np.nonzero(place >= 0)
            pairs = np.unique(text[word] * len(self.weights) + place[kind, word])
            text, weight = np.divmod(pairs, len(self.weights))
            result.append(self.bias + np.bincount(text, self.weights[weight], n))
        return 1 / (1 + np.exp(-np.clip(np.concatenate([*result, []]), -50, 50)))


@dataclass
class Examples:
    """Which features the texts of a set have: pairs of a text's number and a feature's number."""

    text: np.ndarray
    feature: np.ndarray
    texts: int
    features: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each text's features."""
        return np.bincount(self.text, weights[self.feature], self.texts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each feature, the sum of the values of the texts that have it."""
        return np.bincount(self.feature, values[self.text], self.features)

    def part(self, texts: np.ndarray, places: np.ndarray | None = None, features: int | None = None) -> Examples:
        """Only some texts (a mask) and, if ``places`` is given, features numbered anew; -1 leaves one out."""
        number = np.cumsum(texts) - 1
        feature = self.feature if places is None else places[self.feature]
        used = texts[self.text] & (feature >= 0)
        size = self.features if features is None else features
        return Examples(number[self.text[used]], feature[used], int(texts.sum()), size)


def fit_positive_unlabelled(
    positive: Examples, unlabelled: Examples, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Fit a logistic model to positive examples and a mixture in which ``prior`` of the texts are positive.

    Returns the features' weights and the bias.
    """
    w = np.zeros(positive.features + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)

    def slopes(examples: Examples, values: np.ndarray) -> np.ndarray:
        return np.append(examples.sums(values), values.sum()) / examples.texts

    for step in range(1, steps + 1):
        zp, zu = positive.scores(w[:-1]) + w[-1], unlabelled.scores(w[:-1]) + w[-1]
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean = slopes(unlabelled, su) - prior * slopes(positive, sp)
        toxic = -prior * slopes(positive, 1 - sp)
        slope = toxic + clean if clean_risk >= 0 else -clean
        slope[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def toxic_share(positive: Examples, unlabelled: Examples) -> float:
    """Estimate the share of toxic texts among the unlabelled ones; needs no clean examples.

    Above any score, the unlabelled texts hold at least the toxic share times the part of the
    examples found there.  The ratio of both parts is closest to the share where hardly any
    clean text scores as high.  Scores are learnt from one half of the texts and used on the other.
    """
    found = []
    for half in (0, 1):
        (p, other_p), (u, other_u) = (
            [x.part(np.arange(x.texts) % 2 == k) for k in (half, 1 - half)] for x in (positive, unlabelled)
        )
        if not (p.texts and other_p.texts and u.texts and other_u.texts):
            continue
        often_p, often_u = (x.sums(np.ones(x.texts)) for x in (p, u))
        weights = np.log((often_p + 1) / (p.texts + 2)) - np.log((often_u + 1) / (u.texts + 2))
        zp, zu = np.sort(other_p.scores(weights)), np.sort(other_u.scores(weights))
        above_p = 1 - np.searchsorted(zp, zp) / len(zp)
        above_u = 1 - np.searchsorted(zu, zp) / len(zu)
        # Few examples above a score make its ratio uncertain.
        doubt = np.sqrt(np.log(40) / 2 / len(zp)) + np.sqrt(np.log(40) / 2 / len(zu))
        best = np.argmin((above_u + doubt) / above_p)
        found.append(above_u[best] / above_p[best])
    share = np.mean(found) if found else positive.texts / (positive.texts + unlabelled.texts)
    return float(np.clip(share, 1e-4, 0.99))


def _training_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """The distinct texts to learn from: half (0 or 1, by the text), slots, drawn and toxic."""
    known = labels.where("doc_id is not null and toxic = 1").select("doc_id").distinct()
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("toxic", F.lit(True))
    # A document is drawn if its hash, as a number from 0 to 1, is below the share that is wanted.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53) < most / max(docs.count(), 1)
    # The sample has a fixed number of rows at most.
    rows = docs.where("doc_id is not null").select("doc_id", "text", draw.alias("drawn"))
    rows = rows.join(F.broadcast(known), "doc_id", "left").where("drawn or toxic").dropDuplicates(["doc_id"])
    rows = rows.select(
        _features("text").alias("slots"), F.md5(F.col("text").cast("binary")).alias("text"), "drawn", F.coalesce("toxic", F.lit(False)).alias("toxic")
    )
    rows = rows.groupBy("text").agg(F.first("slots").alias("slots"), F.max("drawn").alias("drawn"), F.max("toxic").alias("toxic"))
    return rows.withColumn("half", F.xxhash64("text").bitwiseAND(F.lit(1)).cast("int"))


def _surplus(counts: DataFrame, sizes: dict[int, tuple[int, int]], halves: tuple[int, ...]) -> dict[int, float]:
    """The features that toxic examples of these halves have most often beyond chance, and by how much."""
    toxic, drawn = (sum(sizes.get(h, (0, 0))[k] for h in halves) for k in (0, 1))
    rows = counts.where(F.col("half").isin(*halves)).groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("drawn").alias("drawn"))
    expected = F.col("drawn") * (toxic / max(drawn, 1))
    rows = rows.select("slot", ((F.col("toxic") - expected) / F.sqrt(expected + 1)).alias("surplus"))
    return {r.slot: r.surplus for r in rows.where(F.col("surplus") > LEAST_SURPLUS[0]).orderBy(F.desc("surplus"), "slot").limit(FEATURES).collect()}


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, prior: float | None = None) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and the toxic examples in ``labels`` (doc_id, toxic 0 or 1).

    All of ``docs``, with or without a label, stands for the unlabelled mixture, so labels
    of clean texts are not needed.  ``prior`` is the share of toxic texts in ``docs``; it is
    estimated if not given.  Toxic examples beyond ``most`` are left out, evenly over all
    ids, and about as many documents are drawn for the mixture.  Contradicting labels of a
    document count as toxic.  Without a toxic example every score is 0.

    Features are counted on Spark, and the driver gets only the chosen ones of each text,
    so its share does not grow with the length of the texts.
    """
    rows = stored(_training_texts(docs, labels, most), "examples")
    sizes = {r.half: (r.toxic, r.drawn) for r in rows.groupBy("half").agg(F.count_if("toxic").alias("toxic"), F.count_if("drawn").alias("drawn")).collect()}
    place = np.full(1 << SLOTS_LOG2, -1, np.int32)
    if not sum(toxic for toxic, _ in sizes.values()):
        return ToxicityModel(place, np.zeros(1), -50.0)
    counts = rows.select("half", "toxic", "drawn", F.explode("slots").alias("slot"))
    counts = stored(counts.groupBy("slot", "half").agg(F.count_if("toxic").alias("toxic"), F.count_if("drawn").alias("drawn")), "features")
    surplus = {halves: _surplus(counts, sizes, halves) for halves in ((0,), (1,), (0, 1))}
    slots = np.array(sorted(set().union(*surplus.values())), np.int64)

    @F.arrow_udf(ArrayType(IntegerType()))
    def chosen(values: pa.Array) -> pa.Array:
        """Numbers of the chosen features in each list of slots."""
        flat, sizes = values.flatten().to_numpy(), values.value_lengths().fill_null(0).to_numpy()
        at = np.searchsorted(slots, flat)
        used = np.append(slots, -1)[at] == flat
        ends = np.concatenate([[0], np.cumsum(used)])[np.concatenate([[0], np.cumsum(sizes)])]
        return pa.ListArray.from_arrays(ends.astype(np.int32), at[used].astype(np.int32))

    found = rows.select("text", "half", "toxic", "drawn", chosen("slots").alias("features")).orderBy("text").toArrow()
    toxic, drawn, half = (found[name].to_numpy() for name in ("toxic", "drawn", "half"))
    features = found["features"].combine_chunks()
    text = np.repeat(np.arange(len(toxic)), features.value_lengths().to_numpy())
    every = Examples(text, features.flatten().to_numpy(), len(toxic), len(slots))

    def fitted(halves: tuple[int, ...], least: float, steps: int) -> tuple[np.ndarray, np.ndarray, float]:
        """The slots in use, their weights and the bias, learnt from texts of these halves only."""
        used = np.array(sorted(s for s, x in surplus[halves].items() if x > least), np.int64)
        places = np.full(len(slots), -1)
        places[np.searchsorted(slots, used)] = np.arange(len(used))
        own = np.isin(half, halves)
        positive, mixture = (every.part(own & x, places, len(used)) for x in (toxic, drawn))
        return used, *fit_positive_unlabelled(positive, mixture, prior or toxic_share(positive, mixture), steps)

    def agreement(least: float) -> float:
        """How well a model from one half tells the other half's examples from its mixture.

        The squared part of examples found over the part of all texts found ranks models as
        precision times recall does, and needs no clean labels.
        """
        total = 0.0
        for own, other in ((0, 1), (1, 0)):
            if min(*sizes.get(own, (0, 0)), *sizes.get(other, (0, 0))):
                used, weights, bias = fitted((own,), least, 100)
                by_slot = np.zeros(len(slots))
                by_slot[np.searchsorted(slots, used)] = weights
                hit = every.scores(by_slot) + bias >= 0
                total += hit[toxic & (half == other)].mean() ** 2 / max(hit[drawn & (half == other)].mean(), 1e-6)
        return total

    # Of a million features, many have a surplus of 2 or 3 by chance alone.
    used, weights, bias = fitted((0, 1), max(LEAST_SURPLUS, key=agreement), 400)
    place[used] = np.arange(len(used))
    return ToxicityModel(place, weights if len(used) else np.zeros(1), bias)


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """The probability, from 0 to 1, that ``text`` is toxic; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def held_out(doc_id: str | Column = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """Whether a document is kept for tests, by the checksum of its id; false without an id."""
    text = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(text.cast("string").cast("binary")) % parts == part, F.lit(False))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows of ``docs``, with all their columns, that are more likely clean than toxic."""
    return docs.where(toxicity(model) < 0.5)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document; held-out documents and their labels are not learnt from."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out()), read(spark, source_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
