"""Group customers by how they behave."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyerlens.session import stored


def scaled_measures(rows: DataFrame, measures: list[str]) -> DataFrame:
    """Add ``point``: each measure on a logarithmic scale, with mean 0 and variance 1 over all rows.

    A null measure counts as 0, and a measure that does not vary is 0 everywhere.
    """
    x = {m: F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in measures}
    x = {m: F.signum(c) * F.log1p(F.abs(c)) for m, c in x.items()}
    stats = rows.agg(*(f(c).alias(f"{n}_{m}") for m, c in x.items() for n, f in (("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max)))).first()
    point = [
        (c - stats[f"mean_{m}"]) / stats[f"sd_{m}"] if stats[f"low_{m}"] != stats[f"high_{m}"] else F.lit(0.0) for m, c in x.items()
    ]
    return rows.withColumn("point", F.array(*point))


def _distance(centre: list[float]) -> Column:
    """The squared distance of ``point`` from a centre."""
    return sum((F.col("point")[k] - F.lit(float(c))) ** 2 for k, c in enumerate(centre))


def _nearest(centres: list[list[float]]) -> Column:
    """The least distance from ``point`` to a centre, and the number of that centre."""
    return F.array_min(F.array(*(F.struct(_distance(c).alias("distance"), F.lit(k).alias("segment")) for k, c in enumerate(centres))))


def segment(rows: DataFrame, measures: list[str], k: int = 4, strays: float = 0.01, seed: int = 1) -> DataFrame:
    """Add ``segment``, a number from 0 to k - 1, so that rows with similar ``measures`` share one.

    The centres start from k-means and are then moved to the means of their members until at
    most the share ``strays`` of the rows is nearer to another centre than to its own.  A
    centre that loses all its members moves to the row farthest from any centre, so no segment
    is empty unless there are fewer than k different points.  Only the k centres and a few
    counts reach the driver.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points = stored(scaled_measures(rows, measures), "points")
    if points.isEmpty():
        return points.drop("point").withColumn("segment", F.lit(0))
    if k > 1:
        vectors = points.select(array_to_vector("point").alias("features"))
        centres = [c.tolist() for c in KMeans(k=k, seed=seed, maxIter=20).fit(vectors).clusterCenters()]
    else:
        centres = [[0.0] * len(measures)]
    while True:
        # Centres that stand on one spot, or that are missing, start from far-off rows.
        centres = [list(c) for c in dict.fromkeys(map(tuple, centres))]
        while len(centres) < k:
            far = points.agg(F.max(F.struct(_nearest(centres)["distance"].alias("d"), "point")).alias("x")).first().x
            if far.d <= 0:
                break
            centres.append(list(far.point))
        grouped = points.withColumn("segment", _nearest(centres)["segment"])
        means = grouped.groupBy("segment").agg(F.array(*(F.avg(F.col("point")[i]) for i in range(len(measures)))).alias("centre"))
        means = {r.segment: r.centre for r in means.collect()}
        if len(means) == len(centres):
            moved = [means[i] for i in range(len(centres))]
            own = F.element_at(F.array(*(_distance(c) for c in moved)), F.col("segment") + 1)
            total, stray = grouped.agg(F.count("*"), F.count_if(_nearest(moved)["distance"] < own - 1e-12)).first()
            if stray <= strays * total:
                return grouped.drop("point")
            centres = moved
        else:
            centres = list(means.values())
