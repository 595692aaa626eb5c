"""Report operators: top-k rankings, correlation, row counts and previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int = 5, key: str = "customer_id") -> DataFrame:
    """The ``k`` rows with the largest ``by`` (nulls last), ties by ascending ``key``.

    Adds ``rank`` (1-based).  The sort and limit compile to a single
    ``TakeOrderedAndProject``: each task keeps its own top ``k`` and only
    those few rows reach the final merge, so no full sort happens.
    """
    order = [F.desc_nulls_last(by), F.asc_nulls_last(key)]
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", key, by)


def correlation(df: DataFrame, x: str, y: str, name: str = "correlation") -> DataFrame:
    """One-row sample Pearson correlation of ``x`` and ``y`` over rows where both are set.

    Null, not an error or NaN, when fewer than two rows qualify or either
    column is constant.
    """
    xd = F.col(x).cast("double")
    yd = F.col(y).cast("double")
    both = xd.isNotNull() & yd.isNotNull()
    # Merged partial results can leave a constant column a tiny variance, so constancy is tested directly.
    varies = [F.min(F.when(both, c)) < F.max(F.when(both, c)) for c in (xd, yd)]
    value = F.try_divide(F.regr_sxy(yd, xd), F.sqrt(F.regr_sxx(yd, xd) * F.regr_syy(yd, xd)))
    return df.agg(F.when(varies[0] & varies[1], value).alias(name))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named DataFrame with its number of rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionAll, parts)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows of ``df``, unchanged (like ``show(n)``).

    Without ``order_by`` the rows are whichever the scan yields first, which
    reads only as much input as needed; with it, the same rows every time.
    """
    return df.limit(n) if not order_by else df.orderBy(*order_by).limit(n)
