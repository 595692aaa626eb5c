"""Review text features: terms, hashed term counts, IDF weights and TF-IDF.

The feature chain is the one of the daily review job: lower-case tokens,
English stop words removed, term counts hashed into ``width`` buckets
(MurmurHash3 x86 32-bit, seed 42, as Spark ML's ``HashingTF`` does), and
inverse document frequency weights ``ln((m + 1) / (df + 1))`` fitted on the
whole corpus.

Tokens and stop words are built-in SQL functions.  Hashing uses
``HashingTF`` itself, because SQL's ``hash`` is a different MurmurHash3
variant and puts most terms in other buckets.  The corpus-wide fit is a single
aggregation whose result has ``width + 1`` rows, so the weights are a table of
fixed size that is safe to broadcast into the transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyerlens.functions.text import remove_stop_words, tokenize
from buyerlens.session import stored

DEFAULT_WIDTH = 20


def with_terms(
    reviews: DataFrame, text_col: str = "review_str", tokens_col: str = "words", terms_col: str = "filtered_words"
) -> DataFrame:
    """Add the token array and the stop-word-filtered term array (null for null text)."""
    return reviews.withColumn(tokens_col, tokenize(text_col)).withColumn(
        terms_col, remove_stop_words(tokens_col)
    )


def hashed_counts(
    with_terms_df: DataFrame, width: int = DEFAULT_WIDTH, terms_col: str = "filtered_words", out_col: str = "rawFeatures"
) -> DataFrame:
    """Add the hashed term-count vector for rows with terms; other rows are dropped."""
    tf = HashingTF(inputCol=terms_col, outputCol=out_col, numFeatures=width)
    return tf.transform(with_terms_df.where(F.col(terms_col).isNotNull()))


def bucket_term_counts(
    reviews: DataFrame,
    width: int = DEFAULT_WIDTH,
    text_col: str = "review_str",
    keep: tuple[str, ...] = ("review_id",),
) -> DataFrame:
    """One row per review row and bucket with a non-zero term count.

    Columns: ``keep`` columns, ``bucket`` and ``term_count``.  Rows with null
    text or no terms give no rows; repeated input rows give repeated output.
    The counts of a row sum to its number of kept terms.  The vector is read
    through its dense form, which costs ``width`` per row: cheap at the
    default 20 buckets, worth revisiting for widths in the hundreds of
    thousands.
    """
    tf = hashed_counts(with_terms(reviews.select(*keep, text_col), text_col=text_col), width)
    return (
        tf.select(*keep, F.posexplode(vector_to_array("rawFeatures")).alias("bucket", "c"))
        .where(F.col("c") > 0)
        .select(*keep, F.col("bucket").cast("int"), F.col("c").cast("bigint").alias("term_count"))
    )


def bucket_hits(reviews: DataFrame, width: int = DEFAULT_WIDTH, text_col: str = "review_str") -> DataFrame:
    """Per document (row with text): a marker row with bucket -1 and one row per bucket it hits."""
    tf = hashed_counts(with_terms(reviews.select(text_col), text_col=text_col), width)
    # Slot 0 is the document marker; slot i + 1 holds bucket i's count.
    slots = tf.select(F.posexplode(F.concat(F.array(F.lit(1.0)), vector_to_array("rawFeatures"))).alias("slot", "c"))
    return slots.where(F.col("c") > 0).select((F.col("slot") - 1).cast("int").alias("bucket"))


def idf_from_counts(counts: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """The ``width``-row IDF table from ``bucket, n`` counts, where bucket -1 counts documents."""
    spark = counts.sparkSession
    buckets = spark.range(-1, width).select(F.col("id").cast("int").alias("bucket"))
    full = buckets.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
    # The table has width + 1 rows, so one window over all of it is cheap.
    num_docs = F.max(F.when(F.col("bucket") == -1, F.col("n"))).over(Window.partitionBy())
    return (
        full.withColumn("num_docs", num_docs)
        .where(F.col("bucket") >= 0)
        .select(
            "bucket",
            F.col("n").alias("doc_freq"),
            "num_docs",
            F.log((F.col("num_docs") + 1) / (F.col("n") + 1)).alias("idf"),
        )
    )


def idf_table(reviews: DataFrame, width: int = DEFAULT_WIDTH, text_col: str = "review_str") -> DataFrame:
    """Fit the IDF weights: one row per bucket ``0 .. width-1``.

    Columns ``bucket``, ``doc_freq``, ``num_docs`` and ``idf``.  Documents are
    the rows with non-null text (repeats count), including rows with no terms.
    One pass: every document contributes a marker row (bucket -1) plus one row
    per bucket it hits, and a single grouped count gives both the document
    count and the document frequencies.
    """
    counts = bucket_hits(reviews, width, text_col).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    return idf_from_counts(counts, width)


def tfidf_entries(
    reviews: DataFrame,
    width: int = DEFAULT_WIDTH,
    text_col: str = "review_str",
    keep: tuple[str, ...] = ("review_id",),
    weights: DataFrame | None = None,
) -> DataFrame:
    """TF-IDF entries: one row per review row and non-zero bucket, ``weight = term_count * idf``.

    The weights are fitted on the same rows unless ``weights`` (an
    :func:`idf_table` result) is given.  When fitting, the text is tokenized
    and hashed once: the bucket counts, one row per review, are stored and
    feed both the fit and the weighting.  The weight table has ``width``
    rows, so it is broadcast.
    """
    if weights is None:
        tf = hashed_counts(with_terms(reviews.select(*keep, text_col), text_col=text_col), width)
        hits = F.transform(
            vector_to_array("rawFeatures"),
            lambda c, i: F.struct(i.cast("int").alias("bucket"), c.cast("bigint").alias("term_count")),
        )
        rows = stored(tf.select(*keep, F.filter(hits, lambda x: x["term_count"] > 0).alias("hits")), "term-counts")
        # Bucket -1 counts the documents.
        found = rows.select(F.explode(F.concat(F.array(F.lit(-1)), F.col("hits.bucket"))).alias("bucket"))
        weights = idf_from_counts(found.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), width)
        counts = rows.select(*keep, F.inline("hits"))
    else:
        counts = bucket_term_counts(reviews, width, text_col, keep)
    w = F.broadcast(weights.select("bucket", "idf"))
    return counts.join(w, "bucket").select(
        *keep, "bucket", (F.col("term_count") * F.col("idf")).alias("weight")
    )


def text_feature_pipeline(width: int = DEFAULT_WIDTH, terms_col: str = "filtered_words") -> Pipeline:
    """The hashed TF-IDF stages as a Spark ML pipeline over a terms column.

    Apply :func:`with_terms` first and drop rows with null text; the fitted
    model adds ``rawFeatures`` and ``features`` vectors.
    """
    return Pipeline(
        stages=[
            HashingTF(inputCol=terms_col, outputCol="rawFeatures", numFeatures=width),
            IDF(inputCol="rawFeatures", outputCol="features"),
        ]
    )


def fit_text_features(
    docs: DataFrame, width: int = DEFAULT_WIDTH, terms_col: str = "filtered_words", keep: tuple[str, ...] = ()
) -> tuple[PipelineModel | None, DataFrame]:
    """Fit :func:`text_feature_pipeline` on ``docs`` and return the model with the vectors of every row.

    The texts are split and hashed once: their term counts, one short vector
    per row, are stored and serve both the fit and the weighting.  The result
    has the ``keep`` columns, ``rawFeatures`` and ``features``; rows with null
    terms are not learnt from and have null vectors.  Without any terms there
    is nothing to fit, so the model is None and all vectors are null.
    """
    hashing, weighting = text_feature_pipeline(width, terms_col).getStages()
    terms = F.col(terms_col)
    whole = docs.select(*keep, terms.isNotNull().alias("_has_terms"), F.coalesce(terms, F.array()).alias(terms_col))
    counts = stored(hashing.transform(whole).drop(terms_col), "term-counts")
    if counts.where("_has_terms").isEmpty():
        none = F.lit(None).cast(counts.schema["rawFeatures"].dataType)
        return None, counts.select(*keep, none.alias("rawFeatures"), none.alias("features"))
    weights = weighting.fit(counts.where("_has_terms"))
    vectors = weights.transform(counts)
    known = {c: F.when(F.col("_has_terms"), F.col(c)) for c in ("rawFeatures", "features")}
    return PipelineModel(stages=[hashing, weights]), vectors.withColumns(known).drop("_has_terms")
