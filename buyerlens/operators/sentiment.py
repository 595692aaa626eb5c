"""A review sentiment model trained on the human labels.

The daily job's placeholder rule calls every review with text positive.  This
module replaces it with a logistic regression over hashed word frequencies,
trained with Spark ML on the current human labels.
Training, scoring and evaluation are distributed Spark ML jobs; the fitted
pipeline is saved so that later runs can score without retraining.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerlens.operators.labels import current_labels
from buyerlens.session import stored

# Words are runs of letters, digits and apostrophes; everything else separates.
WORD_SPLIT = "[^\\\\p{L}\\\\p{N}\\\\x27]+"


def training_examples(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per labelled review with text: ``review_id``, ``review_str``, ``label``.

    Labels are the current human answers (latest wins, undecided dropped);
    labels of reviews that do not exist or have no text are ignored.
    """
    cur = current_labels(labels).where(F.col("positive").isNotNull())
    cur = cur.select("review_id", F.col("positive").cast("double").alias("label"))
    # The join leaves only labelled texts to be compared for repeats.
    texts = reviews.where(F.col("review_str").isNotNull()).select("review_id", "review_str")
    return texts.join(cur, "review_id").dropDuplicates(["review_id"])


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id with non-null text (any one text when rows differ)."""
    return reviews.where(F.col("review_str").isNotNull()).select("review_id", "review_str").dropDuplicates(["review_id"])


def sentiment_pipeline(num_features: int = 1 << 16, reg_param: float = 0.001) -> Pipeline:
    """Words, hashed counts scaled to frequencies, then logistic regression.

    Reviews range from one word to thousands, so the counts are divided by
    the review's length (L1 normalisation): the model then weighs the share
    of praising and criticising words rather than the length of the text.
    """
    words = SQLTransformer(
        statement=(
            "SELECT *, filter(split(lower(review_str), '" + WORD_SPLIT + "'), w -> w != '') AS sent_words "
            "FROM __THIS__"
        )
    )
    tf = HashingTF(inputCol="sent_words", outputCol="sent_tf", numFeatures=num_features)
    norm = Normalizer(inputCol="sent_tf", outputCol="sent_features", p=1.0)
    lr = LogisticRegression(featuresCol="sent_features", labelCol="label", regParam=reg_param, maxIter=200)
    return Pipeline(stages=[words, tf, norm, lr])


@dataclass
class SentimentFit:
    model: PipelineModel
    holdout_accuracy: float | None
    holdout_size: int
    training_size: int


def is_holdout(review_id: F.Column | str = "review_id", modulus: int = 5) -> F.Column:
    """The fixed holdout: labelled reviews whose id is a multiple of ``modulus``."""
    c = F.col(review_id) if isinstance(review_id, str) else review_id
    return F.pmod(c, F.lit(modulus)) == 0


def fit_sentiment(reviews: DataFrame, labels: DataFrame, model_path: str, **params) -> SentimentFit:
    """Train on the non-holdout labels, save the model, and evaluate it on the holdout.

    Scoring uses the saved model as loaded back: the in-memory model keeps its
    training summary, which holds the session and cannot be shipped to tasks.
    """
    examples = stored(training_examples(reviews, labels), "labelled-reviews")
    train = examples.where(~is_holdout())
    holdout = examples.where(is_holdout())
    n_train = train.count()
    if not n_train:
        raise ValueError("The sentiment model needs labelled reviews with text outside the holdout; there are none.")
    sentiment_pipeline(**params).fit(train).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    scored = score(model, holdout)
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_positive") == (F.col("label") == 1.0)).cast("double")).alias("acc"),
    ).first()
    return SentimentFit(model, stats["acc"], int(stats["n"]), n_train)


def load_model(model_path: str) -> PipelineModel:
    """Load a sentiment model saved by :func:`fit_sentiment`, to score later batches."""
    return PipelineModel.load(model_path)


def score(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``positive_probability`` and ``predicted_positive`` to reviews with text."""
    out = model.transform(reviews)
    prob = vector_to_array("probability").getItem(1)
    keep = [c for c in reviews.columns]
    return out.select(*keep, prob.alias("positive_probability")).withColumn(
        "predicted_positive", F.col("positive_probability") >= 0.5
    )
