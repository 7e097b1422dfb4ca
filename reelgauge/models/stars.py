"""Predict a review's star rating from its text."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, NGram, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws

from reelgauge.functions.numbers import MIDDLE_RATING, clamp_to_scale
from reelgauge.functions.text import words
from reelgauge.storage.lineage import materialize_and_count

N_FEATURES = 2**16


def tokenize_review() -> Column:
    """Tokenize a review's headline and full body into words."""
    return words(concat_ws(" ", "review_headline", "review_body"))


def _with_features(reviews: DataFrame) -> DataFrame:
    """Hash unigrams and bigrams into ``features``.

    Bigrams capture negation, and L2 normalization removes the effect of review length.
    """
    ngram = NGram(n=2, inputCol="words", outputCol="pairs")
    hashing_tf = HashingTF(
        numFeatures=N_FEATURES, binary=True, inputCol="terms", outputCol="counts"
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    with_bigrams = ngram.transform(reviews.withColumn("words", tokenize_review()))
    with_terms = with_bigrams.withColumn("terms", concat("words", "pairs"))
    return normalizer.transform(hashing_tf.transform(with_terms))


def fit_star_model(reviews: DataFrame, iterations: int = 15) -> PipelineModel:
    """Fit a ridge regression of ``rating`` on the text. Empty input gives a constant midpoint model."""
    training_df, n_examples = materialize_and_count(
        _with_features(reviews).select("features", "rating")
    )
    if not n_examples:
        statement = f"SELECT *, double({MIDDLE_RATING}) AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    estimator = LinearRegression(
        labelCol="rating", regParam=0.1, maxIter=iterations, solver="l-bfgs"
    )
    return PipelineModel([estimator.fit(training_df)])


def predict_stars(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add the ``predicted`` rating, clamped to the rating scale."""
    scored = model.transform(_with_features(reviews))
    return scored.select(
        *reviews.columns, clamp_to_scale(col("prediction")).alias("predicted")
    )
