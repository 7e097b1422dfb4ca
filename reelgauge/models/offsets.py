"""Decompose ratings into a global mean, a film bias and a rater bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from reelgauge.models.matrix import RatingMatrix, rating_matrix
from reelgauge.storage.lineage import materialize


def fit_biases(
    matrix: RatingMatrix, sweeps: int, prior_votes: float
) -> tuple[DataFrame, DataFrame]:
    """Fit film and rater biases (``offset``), each with ``n_ratings`` and ``avg_rating``.

    Alternately sets each side's bias to the mean residual given the other side's, shrunk towards 0
    by the pseudo-count ``prior_votes``. Film biases are materialized; rater biases remain lazy.
    """
    residual_sum = F.sum(col("rating") - matrix.mean - col("offset"))
    aggregates = (
        count("*").alias("n_ratings"),
        avg("rating").alias("avg_rating"),
        (residual_sum / (count("*") + prior_votes)).alias("offset"),
    )
    ratings = matrix.rows.withColumn("offset", lit(0.0))
    for _ in range(sweeps):
        film_biases = materialize(ratings.groupBy("movie_id").agg(*aggregates))
        ratings = matrix.add_films(
            matrix.rows, film_biases.select("movie_id", "offset")
        )
        rater_biases = ratings.groupBy("user_id").agg(*aggregates)
        ratings = matrix.with_raters(rater_biases.select("user_id", "offset"))
    return film_biases, rater_biases


def compute_film_scores(
    ratings: DataFrame, sweeps: int = 10, prior_votes: float = 5
) -> DataFrame:
    """Return each film's raw mean rating and its ``score`` adjusted for rater bias."""
    with rating_matrix(ratings.select("movie_id", "user_id", "rating")) as matrix:
        film_biases, _ = fit_biases(matrix, sweeps, prior_votes)
    return film_biases.withColumn("score", col("offset") + matrix.mean).drop("offset")
