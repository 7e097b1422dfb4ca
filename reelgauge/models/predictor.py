"""Predict a rating as global mean + film bias + rater bias + dot product of their latent factors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, col, lit, struct, zip_with

from reelgauge.concurrency import run_concurrently
from reelgauge.functions.numbers import clamp_to_scale
from reelgauge.models.factors import factorise
from reelgauge.models.matrix import rating_matrix
from reelgauge.models.offsets import fit_biases
from reelgauge.operators.joins import Salting
from reelgauge.storage.lineage import materialize
from reelgauge.storage.sinks import create_literal_df, read_parquet, overwrite_parquet

_FACTOR_SCHEMA_TEMPLATE = (
    "{} bigint, n_ratings bigint, offset double, taste array<double>"
)


def _pack_as_struct(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(key, struct("*").alias(name))


@dataclass(frozen=True)
class RatingPredictor:
    """Biased matrix factorisation model.

    Its size grows with the number of raters, so it is stored as DataFrames and applied with joins.
    """

    mean: float
    films: DataFrame
    raters: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 4,
        iterations: int = 6,
        regularisation: float = 0.15,
    ) -> "RatingPredictor":
        """Fit the biases, then factorise the residuals."""
        with rating_matrix(ratings.select("movie_id", "user_id", "rating")) as matrix:
            film_biases, rater_biases = fit_biases(matrix, sweeps=1, prior_votes=3)
            rater_biases = materialize(rater_biases)
            with_rater_biases = matrix.with_raters(
                _pack_as_struct(rater_biases, "user_id", "rater")
            )
            baseline = matrix.mean + col("film.offset") + col("rater.offset")
            residuals = matrix.add_films(
                with_rater_biases, _pack_as_struct(film_biases, "movie_id", "film")
            ).select("movie_id", "user_id", (col("rating") - baseline).alias("rating"))
            with rating_matrix(residuals) as residual_matrix:
                film_factors, rater_factors = factorise(
                    residual_matrix, rank, iterations, regularisation
                )
        return cls(
            matrix.mean,
            film_biases.join(film_factors, "movie_id"),
            rater_biases.join(rater_factors, "user_id"),
        )

    def save(self, path: str) -> None:
        spark = self.films.sparkSession
        mean_df = create_literal_df(spark, "mean double", [(self.mean,)])
        run_concurrently(
            spark,
            lambda: overwrite_parquet(mean_df, f"{path}/overall"),
            lambda: overwrite_parquet(self.films, f"{path}/films"),
            lambda: overwrite_parquet(self.raters, f"{path}/raters"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingPredictor":
        return cls(
            read_parquet(spark, "mean double", f"{path}/overall").first().mean,
            read_parquet(
                spark, _FACTOR_SCHEMA_TEMPLATE.format("movie_id"), f"{path}/films"
            ),
            read_parquet(
                spark, _FACTOR_SCHEMA_TEMPLATE.format("user_id"), f"{path}/raters"
            ),
        )

    def score(self, pairs: DataFrame, well_known_threshold: int = 5) -> DataFrame:
        """Add ``well_known`` and ``predicted`` to each (``movie_id``, ``user_id``) pair.

        Unseen (cold-start) films and raters are treated as average, with zero bias and factors.
        """
        film_salting = Salting.measure(pairs, "movie_id", spread_by="user_id")
        rater_salting = Salting.measure(pairs, "user_id", spread_by="movie_id")
        joined = rater_salting.join(
            pairs, _pack_as_struct(self.raters, "user_id", "rater"), "left"
        )
        joined = film_salting.join(
            joined, _pack_as_struct(self.films, "movie_id", "film"), "left"
        )
        products = zip_with("film.taste", "rater.taste", lambda a, b: a * b)
        dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        terms = (
            coalesce(term, lit(0.0))
            for term in ("film.offset", "rater.offset", dot_product)
        )
        has_enough_ratings = [
            col(f"{side}.n_ratings") >= well_known_threshold
            for side in ("film", "rater")
        ]
        return joined.select(
            *pairs.columns,
            (has_enough_ratings[0] & has_enough_ratings[1])
            .eqNullSafe(True)
            .alias("well_known"),
            clamp_to_scale(self.mean + sum(terms)).alias("predicted"),
        )
