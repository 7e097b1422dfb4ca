"""Alternating least squares (ALS), implemented by aggregating normal equations.

A film's equations are a sum over its ratings, so each task aggregates locally and shuffles one small
row per key. This avoids skew, as no task needs all ratings of a popular film or a bot account.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from reelgauge.models.matrix import RatingMatrix
from reelgauge.operators.joins import NARROW_ROW_BYTES
from reelgauge.storage.lineage import materialize


def solve_least_squares(
    df: DataFrame, key: str, rank: int, regularisation: float
) -> DataFrame:
    """Fit each key's latent factors (``taste``) by ridge regression of ``rating`` on the input factors.

    The penalty scales with the row count. It makes each system positive definite, so Gaussian
    elimination needs no pivoting. Column ``m{i}_{rank}`` is the right-hand side.
    """
    sum_exprs = [
        f"sum(taste[{i}] * taste[{j}] + {regularisation * (i == j):e}) AS m{i}_{j}"
        for i, j in combinations_with_replacement(range(rank), 2)
    ] + [f"sum(taste[{i}] * rating) AS m{i}_{rank}" for i in range(rank)]
    system = df.groupBy(key).agg(*map(expr, sum_exprs))
    for p in range(rank - 1):
        system = system.withColumns(
            {
                f"m{i}_{j}": expr(f"m{i}_{j} - m{p}_{i} * m{p}_{j} / m{p}_{p}")
                for i in range(p + 1, rank)
                for j in range(i, rank + 1)
            }
        )
    for i in reversed(range(rank)):
        solved_terms = "".join(f" - m{i}_{j} * x{j}" for j in range(i + 1, rank))
        system = system.selectExpr(
            "*", f"(m{i}_{rank}{solved_terms}) / m{i}_{i} AS x{i}"
        )
    return system.select(key, array(*(f"x{i}" for i in range(rank))).alias("taste"))


def factorise(
    matrix: RatingMatrix, rank: int, iterations: int, regularisation: float
) -> tuple[DataFrame, DataFrame]:
    """Run ALS and return the materialized film and rater latent factors (``taste``)."""
    init_expr = f"transform(sequence(1, {rank}), i -> hash(movie_id, i) / 2e9)"
    film_factors = (
        matrix.rows.select("movie_id").distinct().withColumn("taste", expr(init_expr))
    )
    for _ in range(iterations):
        ratings = matrix.add_films(
            matrix.rows, film_factors, NARROW_ROW_BYTES + 8 * rank
        )
        rater_factors = solve_least_squares(ratings, "user_id", rank, regularisation)
        ratings = matrix.with_raters(rater_factors)
        film_factors = materialize(
            solve_least_squares(ratings, "movie_id", rank, regularisation)
        )
    return film_factors, materialize(rater_factors)
