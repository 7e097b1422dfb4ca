"""Cluster raters by their rating distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    struct,
    transform,
)

from reelgauge.functions.numbers import STARS
from reelgauge.operators.tallies import WEIGHT_COLUMN, tally
from reelgauge.storage.lineage import materialize_and_count
from reelgauge.storage.sinks import create_literal_df

SHARE_COLUMNS = [f"share_{star}" for star in STARS]
_CENTROID_SCHEMA = ", ".join(
    ["segment int", *(f"{share} double" for share in SHARE_COLUMNS)]
)


def compute_rating_shares(ratings: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Compute the star rating distribution of each rater with at least ``min_ratings`` ratings."""
    shares = (count_if(col("rating") == star) / count("*") for star in STARS)
    raters = ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        *(share.alias(name) for share, name in zip(shares, SHARE_COLUMNS)),
    )
    return raters.filter(col("n_ratings") >= min_ratings).drop("n_ratings")


def fit_centroids(rating_shares: DataFrame, n_segments: int = 5) -> DataFrame:
    """Fit a k-means centroid per ``segment``. Raters with equal shares become one weighted point."""
    points, n_points = materialize_and_count(tally(rating_shares, *SHARE_COLUMNS))
    centroids = []
    if n_points:
        estimator = KMeans(
            k=n_segments, weightCol=WEIGHT_COLUMN, maxIter=50, tol=1e-3, seed=0
        )
        model = estimator.fit(
            points.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
        )
        sorted_centroids = sorted(
            model.clusterCenters(), key=lambda centroid: centroid.dot(STARS)
        )
        centroids = [
            (segment, *centroid.tolist())
            for segment, centroid in enumerate(sorted_centroids)
        ]
    return create_literal_df(rating_shares.sparkSession, _CENTROID_SCHEMA, centroids)


def assign_segments(rating_shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each rater to the ``segment`` with the nearest centroid."""

    def squared_distance_to(centroid: Column) -> Column:
        distance = sum((col(share) - centroid[share]) ** 2 for share in SHARE_COLUMNS)
        return struct(distance.alias("distance"), centroid["segment"].alias("segment"))

    with_centroids = rating_shares.withColumn(
        "centres", centroids.agg(collect_list(struct("*"))).scalar()
    )
    nearest = array_min(transform("centres", squared_distance_to))
    return with_centroids.select(
        *rating_shares.columns, nearest["segment"].alias("segment")
    )
