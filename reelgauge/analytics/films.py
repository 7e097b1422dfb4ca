"""Film similarity and graph analytics based on shared raters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, struct

from reelgauge.functions.calendar import day_number
from reelgauge.functions.numbers import GOOD_RATING
from reelgauge.operators.graphs import bipartite_core, pagerank
from reelgauge.operators.neighbours import find_nearest_neighbours
from reelgauge.operators.ordering import with_preceding_aggregates
from reelgauge.storage.lineage import materialize


def find_similar_films(
    ratings: DataFrame, k: int = 10, min_common: int = 3
) -> DataFrame:
    """Find each film's ``k`` nearest neighbours by Jaccard similarity of their positive raters."""
    positive_ratings = ratings.filter(col("rating") >= GOOD_RATING).select(
        "movie_id", "user_id"
    )
    neighbours = find_nearest_neighbours(
        positive_ratings.toDF("item", "member"), k, min_common
    )
    return neighbours.withColumnsRenamed(
        {"item": "movie_id", "other_item": "other_movie_id"}
    )


def build_transition_edges(current_ratings: DataFrame) -> DataFrame:
    """Count transitions from a rated film (``node``) to the same user's next one (``target``).

    Each user's history is bucketed by day for sorting, so a high-volume user such as a bot does
    not overload a single task.
    """
    with_sort_keys = current_ratings.withColumns(
        {"day_no": day_number(col("rated_at")), "place": struct("rated_at", "event_id")}
    )
    transitions = with_preceding_aggregates(
        with_sort_keys, ["day_no", "place"], ["user_id"], last={"node": "movie_id"}
    )
    return (
        transitions.filter(col("node").isNotNull())
        .groupBy("node", col("movie_id").alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_film_pagerank(
    current_ratings: DataFrame, iterations: int = 15
) -> DataFrame:
    """Compute each film's PageRank on the graph from ``build_transition_edges``."""
    current_ratings = materialize(current_ratings)
    nodes = current_ratings.select(col("movie_id").alias("node")).distinct()
    return pagerank(
        nodes, build_transition_edges(current_ratings), iterations
    ).withColumnRenamed("node", "movie_id")


def compute_k_core_ratings(
    current_ratings: DataFrame, min_ratings: int = 5
) -> DataFrame:
    """Compute each film's mean rating in the user-film graph's k-core, with k = ``min_ratings``."""
    ratings = materialize(current_ratings.select("movie_id", "user_id", "rating"))
    core = bipartite_core(ratings, "user_id", "movie_id", min_ratings)
    core_stats = core.groupBy("movie_id").agg(
        count("*").alias("n_core"), avg("rating").alias("avg_core")
    )
    return core_stats.join(
        ratings.groupBy("movie_id").agg(count("*").alias("n_ratings")), "movie_id"
    )
