"""Vote-weighted views of the fact table, in contrast to the title-weighted reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    get,
    grouping_id,
    lit,
    pmod,
    try_divide,
    when,
)

from reelgauge.functions.numbers import HIGHEST_RATING, STARS, is_valid_rating
from reelgauge.operators.tallies import count_where, sum_where
from reelgauge.plans.rules import BLOCK_COMPANY, REVIEW_COMPANY

# Grain labels for the company and decade cube, indexed by Spark's grouping ID.
_GRAINS = ("company_decade", "company", "decade", "all")


def compute_rating_gaps(votes: DataFrame) -> DataFrame:
    """Compute vote counts, mean ratings and the rating gap for titles rated at both companies."""
    rating = col("rating")
    aggs = []
    for source, company in (("review", REVIEW_COMPANY), ("block", BLOCK_COMPANY)):
        is_company = col("company") == company
        aggs += [
            count_where(is_company).alias(f"n_{source}"),
            try_divide(sum_where(rating, is_company), count_where(is_company)).alias(
                f"avg_{source}"
            ),
        ]
    return (
        votes.filter(is_valid_rating(rating) & (col("title") != ""))
        .groupBy("title")
        .agg(*aggs)
        .filter((col("n_review") > 0) & (col("n_block") > 0))
        .withColumn("gap", col("avg_review") - col("avg_block"))
    )


def build_decade_cube(votes: DataFrame) -> DataFrame:
    """Build a company by release decade cube of vote and title counts and mean and median ratings.

    Five cumulative counts, one per star rating, give each cell's exact median without a sort.
    """
    rating = col("rating")
    year = col("year").cast("bigint")
    decade = (year - pmod(year, lit(10))).try_cast("int")
    title_stats = (
        votes.filter(is_valid_rating(rating))
        .groupBy("company", decade.alias("decade"), "title")
        .agg(
            sum_where(rating, lit(True)).alias("rating_sum"),
            *(count_where(rating <= star).alias(f"up_to_{star}") for star in STARS),
        )
    )
    cube = title_stats.cube("company", "decade").agg(
        grouping_id().cast("int").alias("grain"),
        count_distinct("title").alias("n_titles"),
        F.sum("rating_sum").alias("rating_sum"),
        *(F.sum(f"up_to_{star}").alias(f"up_to_{star}") for star in STARS),
    )
    n_ratings = col(f"up_to_{HIGHEST_RATING}")
    median = coalesce(*(when(col(f"up_to_{s}") * 2 >= n_ratings, s) for s in STARS))
    return cube.select(
        get(lit(list(_GRAINS)), "grain").alias("grain"),
        "company",
        "decade",
        n_ratings.alias("n_ratings"),
        "n_titles",
        (col("rating_sum") / n_ratings).alias("avg_rating"),
        median.alias("median_rating"),
    )
