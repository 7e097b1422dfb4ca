"""Product review analytics by title, instalment, format and edition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, left, length, try_divide, when

from reelgauge.functions.evaluation import pushdown_barrier
from reelgauge.functions.numbers import GOOD_RATING
from reelgauge.functions.titles import instalment, title_key
from reelgauge.operators.groups import top_k_per_group
from reelgauge.operators.tallies import WEIGHT_COLUMN, count_where, sum_where, tally
from reelgauge.quality.reviews import get_latest_reviews

FORMATS = ("tape", "disc", "download")


def _with_title_key(df: DataFrame) -> DataFrame:
    keyed = df.withColumn("title_key", title_key("product_title"))
    return keyed.filter(col("title_key") != "")


def compute_instalment_trend(reviews: DataFrame) -> DataFrame:
    """Compute each instalment's mean rating and its change from the previous one in the series."""
    latest_reviews = get_latest_reviews(reviews, ["product_title", "rating"])
    rating_counts = _with_title_key(tally(latest_reviews, "product_title", "rating"))
    digits = col("digits")
    parsed_titles = (
        rating_counts.withColumn(
            "digits", pushdown_barrier(instalment(col("product_title")))
        )
        .filter(digits != "")
        .withColumns(
            {
                "series_key": left(
                    "title_key", length("title_key") - length(digits) - 1
                ),
                "instalment": digits.try_cast("int"),
            }
        )
    )
    instalment_stats = (
        parsed_titles.filter((col("series_key") != "") & col("instalment").isNotNull())
        .groupBy("series_key", "instalment")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("n_reviews"),
            (F.sum(col("rating") * col(WEIGHT_COLUMN)) / F.sum(WEIGHT_COLUMN)).alias(
                "avg_rating"
            ),
        )
    )
    series_window = Window.partitionBy("series_key").orderBy("instalment")
    return instalment_stats.withColumns(
        {
            "previous_instalment": lag("instalment").over(series_window),
            "rating_change": col("avg_rating") - lag("avg_rating").over(series_window),
        }
    )


def compare_formats(reviews: DataFrame) -> DataFrame:
    """Compute review counts and mean ratings per format for titles reviewed in multiple formats."""
    columns = ["product_title", "product_category", "rating"]
    format_conditions = {name: col("product_category") == name for name in FORMATS}
    title_stats = (
        _with_title_key(tally(get_latest_reviews(reviews, columns), *columns))
        .groupBy("title_key")
        .agg(
            *(
                count_where(condition).alias(f"n_{name}")
                for name, condition in format_conditions.items()
            ),
            *(
                try_divide(
                    sum_where(col("rating"), condition), count_where(condition)
                ).alias(f"avg_{name}")
                for name, condition in format_conditions.items()
            ),
        )
    )
    return title_stats.filter(
        sum((col(f"n_{name}") > 0).cast("int") for name in FORMATS) > 1
    )


def select_most_helpful_reviews(reviews: DataFrame) -> DataFrame:
    """Select the favourable and the critical review with the most helpful votes per title."""
    output_columns = ["rating", "helpful_votes", "total_votes", "review_headline"]
    helpful_reviews = get_latest_reviews(
        reviews, ["product_title", *output_columns]
    ).filter(col("helpful_votes").between(1, col("total_votes")))
    sentiment = when(col("rating") >= GOOD_RATING, "favourable").otherwise("critical")
    top_reviews = top_k_per_group(
        _with_title_key(helpful_reviews).withColumn("side", sentiment),
        ["title_key", "side"],
        [desc("helpful_votes"), "total_votes", "review_id"],
    )
    return top_reviews.select("title_key", "side", "review_id", *output_columns)
