"""Conform each source to the staging schema: rating, year, raw title and company."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from reelgauge.functions.text import empty_to_null, to_int
from reelgauge.functions.titles import extract_year
from reelgauge.operators.tallies import WEIGHT_COLUMN, tally
from reelgauge.plans.rules import (
    BLOCK_COMPANY,
    INSTALMENT_RULES,
    REVIEW_COMPANY,
    StudyRules,
)
from reelgauge.sources.blocks import tally_blocks
from reelgauge.sources.inputs import StudyInputs

STAGED_SCHEMA = "rating int, year int, title string, company string"


def conform_reviews(
    reviews: DataFrame, *passthrough: str, company: str = REVIEW_COMPANY
) -> DataFrame:
    """Select ``passthrough`` and staging columns per review, extracting the year from the title."""
    title = col("product_title")
    return reviews.select(
        *passthrough,
        to_int(col("star_rating")).alias("rating"),
        extract_year(title).alias("year"),
        empty_to_null(title).alias("title"),
        lit(company).alias("company"),
    )


def conform_film_votes(
    votes: DataFrame,
    catalog: DataFrame,
    keep_unrated: bool = False,
    company: str = BLOCK_COMPANY,
) -> DataFrame:
    """Stage film rating tallies, adding the year and title of each matching catalog listing.

    Ratings for films missing from the catalog are kept with a null title. With ``keep_unrated``,
    unrated listings are kept with a null rating. Both sides are pre-aggregated to avoid join skew.
    """
    listings = tally(catalog, "movie_id", "year", "title").withColumnRenamed(
        WEIGHT_COLUMN, "n_listings"
    )
    joined_weight = coalesce(WEIGHT_COLUMN, lit(1)) * coalesce("n_listings", lit(1))
    return votes.join(listings, "movie_id", "full" if keep_unrated else "left").select(
        "rating",
        "year",
        "title",
        lit(company).alias("company"),
        joined_weight.alias(WEIGHT_COLUMN),
    )


def load_review_votes(inputs: StudyInputs) -> DataFrame:
    """Load the review source as tallies in the staging schema."""
    return conform_reviews(
        tally(inputs.reviews(), "product_title", "star_rating"), WEIGHT_COLUMN
    )


def load_block_votes(
    inputs: StudyInputs, rules: StudyRules = INSTALMENT_RULES
) -> DataFrame:
    """Load the block source as tallies in the staging schema."""
    votes = tally_blocks(inputs.block_lines())
    return conform_film_votes(
        votes, inputs.catalog(rules.keep_commas), rules.keep_unrated
    )
