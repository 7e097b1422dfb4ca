"""Inspect and compare the title keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    lower,
    posexplode,
    substring_index,
    when,
)

from reelgauge.functions import titles
from reelgauge.functions.text import truncate_text, empty_to_null
from reelgauge.functions.titles import KEY_PROFILES, title_key
from reelgauge.operators.groups import spread, union_all
from reelgauge.operators.tallies import WEIGHT_COLUMN, merge_tallies, tally
from reelgauge.plans.rules import TITLE_WIDTH
from reelgauge.storage.lineage import materialize


def get_distinct_titles(reviews: DataFrame) -> DataFrame:
    return reviews.select("product_title").dropna().distinct()


def add_normalization_steps(df: DataFrame, title_col: str) -> DataFrame:
    """Add a column for each normalisation step used to build the sequel and franchise keys."""
    steps = {
        "year": titles.extract_year(col(title_col)),
        "lowered": lower(title_col),
        "part_as_written": titles.extract_part(col("lowered")),
        "part_in_digits": titles.number_word_to_digits(col("part_as_written")),
        "without_marker": titles.remove_part_marker(col("lowered")),
        "without_punctuation": titles.strip_punctuation(
            titles.truncate_at_bracket(col("without_marker"))
        ),
        "sequel_key": titles.sequel_key(col(title_col)),
        "stored_title": truncate_text(col("sequel_key"), TITLE_WIDTH),
        "before_bracket": titles.truncate_at_bracket(col("lowered")),
        "without_qualifier": titles.strip_trailing_qualifier(col("before_bracket")),
        "last_segment": titles.last_segment(col("without_qualifier")),
        "without_packaging": titles.drop_packaging_segment(col("without_qualifier")),
        "franchise_key": titles.franchise_key(col(title_col)),
    }
    return df.select("*", *(step.alias(name) for name, step in steps.items()))


def count_comma_title_matches(full_catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each listing with a comma, count the reviews matching its full and truncated titles."""
    listings = (
        full_catalog.filter(col("title").contains(","))
        .withColumnRenamed("title", "full_title")
        .withColumn("cut_title", empty_to_null(substring_index("full_title", ",", 1)))
        .withColumn("full_key", title_key("full_title"))
        .withColumn("cut_key", title_key("cut_title"))
    )
    keyed = tally(reviews, "product_title").withColumn(
        "key", title_key("product_title")
    )
    review_counts = materialize(merge_tallies(keyed.filter(col("key") != ""), "key"))
    for variant in ("full", "cut"):
        listings = listings.join(
            review_counts.toDF(f"{variant}_key", f"n_{variant}_reviews"),
            f"{variant}_key",
            "left",
        ).fillna({f"n_{variant}_reviews": 0})
    return listings.select(
        "file_name",
        "line_no",
        "movie_id",
        "full_title",
        "full_key",
        "cut_key",
        "n_full_reviews",
        "n_cut_reviews",
    )


def compute_key_profile_stats(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count review keys, catalogue keys, shared keys and matched reviews for each key profile."""
    all_titles = union_all(
        reviews.select(
            col("product_title").alias("title"), lit(1).alias(WEIGHT_COLUMN)
        ),
        catalog.select("title", lit(True).alias("listed")),
        fill_missing=True,
    )
    agg_exprs = F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN), F.max("listed").alias(
        "listed"
    )
    keys = array(*(key_fn(col("title")) for key_fn in KEY_PROFILES.values()))
    key_stats = (
        spread(all_titles.groupBy("title").agg(*agg_exprs))
        .select(posexplode(keys).alias("profile_no", "key"), WEIGHT_COLUMN, "listed")
        .filter(col("key") != "")
        .groupBy("profile_no", "key")
        .agg(*agg_exprs)
    )
    matched_review_count = when(col("listed"), col(WEIGHT_COLUMN))
    counts = key_stats.groupBy("profile_no").agg(
        count(WEIGHT_COLUMN).alias("n_review_keys"),
        count("listed").alias("n_catalog_keys"),
        count(matched_review_count).alias("n_shared_keys"),
        F.sum(matched_review_count).alias("n_matched_reviews"),
    )
    profiles = reviews.sparkSession.tvf.posexplode(lit(list(KEY_PROFILES)))
    profile_stats = profiles.toDF("profile_no", "profile").join(
        counts, "profile_no", "left"
    )
    return profile_stats.drop("profile_no").fillna(0)
