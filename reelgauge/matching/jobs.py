"""Title matching jobs over landed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelgauge.functions.titles import franchise_key, instalment, sequel_key
from reelgauge.matching import keys, near_titles, works
from reelgauge.matching.matcher import TitleMatcher
from reelgauge.matching.variants import group_product_variants
from reelgauge.plans.summary import build_study_summary
from reelgauge.sources.inputs import Landing
from reelgauge.storage.folders import make_unique_path

MATCHER_CUTOFF = date(2024, 3, 1)


def _load_review_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.get_distinct_titles(Landing(spark, data_dir).reviews())


def title_key_sequel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review title's instalment number and the sequel key that ends with it."""
    title = col("product_title")
    return _load_review_titles(spark, data_dir).withColumns(
        {"instalment": instalment(title), "title_key": sequel_key(title)}
    )


def title_key_franchise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review title's franchise key, which is shared across seasons and editions."""
    key = franchise_key(col("product_title"))
    return _load_review_titles(spark, data_dir).withColumn("title_key", key)


def title_keys_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review title's sequel and franchise keys, respecting word boundaries."""
    title = col("product_title")
    return _load_review_titles(spark, data_dir).withColumns(
        {
            "sequel_key": sequel_key(title, strict=True),
            "franchise_key": franchise_key(title, strict=True),
        }
    )


def explain_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each normalisation step from a review title to its keys, for debugging matches."""
    return keys.add_normalization_steps(
        _load_review_titles(spark, data_dir), "product_title"
    )


def restore_comma_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover catalogue titles truncated at a comma, and count the reviews matching each form."""
    inputs = Landing(spark, data_dir)
    return keys.count_comma_title_matches(
        inputs.catalog(keep_commas=True), inputs.reviews()
    )


def compare_key_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct key counts and match counts across key profiles, to help choose one."""
    inputs = Landing(spark, data_dir)
    return keys.compute_key_profile_stats(inputs.reviews(), inputs.catalog())


def fuzzy_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all catalogue titles within a small edit distance of each unmatched review title."""
    inputs = Landing(spark, data_dir)
    return near_titles.find_typo_matches(inputs.reviews(), inputs.catalog())


def find_false_exclusives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reported exclusives that a competitor probably lists under a slightly different key."""
    return near_titles.find_suspect_exclusives(
        build_study_summary(Landing(spark, data_dir))
    )


def approx_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest catalogue titles for review titles with dropped, added or reordered words."""
    inputs = Landing(spark, data_dir)
    return near_titles.find_trigram_matches(inputs.reviews(), inputs.catalog())


def link_product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components linked by a shared parent or title key."""
    return group_product_variants(Landing(spark, data_dir).reviews())


def learn_title_matcher(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: date = MATCHER_CUTOFF,
) -> DataFrame:
    """Train a matcher on pairs labelled before ``cutoff``, save it, and score all other pairs."""
    model_path = f"{out or make_unique_path(spark, 'models')}/title_matcher"
    pairs = Landing(spark, data_dir).table("title_pairs")
    is_training = (
        col("same_work").isin(0, 1) & (col("judged_on") < cutoff)
    ).eqNullSafe(True)
    TitleMatcher.fit(pairs.filter(is_training)).save(spark, model_path)
    scored = TitleMatcher.load(spark, model_path).score(pairs.filter(~is_training))
    return scored.select(
        "pair_id", "same_work", "keys_equal", "probability", "is_match"
    )


def resolve_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source listing to a canonical work, keeping remakes and instalments separate."""
    inputs = Landing(spark, data_dir)
    matcher = TitleMatcher.fit(
        inputs.table("title_pairs").filter(col("same_work").isin(0, 1))
    )
    listings = works.combine_listings(
        inputs.reviews(), inputs.catalog(keep_commas=True), inputs.deliveries()
    )
    return works.assign_works(listings, matcher)
