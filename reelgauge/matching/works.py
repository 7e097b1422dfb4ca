"""Entity resolution: map the listings from all sources to works.

1. Listings whose titles have the same name and numbers share a *spelling*.
2. A spelling missing from the catalogue is merged into one with higher support that is within two
   edits, has the same words in another order or has high trigram similarity, provided the matcher
   accepts the pair and their numbers and years agree. Merged spellings form a *family*. Each
   spelling has at most one merge target, so a typo cannot link two different films.
3. A family is split into several *works* at large gaps between release years, as with remakes.
   Listings without a year are assigned to the family's most rated work.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    isnotnull,
    lag,
    levenshtein,
    lit,
    max_by,
    md5,
    struct,
    to_json,
    when,
)

from reelgauge.functions.spellings import (
    presentable,
    sorted_words,
    spelling,
    extract_release_year,
)
from reelgauge.matching.matcher import TitleMatcher
from reelgauge.matching.near_titles import MAX_TYPOS
from reelgauge.operators.edit_distance import edit_distance_join
from reelgauge.operators.graphs import resolve_chains, relabel
from reelgauge.operators.groups import max_per_key, spread, union_all
from reelgauge.operators.tallies import WEIGHT_COLUMN, merge_tallies, tally
from reelgauge.operators.trigram_join import trigram_join
from reelgauge.plans.rules import BLOCK_COMPANY, REVIEW_COMPANY
from reelgauge.storage.lineage import materialize

# Providers' release years for the same work can differ by up to this many years.
YEAR_TOLERANCE = 2
MIN_TRIGRAM_SIMILARITY = 0.8


def _max_by_non_null(column: str, *order_by: str) -> Column:
    """Build a ``max_by`` aggregate over ``order_by`` that ignores rows where ``column`` is null."""
    return max_by(column, when(isnotnull(column), struct(*order_by, column)))


def _build_review_listings(reviews: DataFrame) -> DataFrame:
    """Build listings using each product's most frequent title and year, as a product is one edition."""
    listings = tally(reviews, "product_id", "product_title").toDF(
        "listing_id", "title", WEIGHT_COLUMN
    )
    listings = materialize(
        listings.withColumn("year", extract_release_year(col("title")))
    )
    most_frequent = (
        listings.filter("listing_id != '' AND trim(title) != ''")
        .groupBy("listing_id")
        .agg(
            _max_by_non_null("title", WEIGHT_COLUMN).alias("read_as"),
            _max_by_non_null("year", WEIGHT_COLUMN).alias("usual_year"),
        )
    )
    return listings.join(most_frequent, "listing_id", "left").select(
        lit(REVIEW_COMPANY).alias("company"),
        "listing_id",
        "title",
        coalesce("usual_year", "year").alias("year"),
        coalesce("read_as", "title").alias("read_as"),
        WEIGHT_COLUMN,
    )


def combine_listings(
    reviews: DataFrame, catalog: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Union all sources into one row per company, id (if any), title and year, with its row count."""
    year = coalesce("year", extract_release_year(col("title"))).alias("year")
    catalog_listings = tally(
        catalog, col("movie_id").cast("string").alias("listing_id"), "title", year
    )
    non_review_listings = union_all(
        catalog_listings.withColumns(
            {"company": lit(BLOCK_COMPANY), "catalogued": lit(True)}
        ),
        tally(deliveries, "company", "title", year),
        fill_missing=True,
    )
    listings = union_all(
        non_review_listings.withColumn("read_as", col("title")),
        _build_review_listings(reviews),
        fill_missing=True,
    )
    return listings.fillna({"catalogued": False})


def _with_spellings(listings: DataFrame) -> DataFrame:
    """Add ``spelling`` and initialize ``family`` from it. Each blank title gets its own family."""
    name = col("spelling.name")
    numbers = col("spelling.numbers")
    family = when(concat(name, numbers) != "", concat_ws(" ", name, numbers)).otherwise(
        to_json(struct("company", "listing_id", "title", "year"))
    )
    parsed = spread(listings).withColumn("spelling", spelling(col("read_as")))
    return parsed.withColumn("family", family)


def _find_similar_names(spellings: DataFrame) -> DataFrame:
    """Generate candidate name pairs (``probe_text``, ``target_text``) for each ``block``.

    Uncatalogued names are matched by edit distance and trigram similarity, and all names by their
    sorted words.
    """
    uncatalogued = spellings.filter(~col("support.catalogued")).select("text", "block")
    typo_pairs = edit_distance_join(
        uncatalogued, spellings.select("text", "block"), MAX_TYPOS
    )
    distinct_names = (df.select("text").distinct() for df in (uncatalogued, spellings))
    trigram_pairs = trigram_join(*distinct_names, MIN_TRIGRAM_SIMILARITY).join(
        uncatalogued.withColumnRenamed("text", "probe_text"), "probe_text"
    )
    word_bags = spellings.withColumn("bag", sorted_words(col("title")))
    canonical_names = word_bags.groupBy("bag", "block").agg(
        max_by("text", "support").alias("target_text")
    )
    reordered_pairs = word_bags.join(
        canonical_names, ["bag", "block"]
    ).withColumnRenamed("text", "probe_text")
    candidates = union_all(
        typo_pairs, trigram_pairs, reordered_pairs, fill_missing=True
    )
    pairs = candidates.filter("probe_text != target_text").select(
        "block", "probe_text", "target_text"
    )
    return materialize(pairs.distinct())


def _resolve_misspellings(listings: DataFrame, matcher: TitleMatcher) -> DataFrame:
    """Map each misspelling (``node``) to its most likely correct spelling (``target``)."""
    spellings = materialize(
        listings.filter("spelling.name != ''")
        .withColumns({"text": col("spelling.name"), "block": col("spelling.numbers")})
        .groupBy("family", "text", "block")
        .agg(
            struct(
                F.max("catalogued").alias("catalogued"),
                count("*"),
                F.sum(WEIGHT_COLUMN),
                "family",
            ).alias("support"),
            F.min("read_as").alias("title"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    pairs = _find_similar_names(spellings)
    for side in ("probe", "target"):
        details = spellings.selectExpr(
            f"text AS {side}_text", "block", f"struct(*) AS {side}"
        )
        pairs = pairs.join(details, [f"{side}_text", "block"])
    year_gap = greatest(
        col("probe.first_year").cast("bigint") - col("target.last_year"),
        col("target.first_year").cast("bigint") - col("probe.last_year"),
        lit(0),
    )
    candidates = pairs.filter(
        (col("probe.support") < col("target.support")) & (year_gap <= YEAR_TOLERANCE)
    ).select(
        col("probe.family").alias("node"),
        col("probe.title").alias("review_title"),
        col("target.title").alias("catalog_title"),
        "target.support",
        (-levenshtein("probe_text", "target_text")).alias("closeness"),
    )
    matches = matcher.score(candidates).filter("is_match")
    best_matches = max_per_key(matches, ["node"], ["closeness", "support"])
    return best_matches.select("node", col("support.family").alias("target"))


def _assign_work_ids_by_year(listings: DataFrame) -> DataFrame:
    """Return the ``work_id`` for each family and year, including null years."""
    family_window = Window.partitionBy("family")
    year_window = family_window.orderBy("year")
    year = col("year")
    first_year = col("first_year")
    within_tolerance = (
        year.cast("bigint") - lag(year).over(year_window) <= YEAR_TOLERANCE
    )
    most_rated_first_year = max_by(
        first_year, when(year.isNotNull(), struct(WEIGHT_COLUMN, year))
    ).over(family_window)
    return (
        merge_tallies(listings, "family", "year")
        .withColumn("opening_year", when(within_tolerance, None).otherwise(year))
        .withColumn("first_year", F.max("opening_year").over(year_window))
        .withColumn("first_year", coalesce(first_year, most_rated_first_year))
        .select(
            "family",
            "year",
            md5(to_json(struct("family", first_year))).alias("work_id"),
        )
    )


def assign_works(listings: DataFrame, matcher: TitleMatcher) -> DataFrame:
    """Add the work id and its canonical title and year to each row from ``combine_listings``.

    Catalogue values take precedence, followed by those with the most ratings.
    """
    parsed = materialize(_with_spellings(listings))
    resolved = materialize(
        relabel(
            parsed, "family", resolve_chains(_resolve_misspellings(parsed, matcher))
        )
    )
    join_key = struct("family", "year").alias("dated")
    work_ids = materialize(
        _assign_work_ids_by_year(resolved).select(join_key, "work_id")
    )
    assigned = materialize(
        resolved.withColumn("dated", join_key).join(work_ids, "dated")
    )
    work_attributes = assigned.groupBy("work_id").agg(
        presentable(_max_by_non_null("read_as", "catalogued", WEIGHT_COLUMN)).alias(
            "work_title"
        ),
        _max_by_non_null("year", "catalogued", WEIGHT_COLUMN).alias("work_year"),
        count("*").alias("n_listings"),
    )
    return assigned.join(materialize(work_attributes), "work_id").select(
        "company",
        "listing_id",
        "title",
        "year",
        WEIGHT_COLUMN,
        *work_attributes.columns,
    )
