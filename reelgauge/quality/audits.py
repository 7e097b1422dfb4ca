"""Audits for dropped, duplicated and imputed data in the study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from reelgauge.functions.numbers import GOOD_RATING, Rounding, exact_ratio
from reelgauge.functions.text import truncate_text
from reelgauge.functions.titles import title_key
from reelgauge.operators.groups import union_all
from reelgauge.operators.tallies import WEIGHT_COLUMN, count_where, merge_tallies, tally
from reelgauge.plans.conform import conform_film_votes, load_review_votes
from reelgauge.plans.rules import BLOCK_COMPANY, REVIEW_COMPANY, TITLE_WIDTH
from reelgauge.plans.summary import (
    AVERAGE_TYPE,
    SUMMARY_KEYS,
    truncate_to_column_widths,
    totals_by_title,
)
from reelgauge.plans.unify import fill_missing_years, normalize_titles
from reelgauge.sources.blocks import tally_blocks
from reelgauge.sources.inputs import StudyInputs
from reelgauge.storage.lineage import materialize


def find_catalog_problems(tallies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find films with ratings but no catalogue entry, duplicate entries, or no ratings."""
    combined = union_all(
        tallies.selectExpr(
            "movie_id", f"{WEIGHT_COLUMN} AS n_ratings", "0 AS n_listings"
        ),
        catalog.selectExpr("movie_id", "0 AS n_ratings", "1 AS n_listings").dropna(),
    )
    counts = combined.groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("n_listings").alias("n_listings")
    )
    problem = (
        when(col("n_listings") == 0, "unlisted")
        .when(col("n_listings") > 1, "listed_twice")
        .when(col("n_ratings") == 0, "unrated")
    )
    classified = counts.select(
        "movie_id", problem.alias("problem"), "n_ratings", "n_listings"
    )
    return classified.filter(col("problem").isNotNull())


def _count_fact_rows(*staged_tallies: DataFrame) -> DataFrame:
    """Count fact rows, rows with missing or imputed values, and summary rows per company."""
    title, year = col("title"), col("year")
    conditions = {
        "n_fact": lit(True),
        "n_null_title": title.isNull(),
        "n_empty_title": title == "",
        "n_year_filled": col("was_undated") & year.isNotNull(),
        "n_year_missing": year.isNull(),
        "n_null_rating": col("rating").isNull(),
    }
    fact = fill_missing_years(
        normalize_titles(*staged_tallies).withColumn("was_undated", year.isNull())
    )
    return (
        truncate_to_column_widths(fact)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            *(
                count_where(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy("company")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            count("*").alias("n_summary"),
        )
    )


def count_rows_by_stage(inputs: StudyInputs) -> DataFrame:
    """Count each company's rows at every stage from the input to the summary."""
    review_tallies = materialize(load_review_votes(inputs))
    block_tallies = materialize(tally_blocks(inputs.block_lines()))
    counts = []
    for company, raw, parsed in (
        (REVIEW_COMPANY, inputs.reviews(), review_tallies),
        (BLOCK_COMPANY, inputs.block_lines(), block_tallies),
    ):
        company_col = lit(company).alias("company")
        counts.append(raw.agg(company_col, count("*").alias("n_input")))
        counts.append(parsed.agg(company_col, F.sum(WEIGHT_COLUMN).alias("n_parsed")))
    counts.append(
        _count_fact_rows(
            review_tallies, conform_film_votes(block_tallies, inputs.catalog())
        )
    )
    combined = union_all(*counts, fill_missing=True)
    measures = [
        F.sum(name).alias(name) for name in combined.columns if name != "company"
    ]
    return combined.groupBy("company").agg(*measures).fillna(0)


def find_title_collisions(catalog: DataFrame, width: int = TITLE_WIDTH) -> DataFrame:
    """Find stored titles shared by several films; ``n_keys > 1`` marks a truncation collision."""
    listings = catalog.dropna(subset=["movie_id", "title"]).withColumn(
        "key", title_key("title")
    )
    return (
        listings.groupBy(truncate_text(col("key"), width).alias("stored_title"))
        .agg(
            count_distinct("movie_id").alias("n_films"),
            count_distinct("key").alias("n_keys"),
            count_distinct("year").alias("n_years"),
            F.min("movie_id").alias("first_movie_id"),
        )
        .filter(col("n_films") > 1)
    )


def assess_year_fill_risks(staged: DataFrame) -> DataFrame:
    """Return the imputed year and the most frequent year for each title key with null years."""
    year = col("year")
    keyed_tallies = tally(staged, "title", "year").withColumn(
        "title_key", title_key("title")
    )
    frequency_sort_key = when(year.isNotNull(), struct(-col(WEIGHT_COLUMN), year))
    return (
        merge_tallies(keyed_tallies, "title_key", "year")
        .groupBy("title_key")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("n_rows"),
            count_where(year.isNull()).alias("n_missing"),
            count(year).alias("n_years"),
            F.min(year).alias("fill_year"),
            min_by(year, frequency_sort_key).alias("usual_year"),
        )
        .filter(col("n_missing") > 0)
    )


def measure_rounding_effects(tallies: DataFrame) -> DataFrame:
    """Count the averages per company that change when truncated instead of rounded half up."""
    rounded_avg, truncated_avg = (
        exact_ratio(col("rating_sum"), col("n_ratings"), AVERAGE_TYPE, rounding)
        for rounding in (Rounding.HALF_UP, Rounding.DOWN)
    )
    averages = totals_by_title(tallies).withColumns(
        {"half_up": rounded_avg, "down": truncated_avg}
    )
    return averages.groupBy("company").agg(
        count("half_up").alias("n_averages"),
        count_if(col("half_up") != col("down")).alias("n_changed"),
        count_if(col("half_up") >= GOOD_RATING).alias("n_well_rated"),
        count_if(col("down") >= GOOD_RATING).alias("n_well_rated_if_cut"),
    )
