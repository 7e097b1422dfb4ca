"""Apply the title catalogue's change log for current state, history and point-in-time lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    struct,
    when,
)

from reelgauge.functions.calendar import hour_number
from reelgauge.operators.graphs import resolve_chains
from reelgauge.operators.groups import max_per_key, union_all
from reelgauge.operators.joins import broadcast_or_salted_join
from reelgauge.operators.ordering import with_preceding_aggregates
from reelgauge.storage.lineage import materialize
from reelgauge.storage.versions import TOMBSTONE_COLUMN, VersionedTable

UPSERT = "upsert"
MERGE = "merge"
REMOVAL_CHANGE_TYPES = ("delete", MERGE)
_MIN_HOUR_BUCKET = -(2**63)


def build_initial_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalogue by ``movie_id``, keeping the last listing in file order."""
    valid_listings = catalog.filter(col("movie_id").isNotNull())
    latest = max_per_key(
        valid_listings, ["movie_id"], ["file_name", "line_no", "year", "title"]
    )
    return latest.select("movie_id", "year", "title")


def _get_latest_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest change per key by ``changed_at``, then by ``change_id``."""
    order_by = [
        "changed_at",
        "change_id",
        "change_type",
        "release_year",
        "title",
        "merged_into",
    ]
    valid_changes = changes.filter(
        col("change_type").isin(UPSERT, *REMOVAL_CHANGE_TYPES)
    )
    latest = max_per_key(
        valid_changes, keys, [name for name in order_by if name not in keys]
    )
    return latest.withColumnRenamed("release_year", "year")


def get_catalog_table(spark: SparkSession, path: str) -> VersionedTable:
    schema = "movie_id bigint, year int, title string, change_id bigint"
    return VersionedTable(spark, path, schema, keys=["movie_id"])


def apply_changes(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Apply each film's latest change and return the updated table.

    Changes may arrive late, so pass the full change log rather than only the latest batch.
    """
    latest_changes = _get_latest_changes(changes, ["movie_id"])
    table.apply(
        latest_changes.withColumn(TOMBSTONE_COLUMN, col("change_type") != UPSERT)
    )
    return table.read()


def _scan_film_timeline(
    df: DataFrame, *order_by: str, **aggregates: dict[str, str]
) -> DataFrame:
    """Run ``with_preceding_aggregates`` per film, bucketed by hour to limit popular-film skew.

    The first ``order_by`` column must be a timestamp; nulls sort first.
    """
    hour_bucket = coalesce(hour_number(col(order_by[0])), lit(_MIN_HOUR_BUCKET))
    bucketed = df.withColumns({"_hour": hour_bucket, "_place": struct(*order_by)})
    return with_preceding_aggregates(
        bucketed, ["_hour", "_place"], ["movie_id"], **aggregates
    ).drop("_hour", "_place")


def build_film_versions(initial_catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each film's SCD Type 2 history. A null ``valid_from`` or ``valid_to`` is unbounded."""
    listing = array(struct("year", "title"))
    empty_listing = F.slice(listing, 1, 0)
    # A film's state is a single-element array holding its listing, or an empty array if unlisted.
    states = union_all(
        initial_catalog.select("movie_id", listing.alias("state")),
        _get_latest_changes(changes, ["movie_id", "changed_at"]).select(
            "movie_id",
            when(col("change_type") == UPSERT, listing)
            .otherwise(empty_listing)
            .alias("state"),
            "changed_at",
        ),
        fill_missing=True,
    )
    after = get("state", 0)
    before = get("previous", 0)
    transitions = materialize(
        _scan_film_timeline(
            materialize(states), "changed_at", last={"previous": "state"}
        )
        .filter(~after.eqNullSafe(before))
        .select(
            "movie_id",
            "changed_at",
            after.alias("listing"),
            after.isNotNull().cast("int").alias("opens"),
            before.isNotNull().alias("closes"),
        )
    )
    numbered = _scan_film_timeline(
        transitions, "changed_at", total={"opened_before": "opens"}
    )
    is_opening = col("is_opening")
    bounds = numbered.withColumn("is_opening", explode(lit([False, True]))).filter(
        when(is_opening, col("opens") == 1).otherwise(col("closes"))
    )
    version_no = (col("opened_before") + is_opening.cast("int")).cast("int")
    return bounds.groupBy("movie_id", version_no.alias("version_no")).agg(
        F.max(when(is_opening, col("listing.year"))).alias("year"),
        F.max(when(is_opening, col("listing.title"))).alias("title"),
        F.max(when(is_opening, col("changed_at"))).alias("valid_from"),
        F.max(when(~is_opening, col("changed_at"))).alias("valid_to"),
    )


def join_versions_as_of(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each distinct feed event to the film version that was valid at ``rated_at``.

    Events and versions are unioned into one timeline, and the latest version is forward-filled
    onto each event. A range join would compare every version of a film with each of its events.
    """
    events = feed.select("event_id", "movie_id", "rating", "rated_at").distinct()
    timeline = union_all(
        events.withColumn("is_event", lit(True)),
        versions.select(
            "movie_id",
            col("valid_from").alias("rated_at"),
            lit(False).alias("is_event"),
            struct("version_no", "year", "title", "valid_to").alias("version"),
        ),
        fill_missing=True,
    )
    filled = _scan_film_timeline(
        timeline, "rated_at", "is_event", last={"held": "version"}
    )
    is_version_valid = coalesce(col("rated_at") < col("held.valid_to"), lit(True))
    return (
        filled.filter("is_event")
        .withColumn("held", when(is_version_valid, col("held")))
        .select(*events.columns, "held.version_no", "held.year", "held.title")
    )


def resolve_merge_targets(changes: DataFrame) -> DataFrame:
    """Resolve each merged film to its final target, flagging chains that lead into a cycle."""
    merges = _get_latest_changes(changes, ["movie_id"]).filter(
        (col("change_type") == MERGE) & col("merged_into").isNotNull()
    )
    paths = resolve_chains(
        merges.select("movie_id", "merged_into").toDF("node", "target")
    )
    is_resolved = col("ended")
    return paths.select(
        col("node").alias("movie_id"),
        when(is_resolved, col("target")).alias("final_movie_id"),
        when(is_resolved, col("hops")).alias("hops"),
        (~is_resolved).alias("circular"),
    )


def reassign_merged_ratings(ratings: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Return each merge target's rating count and average before and after reassigning ratings.

    A user who rated several films with the same target counts once, with their latest rating.
    Ties prefer the rating of the target film, then that of the highest ``movie_id``.
    """
    id_map = merge_targets.filter("NOT circular").select("movie_id", "final_movie_id")
    identity_map = id_map.selectExpr(
        "final_movie_id AS movie_id", "final_movie_id"
    ).distinct()
    affected = broadcast_or_salted_join(
        ratings, union_all(id_map, identity_map), "movie_id", spread_by="user_id"
    )
    latest_per_user = max_per_key(
        affected.withColumn("is_own", col("movie_id") == col("final_movie_id")),
        ["user_id", "final_movie_id"],
        ["rated_on", "is_own", "movie_id", "rating"],
        F.max(when(col("is_own"), col("rating"))).alias("own_rating"),
    )
    return latest_per_user.groupBy(col("final_movie_id").alias("movie_id")).agg(
        count("own_rating").alias("n_before"),
        avg("own_rating").alias("avg_before"),
        count("*").alias("n_after"),
        avg("rating").alias("avg_after"),
    )
