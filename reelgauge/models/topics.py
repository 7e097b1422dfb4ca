"""Extract topics from reviews and measure how each relates to a title's rating.

A topic is a cluster of words that co-occur in passages much more often than by chance. Clustering is
agglomerative: each word starts as its own cluster, and each iteration merges every cluster with its
highest-lift neighbour, until no pair reaches ``MIN_LIFT``. The model is a table of words, so neither
the vocabulary size nor the topic count is capped. Ratings are not used for clustering.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelgauge.functions.numbers import POOR_RATING, STARS
from reelgauge.functions.titles import title_key
from reelgauge.models.stars import tokenize_review
from reelgauge.operators.graphs import connected_components, relabel
from reelgauge.operators.groups import max_per_key, spread, top_k_per_group, union_all
from reelgauge.operators.joins import broadcast_or_salted_join
from reelgauge.operators.tallies import WEIGHT_COLUMN, count_where, tally
from reelgauge.storage.lineage import (
    materialize,
    materialize_measured,
    materialize_narrow,
)

# Long reviews are split into consecutive passages of this many distinct words.
PASSAGE_WORDS = 24
# Two clusters can merge if the lower confidence bound of their lift reaches this value.
MIN_LIFT = 1.5
# A topic's ratings are unusual if their total variation distance from all ratings exceeds this.
RATING_DEVIATION_THRESHOLD = 0.15
WORDS_PER_LABEL = 8
_Z_SCORE = 2.5
_PHRASE_THRESHOLD = 0.9


def _count_cooccurrences(tokenized_reviews: DataFrame) -> DataFrame:
    """Count the passages shared by each word pair (``node``, ``target``), in both directions."""
    starts = sequence(lit(1), size("words"), lit(PASSAGE_WORDS))
    passages = transform(starts, lambda start: F.slice("words", start, PASSAGE_WORDS))
    return (
        spread(
            tokenized_reviews.filter(size("words") > 1).select(
                explode(passages).alias("words")
            )
        )
        .selectExpr("transform(words, word -> xxhash64(word)) AS passage")
        .selectExpr("passage", "explode(passage) AS node")
        .selectExpr("node", "explode(passage) AS target")
        .filter("node != target")
        .groupBy("node", "target")
        .count()
    )


def _with_lifts(
    cooccurrences: DataFrame, n_cooccurrences: int, n_tokens: int
) -> DataFrame:
    """Add ``lift``, a lower confidence bound on the ratio of observed to expected co-occurrences.

    Words in a cluster tend to appear together, so the variance is adjusted for overdispersion.
    """
    total = F.sum("count")
    intra_cluster_count = expr("sum(if(node = target, count, 0))")
    dispersion = 1 + intra_cluster_count / total * (n_cooccurrences / n_tokens)
    cluster_stats = materialize(
        cooccurrences.groupBy("node").agg(total / n_cooccurrences, dispersion)
    )
    pairs = broadcast_or_salted_join(
        cooccurrences, cluster_stats.toDF("node", "share", "bunch"), "node", "target"
    )
    pairs = broadcast_or_salted_join(
        pairs, cluster_stats.toDF("target", "its_share", "its_bunch"), "target", "node"
    )
    count_lower_bound = col("count") - _Z_SCORE * expr(
        "sqrt(count * bunch * its_bunch)"
    )
    return pairs.withColumn(
        "lift", count_lower_bound / expr("share * its_share") / n_cooccurrences
    )


def learn_topics(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the reviews with their distinct ``words``, and the learned ``word`` to ``topic`` mapping."""
    stop_words = lit(StopWordsRemover.loadDefaultStopWords("english"))
    tokenized_reviews, token_stats = materialize_measured(
        reviews.withColumn("words", array_except(tokenize_review(), stop_words))
        .withColumn("review", monotonically_increasing_id())
        .drop("review_headline", "review_body"),
        total=F.sum(size("words")),
    )
    vocabulary = (
        tokenized_reviews.select(explode("words").alias("word")).groupBy("word").count()
    )
    vocabulary = vocabulary.withColumn("topic", xxhash64("word"))
    cooccurrences, cooccurrence_stats = materialize_measured(
        _count_cooccurrences(tokenized_reviews), total=F.sum("count")
    )
    while cooccurrence_stats["total"]:
        lifts = _with_lifts(
            cooccurrences, cooccurrence_stats["total"], token_stats["total"]
        )
        candidates = lifts.filter(f"node != target AND lift >= {MIN_LIFT}")
        merge_edges, n_edges = materialize_narrow(
            max_per_key(candidates, ["node"], ["lift", "target"])
        )
        if not n_edges:
            break
        clusters = connected_components(merge_edges.select("node"), merge_edges).toDF(
            "node", "target"
        )
        clusters, _ = materialize_narrow(clusters)
        vocabulary = relabel(vocabulary, "topic", clusters)
        relabelled = relabel(
            relabel(cooccurrences, "node", clusters), "target", clusters
        )
        cooccurrences = materialize(
            relabelled.groupBy("node", "target").agg(expr("sum(count) count"))
        )
    vocabulary = materialize(vocabulary)
    topic_sizes = (
        vocabulary.groupBy("topic")
        .agg(count("*").alias("n_words"))
        .filter("n_words > 1")
    )
    return tokenized_reviews, materialize(
        broadcast_or_salted_join(vocabulary, topic_sizes, "topic", "word")
    )


def _get_topic_mentions(tokenized_reviews: DataFrame, topics: DataFrame) -> DataFrame:
    """Return one row per review and mentioned ``topic``, with the matching word count as ``n_used``."""
    tokens = tokenized_reviews.withColumn("word", explode("words")).withColumn(
        "word", xxhash64("word")
    )
    topic_lookup = topics.select(xxhash64("word").alias("word"), "topic", "n_words")
    return (
        broadcast_or_salted_join(
            tokens.drop("words"), topic_lookup, "word", spread_by="review"
        )
        .groupBy(
            "review", "product_title", "product_category", "rating", "topic", "n_words"
        )
        .agg(count("*").alias("n_used"))
    )


def _classify_topics(tokenized_reviews: DataFrame, mentions: DataFrame) -> DataFrame:
    """Assign each topic a ``kind``, which is informational only.

    A *phrase* is a topic whose words mostly appear together. A *verdict*, such as "superb", has an
    unusual rating distribution, and its reviews mention neutral subjects about as often as others
    with the same rating. The rest are *subjects*. A subject of complaints also has unusual ratings,
    but tends to appear instead of other subjects rather than alongside them.
    """
    star_shares = array(*(avg((col("rating") == star).cast("int")) for star in STARS))
    baseline_shares = lit(
        [share or 0.0 for share in tokenized_reviews.agg(star_shares).first()[0]]
    )
    deviations = zip_with(
        star_shares,
        baseline_shares,
        lambda share, baseline: F.abs(share - baseline) / 2,
    )
    topic_flags = materialize(
        mentions.groupBy("topic").agg(
            (avg(col("n_used") / col("n_words")) > 0.6).alias("is_phrase"),
            (
                aggregate(deviations, lit(0.0), lambda acc, x: acc + x)
                > RATING_DEVIATION_THRESHOLD
            ).alias("is_unusual"),
        )
    )
    is_neutral = ~col("is_phrase") & ~col("is_unusual")
    has_neutral_topic = F.max(is_neutral.cast("int")).over(Window.partitionBy("review"))
    flagged = broadcast_or_salted_join(
        mentions, topic_flags, "topic", "review"
    ).withColumn("beside", has_neutral_topic)
    reviews = flagged.select("review", "rating", "beside").distinct()
    neutral_rate_by_rating = reviews.groupBy("rating").agg(avg("beside").alias("usual"))
    flagged = broadcast_or_salted_join(
        flagged, neutral_rate_by_rating, "rating", "review", "left"
    )
    cooccurs_with_neutral = F.sum("beside") > _PHRASE_THRESHOLD * F.sum("usual")
    kind = when(col("is_phrase"), "phrase").when(
        col("is_unusual") & cooccurs_with_neutral, "verdict"
    )
    classified = flagged.groupBy(topic_flags.columns).agg(
        kind.otherwise("subject").alias("kind")
    )
    return classified.select("topic", "kind")


def compute_topic_ratings(tokenized_reviews: DataFrame, topics: DataFrame) -> DataFrame:
    """Aggregate review ratings by title, format and mentioned topic.

    ``rating_gap`` is the topic's mean rating minus the mean of all the title's reviews in that
    format, so the most negative gap identifies the subject that hurts the title's rating most.
    """
    mentions = materialize(_get_topic_mentions(tokenized_reviews, topics))
    rating = col("rating")
    # Include every review with a null topic to get the title-level baseline.
    combined = union_all(mentions, tokenized_reviews, fill_missing=True)
    rating_stats = (
        tally(combined, "product_title", "product_category", "topic", rating)
        .withColumn("title_key", title_key("product_title"))
        .groupBy("title_key", "product_category", "topic")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("n_reviews"),
            (F.sum(rating * col(WEIGHT_COLUMN)) / F.sum(WEIGHT_COLUMN)).alias(
                "avg_rating"
            ),
            (count_where(rating <= POOR_RATING) / F.sum(WEIGHT_COLUMN)).alias(
                "poor_share"
            ),
        )
    )
    title_avg_rating = F.max(when(isnull("topic"), col("avg_rating")))
    rating_gap = col("avg_rating") - title_avg_rating.over(
        Window.partitionBy("title_key", "product_category")
    )
    top_words = sort_array(collect_list(struct("place", "word")))["word"]
    labels = (
        top_k_per_group(topics, ["topic"], [desc("count"), "word"], WORDS_PER_LABEL)
        .groupBy("topic")
        .agg(array_join(top_words, ", ").alias("topic_words"))
        .join(_classify_topics(tokenized_reviews, mentions), "topic")
    )
    labelled_stats = rating_stats.withColumn("rating_gap", rating_gap).join(
        materialize(labels), "topic"
    )
    return labelled_stats.select(
        *rating_stats.columns, "rating_gap", "topic_words", "kind"
    )
