"""Remove exact and near-duplicate lines across a corpus, using only Spark SQL functions.

Each line is normalised to lower-case words and split into four-word shingles. One edit changes at
most four shingles, so under a global shingle order, two lines that are k edits apart share m of
their first 4k + m shingles (Xiao et al., "Ed-Join", 2008; Wang et al., "Can We Beat the Prefix
Filtering?", 2012). Prefix filtering finds all similar lines under any order. Shingles are sorted by
ascending frequency, so that boilerplate does not make unrelated lines candidates. Candidate pairs
with enough prefix overlap are linked if their edit similarity reaches the threshold, and the first
occurrence in each connected component is kept.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reelgauge.functions.evaluation import pushdown_barrier
from reelgauge.llm.corpus import WORD_PATTERN, document_key, or_empty, tokenize_words
from reelgauge.llm.linking import assign_components, link_lists, find_shared_postings
from reelgauge.llm.postings import even_tasks, find_repeated_postings, with_hot_ranks
from reelgauge.operators.graphs import relabel
from reelgauge.operators.groups import union_all, get_shuffle_partitions
from reelgauge.operators.joins import (
    prepare_join_side,
    fits_broadcast,
    broadcast_or_salted_join,
    salted_join,
)
from reelgauge.session import changed_settings
from reelgauge.storage.lineage import (
    materialize,
    materialize_and_count,
    materialize_measured,
    short_lived_shuffles,
)

# Shingles found in several sampled lines are hot keys. To avoid skew, they sort last without being
# counted. This does not affect which lines are linked.
_SAMPLE_WORDS = 2_000_000
# Packing the postings for this much prose takes about 50 MB of memory.
_TEXT_BYTES_PER_TASK = 10_000_000
# Posting lists up to this length are self-joined; longer ones are linked through a leader node.
_SHORT_LIST = 32
# A line's prefix and its required overlap both grow by one shingle per this many words, up to a cap.
_WORDS_PER_SPARE, _MAX_SPARES = 15, 3
# Intermediate tables hold arrays of hashes and line numbers. Their cardinality is too high for
# dictionary encoding, and the legacy Parquet format avoids writing a nested group per element.
_PLAIN_TABLES = {
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.writeLegacyFormat": "true",
}
# A line's words are XORed into this many 64-bit parity masks for a cheap edit distance lower bound.
_PARITIES = range(4)
# Longer lines skip the outline filter. The word-level comparison trims their common prefix and suffix.
_OUTLINE_WORDS = 2000
# For Levenshtein distance, each word is encoded as one supplementary-plane character. In UTF-16 that
# is a surrogate pair, with ten bits of the word's hash in each surrogate.
_SURROGATES, _HALF_LETTER = 0xD800DC00, 0x3FF


@dataclass(frozen=True)
class LineSimilarityRule:
    """The threshold at which two lines are near duplicates.

    Their edit similarity, 1 - (word-level edit distance / word count of the longer line), must be
    at least ``similarity``.
    """

    similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError(
                f"similarity must be above 0 and at most 1, not {self.similarity}"
            )

    @property
    def slack(self) -> Fraction:
        return 1 - Fraction(str(self.similarity))

    @property
    def phrase_words(self) -> int:
        """Words per shingle: four, or fewer if the allowed edits could change every shingle."""
        return max(width for width in (1, 2, 3, 4) if width * self.slack < 1)

    def allowed_edits(self, n_words: Column) -> Column:
        edit_ratio = self.slack
        return floor(
            n_words.cast("bigint") * edit_ratio.numerator / edit_ratio.denominator
        ).cast("int")

    def allows_copies(self, n_words: Column) -> Column:
        """Check whether a line is long enough to have a non-identical near duplicate."""
        return self.allowed_edits(n_words + 1) > 0

    def lengths_fit(self, left_len: Column, right_len: Column) -> Column:
        return F.abs(left_len - right_len) <= self.allowed_edits(
            greatest(left_len, right_len)
        )

    def min_meetings(self, n_words: Column) -> Column:
        """Return a line's minimum prefix overlap with any similar line that is at least as long."""
        max_extra = min(_MAX_SPARES, self.phrase_words - 1)
        return least((n_words / _WORDS_PER_SPARE).cast("int"), lit(max_extra)) + 1

    def suffix_size(self, n_words: Column) -> Column:
        """Return the shingle count minus the minimum overlap and the shingles that edits can change."""
        max_changed = self.allowed_edits(n_words.cast("bigint") * self.phrase_words)
        return (
            n_words + self.phrase_words - 1 - max_changed - self.min_meetings(n_words)
        )

    def stubs_in_suffix(self, n_words: Column) -> Column:
        """Count the stubs in the suffix: shingles at either end with two or more padding tokens.

        Stubs sort after all other shingles, outermost last, with each leading stub after the
        corresponding trailing one.
        """
        return least(self.suffix_size(n_words), lit(2 * max(self.phrase_words - 2, 0)))


def drop_duplicate_lines(
    docs: DataFrame, rule: LineSimilarityRule = LineSimilarityRule()
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding ``n_lines`` (before removal) and ``n_removed``.

    In each duplicate group, the occurrence with the smallest ``doc_id`` and line number is kept
    verbatim. Null ids sort first, and different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document and get the same result. Lines without a letter
    or digit are always kept. Null text stays null and, like empty text, has zero lines. Lines and
    texts are never truncated. Other columns are preserved unless an output column has the same name.
    """
    spark = docs.sparkSession
    texts = docs.select(document_key().alias("doc_key"), "text")
    with short_lived_shuffles(spark), changed_settings(spark, _PLAIN_TABLES):
        lines, repeated_postings = _index_lines(texts, rule)
        edges = _build_similarity_edges(
            lines, rule, _build_prefix_postings(lines, rule, repeated_postings)
        )

        components = prepare_join_side(assign_components(edges))
        retained_lines = union_all(
            lines.join(components, "node", "anti").select("first"),
            lines.join(components, "node")
            .groupBy("component")
            .agg(F.min("first").alias("first")),
            fill_missing=True,
        )
        return _filter_lines(docs, _line_numbers_by_document(retained_lines))


def _distinct_lines(texts: DataFrame, rule: LineSimilarityRule) -> DataFrame:
    """Return each distinct line's hashed ``words``, ``n_words`` and ``first`` occurrence.

    Words are hashed during tokenisation, so their strings are never copied into a row. Only lines
    too short to have a near duplicate, where a single word matters, are keyed on those strings.
    """
    words = tokenize_words("line")
    word_hashes = transform(words, lambda word: F.hash(word))
    digest = when(rule.allows_copies(size("words")), xxhash64("words"))
    return (
        texts.select(
            "doc_key", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .select(
            "doc_key.*", "line_no", "line", pushdown_barrier(word_hashes).alias("words")
        )
        .filter("size(words) > 0")
        .groupBy(digest.otherwise(xxhash64(words)))
        .agg(
            F.first("words").alias("words"),
            F.min(struct("doc_id", "text_hash", "line_no")).alias("first"),
        )
        .select("words", size("words").alias("n_words"), "first")
    )


def _index_lines(
    texts: DataFrame, rule: LineSimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines, each with a compact ``node`` id, and their repeated postings."""
    spark = texts.sparkSession
    n_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_tasks = max(n_bytes // _TEXT_BYTES_PER_TASK + 1, get_shuffle_partitions(spark))
    # The lower 33 bits of monotonically_increasing_id hold the row number within the partition.
    position_cols = {
        "task": spark_partition_id(),
        "row": monotonically_increasing_id() % 2**33,
    }
    metrics = {"n_words": F.sum("n_words")} | {
        name: F.max(name) for name in position_cols
    }
    with even_tasks(spark, n_tasks):
        positioned_lines = _distinct_lines(texts, rule).withColumns(position_cols)
        lines, stats = materialize_measured(positioned_lines, **metrics)
    n_files, n_rows = ((stats[name] or 0) + 1 for name in position_cols)
    lines = lines.withColumn("node", col("row") * n_files + col("task"))

    # Lines are hash-partitioned across files, so the first files are an unbiased sample.
    sample_fraction = _SAMPLE_WORDS / max(stats["n_words"] or 0, _SAMPLE_WORDS)
    n_sampled = min(int(sample_fraction * n_files) + 1, n_files)
    sample = _build_postings(lines.filter(col("task") < n_sampled), rule)
    postings = with_hot_ranks(
        _build_postings(lines, rule), sample, n_files * n_rows, n_sampled
    )
    return lines.drop(*position_cols), find_repeated_postings(
        postings, n_files * n_rows, n_tasks
    )


def _build_postings(lines: DataFrame, rule: LineSimilarityRule) -> DataFrame:
    """Emit a hashed ``key`` for each shingle of the lines long enough to have a near duplicate.

    Lines are padded at both ends, so that every word appears in the same number of shingles. Stubs
    in a line's suffix are omitted.
    """
    n_stubs = rule.stubs_in_suffix(col("n_words"))
    last_offset = size("padded") - rule.phrase_words - shiftright(n_stubs, 1)
    padding = array_repeat(lit(0), rule.phrase_words - 1)
    shingle = (get("padded", col("at") + n) for n in range(rule.phrase_words))
    return (
        lines.filter(rule.allows_copies(col("n_words")))
        .withColumn("padded", pushdown_barrier(concat(padding, "words", padding)))
        .withColumn("at", explode(sequence(shiftright(n_stubs + 1, 1), last_offset)))
        .select(xxhash64(*shingle).alias("key"), "node")
    )


def _build_prefix_postings(
    lines: DataFrame, rule: LineSimilarityRule, repeated_postings: DataFrame
) -> DataFrame:
    """Return each ``key`` in a line's prefix, with its number of prefix shingles as ``n_leading``.

    Shingles that occur in the same lines share a key, so a near duplicate of any length needs only
    a few rows. Unique shingles sort first and never match, so the prefix boundary is found by
    counting back from the most frequent shingle.
    """
    n_words = col("n_words")
    n_trailing = rule.suffix_size(n_words) - rule.stubs_in_suffix(n_words)
    most_frequent_first = Window.partitionBy("node").orderBy(desc("count"), "key")
    running_total = F.sum("n_keys").over(
        most_frequent_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialize(
        repeated_postings.join(
            lines.select("node", "n_words").hint("shuffle_hash"), "node"
        )
        .withColumn("n_leading", least("n_keys", running_total - n_trailing))
        .filter("n_leading > 0")
        .groupBy("node", "key", "count", "n_words")
        .agg(F.sum("n_leading").alias("n_leading"))
    )


def _frequent_meetings(postings: DataFrame, rule: LineSimilarityRule) -> DataFrame:
    """Return candidate pairs (``node``, ``target``) with enough prefix overlap (``n_meetings``)."""
    left = postings.select("key", "node", "n_words", "n_leading")
    lengths = col("n_words"), col("n_others")
    return (
        left.join(
            left.toDF("key", "target", "n_others", "n_offered").hint("merge"), "key"
        )
        .filter((col("node") < col("target")) & rule.lengths_fit(*lengths))
        .groupBy("node", "target", rule.min_meetings(least(*lengths)).alias("needed"))
        .agg(F.sum(least("n_leading", "n_offered")).alias("n_meetings"))
        .filter("n_meetings >= needed")
        .drop("needed")
    )


def _split_lists_by_words(
    members: DataFrame, lines: DataFrame, rule: LineSimilarityRule
) -> DataFrame:
    """Split each ``leader``'s posting lists by rare words, without losing any similar pair.

    Lines that quote the same passage or are highly repetitive lack rare shingles, but usually have
    rare words. Similar lines share one of their k + 1 rarest words, counting repeated occurrences.
    """
    members = materialize(members.select("leader", "node").distinct())
    lines = _get_node_words(members, lines)
    word_counts = (
        lines.selectExpr("explode(array_distinct(words)) AS word")
        .groupBy("word")
        .count()
    )
    # Repartition before exploding, so that each line's words are counted and ranked locally.
    words = (
        lines.repartition("node")
        .selectExpr("node", "size(words) AS n_words", "explode(words) AS word")
        .groupBy("node", "n_words", "word")
        .agg(count("*").alias("n_times"))
    )
    rarest_first = Window.partitionBy("node").orderBy("count", "word")
    prefixes = (
        broadcast_or_salted_join(words, word_counts, "word", spread_by="node")
        .withColumn("n_rarer", F.sum("n_times").over(rarest_first) - col("n_times"))
        .filter(col("n_rarer") <= rule.allowed_edits(col("n_words")))
    )
    postings = members.join(prefixes, "node").selectExpr(
        "xxhash64(leader, word) AS key", "node"
    )
    return find_shared_postings(materialize(postings))


def _build_similarity_edges(
    lines: DataFrame, rule: LineSimilarityRule, postings: DataFrame
) -> DataFrame:
    """Build edges that connect all similar lines.

    Two similar lines either overlap only in short posting lists, where the overlap is counted, or
    share a long list. Among the counted pairs, each line's best candidate is verified first. This
    connects most of a duplicate group, so its remaining pairs can be skipped.
    """
    is_short = col("count") <= _SHORT_LIST
    pairs = materialize(_frequent_meetings(postings.filter(is_short), rule))
    long_lists, n_long = materialize_and_count(
        postings.filter(~is_short).select("key", "node")
    )
    lines = materialize(
        _get_node_words(
            union_all(_explode_pair_endpoints(pairs), long_lists, fill_missing=True),
            lines,
        )
    )

    best_candidate = max_by("node", "n_meetings").alias("node")
    best_pairs = materialize(pairs.groupBy("target").agg(best_candidate))
    edges = _similar(rule, lines, best_pairs)
    if n_long:
        long_list_lines = materialize(_get_node_words(long_lists, lines))
        split_lists = _split_lists_by_words(
            find_shared_postings(long_lists), long_list_lines, rule
        )
        edges = union_all(
            edges,
            link_lists(split_lists, partial(_compare_lines, rule, long_list_lines)),
        )
    components = materialize(
        assign_components(edges).withColumnRenamed("component", "target")
    )
    remaining_pairs = pairs.join(best_pairs, ["node", "target"], "anti")
    return union_all(
        components,
        _similar(
            rule, lines, _filter_cross_component_pairs(remaining_pairs, components)
        ),
    )


def _explode_pair_endpoints(pairs: DataFrame) -> DataFrame:
    """Explode each pair (``one``, ``other``) into two rows, one with each endpoint as ``node``."""
    renamed = pairs.selectExpr("node AS one", "target AS other")
    return renamed.withColumn("node", explode(array("one", "other")))


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep pairs that span two components; ``components`` maps ``node`` to its label in ``target``."""
    endpoints = pairs.selectExpr("node", "target", "node AS one", "target AS other")
    labelled = relabel(relabel(endpoints, "one", components), "other", components)
    return labelled.filter("one != other").select("node", "target")


def _line_numbers_by_document(lines: DataFrame) -> DataFrame:
    key_cols = "doc_id", "text_hash"
    # Repartition first: a document's lines are spread across all partitions, so map-side
    # aggregation would only build single-element lists.
    partitioned = lines.select("first.*").repartition(*key_cols)
    line_numbers = partitioned.groupBy(*key_cols).agg(
        collect_list("line_no").alias("line_nos")
    )
    keyed = line_numbers.select(struct(*key_cols).alias("doc_key"), "line_nos")
    return prepare_join_side(keyed, 4 * size("line_nos"))


def _get_node_words(nodes: DataFrame, lines: DataFrame) -> DataFrame:
    node_ids = prepare_join_side(nodes.select("node").distinct())
    return lines.join(node_ids, "node", "semi").select("node", "words")


def _parity_sql(n: int) -> str:
    """Build SQL for the ``n``-th parity mask. Each element of ``words`` flips one bit in one mask."""
    is_in_mask = f"pmod(shiftright(word, 6), {len(_PARITIES)}) = {n}"
    flipped = f"if({is_in_mask}, bits ^ shiftleft(1L, word & 63), bits)"
    return f"aggregate(words, 0L, (bits, word) -> {flipped})"


def _compare_lines(
    rule: LineSimilarityRule, lines: DataFrame, probes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find similar pairs in each tile, pruning first with two lower bounds on edit distance.

    Neither bound causes false negatives: an edit flips at most two bits of a line's parity masks
    and changes at most one byte of its ``outline``, which holds one byte per word.
    """
    chars_sql = f"transform(slice(words, 1, {_OUTLINE_WORDS}), word -> chr(word & 127))"
    features = _get_node_words(union_all(probes, targets), lines).selectExpr(
        "node",
        "size(words) AS n_words",
        *(f"{_parity_sql(n)} AS parity_{n}" for n in _PARITIES),
        f"array_join({chars_sql}, '') AS outline",
    )
    features = materialize(features).hint("shuffle_hash")
    a = probes.join(features, "node").alias("a")
    b = targets.join(features, "node").alias("b")
    lengths = col("a.n_words"), col("b.n_words")
    max_len = greatest(*lengths)
    max_edits = rule.allowed_edits(max_len)
    hamming_sql = " + ".join(
        f"bit_count(a.parity_{n} ^ b.parity_{n})" for n in _PARITIES
    )
    parity_filter = expr(hamming_sql) <= 2 * max_edits
    outlines = col("a.outline"), col("b.outline")
    outline_filter = call_function("levenshtein", *outlines, max_edits) >= 0
    pairs = (
        a.hint("shuffle_hash")
        .join(b, "tile")
        .filter("a.rank < b.rank AND a.node != b.node")
        .filter(
            rule.lengths_fit(*lengths)
            & parity_filter
            & ((max_len > _OUTLINE_WORDS) | outline_filter)
        )
        .selectExpr(
            "least(a.node, b.node) AS node", "greatest(a.node, b.node) AS target"
        )
    )
    return _similar(rule, lines, pairs.distinct())


def _attach_pair_words(pairs: DataFrame, n_pairs: int, lines: DataFrame) -> DataFrame:
    """Add ``words`` and ``other_words``, in either order, to materialized pairs in a single scan."""
    endpoints = _explode_pair_endpoints(pairs)
    if fits_broadcast(2 * n_pairs):
        endpoint_words = lines.join(broadcast(endpoints), "node")
    else:
        endpoints = endpoints.withColumn("pair", xxhash64("one", "other"))
        endpoint_words = salted_join(
            endpoints, _get_node_words(endpoints, lines), "node", spread_by="pair"
        )
    return (
        endpoint_words.repartition("one", "other")
        .groupBy("one", "other")
        .agg(F.min("words"), F.max("words"))
        .toDF("node", "target", "words", "other_words")
    )


def _similar(rule: LineSimilarityRule, lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the (``node``, ``target``) pairs that satisfy the similarity rule."""
    pairs, n_pairs = materialize_and_count(pairs)
    if not n_pairs:
        return pairs
    pair_words = _attach_pair_words(pairs, n_pairs, lines)
    max_edits = rule.allowed_edits(greatest(size("words"), size("other_words")))
    # Edit distance is bounded below by the set difference and above by the mismatched positions.
    matches = expr("zip_with(words, other_words, (one, other) -> one <=> other)")
    is_similar = (
        when(size(array_except("words", "other_words")) > max_edits, False)
        .when(size(array_remove(matches, True)) <= max_edits, True)
        .otherwise(within_edit_distance(col("words"), col("other_words"), max_edits))
    )
    return pair_words.filter(is_similar).select("node", "target")


def _bind_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _take_at_indices(items: Column, places: Column) -> Column:
    return _bind_once(items, lambda arr: transform(places, lambda index: arr[index]))


def within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two arrays of word hashes are at most ``max_edits`` word-level edits apart.

    The common prefix and suffix are trimmed, and each remaining word is encoded as one character.
    Two different words collide with a probability of about one in a million.
    """

    def common_prefix_length(first: Column, second: Column) -> Column:
        matches = zip_with(first, second, lambda x, y: x.eqNullSafe(y))
        return array_position(array_append(matches, False), False).cast("int") - 1

    def encode_word(word: Column) -> Column:
        high_bits = shiftleft(word, 6).bitwiseAND(_HALF_LETTER << 16)
        return F.hex(
            high_bits.bitwiseOR(word.bitwiseAND(_HALF_LETTER)).bitwiseOR(_SURROGATES)
        )

    def compare_trimmed(affix_lengths: Column) -> Column:
        prefix_len = affix_lengths["head"]
        suffix_len = least(
            affix_lengths["tail"], least(size(left), size(right)) - prefix_len
        )
        trimmed = [
            F.slice(words, prefix_len + 1, size(words) - prefix_len - suffix_len)
            for words in (left, right)
        ]
        encoded = [
            unhex(array_join(transform(hashes, encode_word), "")) for hashes in trimmed
        ]
        strings = [decode(data, "UTF-16BE") for data in encoded]
        return call_function("levenshtein", *strings, max_edits) >= 0

    prefix_len = common_prefix_length(left, right)
    suffix_len = common_prefix_length(reverse(left), reverse(right))
    return _bind_once(
        struct(prefix_len.alias("head"), suffix_len.alias("tail")), compare_trimmed
    )


def _filter_lines(docs: DataFrame, kept: DataFrame) -> DataFrame:
    keyed = docs.select(document_key().alias("doc_key"), struct("*").alias("row"))
    rows = keyed.join(kept, "doc_key", "left").select(
        "row", "line_nos", split(or_empty("row.text"), "\n").alias("lines")
    )
    line_numbers = sequence(lit(0), size("lines") - 1)
    removal_candidates = array_except(line_numbers, coalesce("line_nos", array()))
    removed = F.filter(
        removal_candidates, lambda line_no: col("lines")[line_no].rlike(WORD_PATTERN)
    )
    remaining = transform(
        array_except(line_numbers, "removed"), lambda n: col("lines")[n]
    )
    text = when(size("removed") > 0, array_join(remaining, "\n")).otherwise(
        col("row.text")
    )
    result = (
        col("row")
        .withField("text", text)
        .withField("n_lines", expr("if(row.text != '', size(lines), 0L)"))
        .withField("n_removed", size("removed").cast("bigint"))
    )
    return (
        rows.withColumn("removed", removed).select(result.alias("row")).select("row.*")
    )
