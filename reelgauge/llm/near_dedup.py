"""Find near-duplicate documents with an inverted index over MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) pair in its signature. Two sets
that share ``min_matches`` posting lists still share one after each drops its ``min_matches - 1``
longest, so only the prefix of shortest lists is merged. The remaining collisions of the resulting
candidates are counted by lookup, and pairs that reach the threshold are verified on their full
shingle sets. Only the texts of those pairs are read a second time.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    xxhash64,
)

from reelgauge.llm.corpus import document_key, or_empty, exclude_documents
from reelgauge.llm.linking import assign_components, link_lists, find_shared_postings
from reelgauge.llm.minhash import SKETCH_SCHEMA, MinHash
from reelgauge.llm.workers import apply_batch_udf, map_rows, with_struct_fields
from reelgauge.operators.groups import spread, union_all, with_group_aggregates
from reelgauge.operators.joins import prepare_join_side
from reelgauge.storage.lineage import materialize, materialize_narrow

_REQUEST_SCHEMA = (
    "tile bigint, node bigint, component bigint, partners array<bigint>, "
    "doc_key struct<doc_id: bigint, text_hash: bigint>"
)


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``n_shingles``, near-duplicate ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace, and only A to Z are lower-cased. Each connected component is
    identified by its smallest ``doc_id``, and that document is kept. Text without words, including
    null, has an empty shingle set and no edges. Null ids sort last; all rows that tie for the
    smallest id, such as repeated rows, are kept. Texts are never truncated, other columns are
    ignored, and empty input gives empty output. ``doc_key`` is the key for downstream joins.
    """
    texts = docs.select(document_key().alias("doc_key"), or_empty("text").alias("text"))
    sketch = apply_batch_udf(texts, method.sketch, SKETCH_SCHEMA, "text")
    sketches = with_struct_fields(texts, sketch, SKETCH_SCHEMA).drop("text")
    sketches = materialize(sketches.withColumn("node", monotonically_increasing_id()))

    digests = sketches.filter("n_shingles > 0").select("node", "set_digest")
    exact_matches = with_group_aggregates(
        digests, ["set_digest"], "node", least={"target": "node"}
    )
    exact_matches = materialize(
        exact_matches.filter("node != target").select("node", "target")
    )
    distinct = sketches.join(
        prepare_join_side(exact_matches.select("node")), "node", "anti"
    )
    edges = link_lists(
        _build_prefix_postings(distinct, method),
        partial(_verify_candidates, method, sketches, texts),
    )

    nodes = sketches.select("node", "doc_key", "doc_key.doc_id", "n_shingles")
    components = assign_components(union_all(exact_matches, edges))
    members, _ = materialize_narrow(
        components.join(nodes.select("node", "doc_id"), "node")
    )
    labelled = with_group_aggregates(
        members, ["component"], "node", least={"smallest_id": "doc_id"}
    )
    component_id = coalesce("smallest_id", "doc_id")
    return nodes.join(labelled.select("node", "smallest_id"), "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "doc_key",
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, method).filter("NOT kept")
    )


def _build_prefix_postings(sketches: DataFrame, method: MinHash) -> DataFrame:
    """Return each set's postings, excluding its longest lists; singleton lists need no merging."""
    entries = sketches.select(
        "node", posexplode("signature").alias("coordinate", "value")
    )
    postings = entries.select(xxhash64("coordinate", "value").alias("key"), "node")
    longest_first = Window.partitionBy("node").orderBy(desc("count"), "key")
    ranked = find_shared_postings(postings).withColumn(
        "place", row_number().over(longest_first)
    )
    return ranked.filter(col("place") >= method.min_matches)


def _partition_by_tile(df: DataFrame, *columns: str) -> DataFrame:
    selected = df.select("tile", "node", "component", *columns)
    return spread(selected, by=["tile"]).sortWithinPartitions("tile")


def _verify_candidates(
    method: MinHash,
    sketches: DataFrame,
    texts: DataFrame,
    probes: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    members = union_all(
        probes.withColumn("is_probe", lit(True)),
        targets.withColumn("is_probe", lit(False)),
    ).join(sketches, "node")
    tiles = _partition_by_tile(
        members, "doc_key", "marks", "is_probe", "rank", "n_shingles"
    )
    candidates = map_rows(tiles, method.count_collisions, _REQUEST_SCHEMA)
    candidate_texts = texts.join(
        prepare_join_side(candidates, 8 * size("partners")), "doc_key"
    )
    tiles = _partition_by_tile(candidate_texts, "partners", "text")
    return map_rows(
        tiles, method.confirm, "node bigint, target bigint", method.with_sets
    )
