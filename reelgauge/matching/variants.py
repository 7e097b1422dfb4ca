"""Group reviewed products that are editions or spelling variants of the same title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, explode, lit

from reelgauge.functions.text import empty_to_null
from reelgauge.functions.titles import title_key
from reelgauge.operators.graphs import connected_components
from reelgauge.operators.joins import salted_join
from reelgauge.storage.lineage import materialize


def _build_link_key(prefix: str, column: str) -> Column:
    return concat(lit(f"{prefix}:"), empty_to_null(col(column)))


def group_product_variants(reviews: DataFrame) -> DataFrame:
    """Group products into connected components by shared parent or title key.

    Returns each product with its ``group_id`` (the smallest product id) and ``group_size``. Products
    that share a link key each get one edge to the smallest id, which avoids all-pairs edges.
    """
    link_keys = materialize(
        reviews.filter(col("product_id") != "")
        .select(col("product_id").alias("node"), "product_parent", "product_title")
        .distinct()
        .withColumn("key", title_key("product_title"))
        .select(
            "node",
            explode(
                array(
                    _build_link_key("parent", "product_parent"),
                    _build_link_key("key", "key"),
                )
            ).alias("trait"),
        )
    )
    non_null_keys = link_keys.dropna()
    min_node_per_key = materialize(
        non_null_keys.groupBy("trait").agg(F.min("node").alias("target"))
    )
    edges = salted_join(non_null_keys, min_node_per_key, "trait", spread_by="node")
    components = materialize(
        connected_components(link_keys.select("node").distinct(), edges)
    )
    sizes = components.groupBy("component").agg(count("*").alias("group_size"))
    with_sizes = salted_join(components, sizes, "component", spread_by="node")
    return with_sizes.selectExpr(
        "node AS product_id", "component AS group_id", "group_size"
    )
