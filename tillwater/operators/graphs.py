"""Tree and graph traversal. The number of iterations is logarithmic in the depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tillwater.operators.joins import lookup
from tillwater.scratch import IterationCheckpointer


def ancestors(nodes: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return each ``node`` with every ``ancestor`` (itself included) and the minimum ``distance``.

    Traversal stops at a null or unknown parent, and cycles are safe. Each iteration doubles the
    depth covered by joining the longest paths to all paths found so far.
    """
    node_ids = nodes.select(col(key).alias("ancestor"))
    edges = nodes.select(col(key).alias("node"), col(parent_col).alias("ancestor"))
    checkpointer = IterationCheckpointer()

    def checkpoint_shortest_paths(paths: DataFrame) -> DataFrame:
        min_distance = F.min("distance").alias("distance")
        return checkpointer.store(paths.groupBy("node", "ancestor").agg(min_distance))

    paths = checkpoint_shortest_paths(
        node_ids.withColumns({"node": col("ancestor"), "distance": lit(0)}).unionByName(
            lookup(edges, node_ids, "ancestor", "left_semi").withColumn(
                "distance", lit(1)
            )
        )
    )
    depth = 1
    while not (frontier := paths.where(col("distance") == depth)).isEmpty():
        suffixes = paths.select(
            col("node").alias("via"),
            "ancestor",
            (col("distance") + depth).alias("distance"),
        )
        extended = frontier.select("node", col("ancestor").alias("via")).join(
            suffixes, "via"
        )
        paths = checkpoint_shortest_paths(paths.unionByName(extended.drop("via")))
        depth *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum id in its ``component``.

    The minimum node of each component is omitted. Uses the alternating star contraction of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never increases the edge
    count and never collects a node's neighbours in a single task.
    """
    node = col("node")
    link = col("link")
    min_id = col("least")

    def min_links(links: DataFrame) -> DataFrame:
        return links.groupBy("node").agg(F.min("link").alias("least"))

    id_cols = edges.columns
    checkpointer = IterationCheckpointer()
    links = edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("link")
    )
    links = checkpointer.store(links.where(node != link).distinct())
    while not _is_star_forest(links):
        # Large-star: redirect each edge to the smallest node that its target points to.
        joined = lookup(
            links, min_links(links).withColumnRenamed("node", "link"), "link", "left"
        )
        links = joined.select(node, coalesce(min_id, link).alias("link"))
        # Small-star: connect each node and its other targets to its smallest target.
        links = lookup(links, min_links(links), "node").select(
            when(link == min_id, node).otherwise(link).alias("node"),
            min_id.alias("link"),
        )
        links = checkpointer.store(links.distinct())
    return links.withColumnRenamed("link", "component")


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if every node with an outgoing edge appears in exactly one edge."""
    return (
        links.unpivot([], ["node", "link"], "end", "id")
        .groupBy("id")
        .agg(bool_or(col("end") == "node").alias("has_link"), count("*").alias("links"))
        .where(col("has_link") & (col("links") > 1))
        .isEmpty()
    )
