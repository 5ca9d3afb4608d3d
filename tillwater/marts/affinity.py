"""Market basket analysis. Every order is a basket, regardless of size or status."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, isnull, when

from tillwater.operators.baskets import (
    basket_pagerank,
    frequent_itemsets,
    neighbour_counts,
)
from tillwater.operators.frames import union_all
from tillwater.operators.joins import lookup
from tillwater.scratch import materialize

DAMPING = 0.85


def frequent_pairs(items: DataFrame, min_orders: int) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with confidence and lift."""
    basket_items = _baskets(items)
    singletons, pairs = frequent_itemsets(basket_items, min_orders, max_size=2)
    pair_counts = (
        pairs.toDF("product_a", "product_b", "pair_orders")
        .transform(lookup, singletons.toDF("product_a", "a_orders"), "product_a")
        .transform(lookup, singletons.toDF("product_b", "b_orders"), "product_b")
    )
    basket_count = basket_items.select(count_distinct("basket")).scalar()
    confidence = col("pair_orders") / col("a_orders")
    return pair_counts.select(
        "product_a",
        "product_b",
        "pair_orders",
        "a_orders",
        "b_orders",
        confidence.alias("confidence"),
        (confidence * basket_count / col("b_orders")).alias("lift"),
    )


def frequent_bundles(items: DataFrame, min_orders: int) -> DataFrame:
    """Return itemsets of three or four products found in at least ``min_orders`` baskets."""
    _, _, triples, quadruples = frequent_itemsets(
        _baskets(items), min_orders, max_size=4
    )
    return union_all([quadruples, triples], fill_missing=True).select(
        *(col(f"item_{i}").alias(f"product_{i}") for i in range(1, 5)),
        when(isnull("item_4"), 3).otherwise(4).alias("bundle_size"),
        col("support").alias("order_count"),
    )


def centrality(items: DataFrame, iterations: int) -> DataFrame:
    """Return the neighbour count and PageRank of each product ever bought with another."""
    basket_items = _baskets(items)
    scores = neighbour_counts(basket_items).join(
        basket_pagerank(basket_items, iterations, DAMPING), "item"
    )
    return scores.withColumnRenamed("item", "product_id")


def _baskets(items: DataFrame) -> DataFrame:
    return materialize(
        items.select("order_id", "product_id").distinct().toDF("basket", "item")
    )
