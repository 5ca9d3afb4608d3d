"""Category hierarchy reports that handle arbitrary depth and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, zeroifnull

from tillwater.functions.money import to_money
from tillwater.operators.graphs import ancestors
from tillwater.operators.joins import lookup
from tillwater.plans.gold import delivered_items, product_totals


def lineage(categories: DataFrame) -> DataFrame:
    """Return the category-ancestor closure table, including self-pairs. A cycle has no root."""
    closure = ancestors(categories, "category_id", "parent_id").toDF(
        "category_id", "ancestor_id", "distance"
    )
    ancestor_attributes = categories.select(
        col("category_id").alias("ancestor_id"),
        col("name").alias("ancestor_name"),
        isnull("parent_id").alias("is_root"),
    )
    enriched = lookup(closure, ancestor_attributes, "ancestor_id")
    return enriched.select(*closure.columns, "ancestor_name", "is_root")


def revenue_by_subtree(
    categories: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each category's own delivered revenue and the totals rolled up over its subtree."""
    category_totals = (
        product_totals(delivered_items(orders, items))
        .join(products, "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("total_units_sold").alias("units"),
            F.sum("total_revenue").alias("revenue"),
        )
    )
    return (
        lookup(lineage(categories), category_totals, "category_id", "left")
        .groupBy("ancestor_id", "ancestor_name")
        .agg(
            count("*").alias("subtree_categories"),
            to_money(F.sum(when(col("distance") == 0, col("revenue"))), 20).alias(
                "own_revenue"
            ),
            zeroifnull(F.sum("units")).alias("subtree_units"),
            to_money(F.sum("revenue"), 20).alias("subtree_revenue"),
        )
        .withColumnsRenamed({"ancestor_id": "category_id", "ancestor_name": "name"})
    )
