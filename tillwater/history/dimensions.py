"""Slowly changing dimensions and point-in-time lookups for customers and products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tillwater.model.shop import CUSTOMERS, PRODUCTS
from tillwater.operators.timeline import as_of_join, validity_periods
from tillwater.operators.versions import deduplicate_versions

ADDRESS_COLUMNS = ("city", "state", "country", "postal_code")


def build_address_scd2(customer_history_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address dimension with no gaps or overlaps in a customer's periods."""
    return (
        validity_periods(
            deduplicate_versions(customer_history_df, CUSTOMERS),
            "customer_id",
            "updated_at",
            ADDRESS_COLUMNS,
        )
        .withColumn("period_number", col("period_number").cast("int"))
        .withColumn("is_current", isnull("valid_to"))
        .drop("next_state")
    )


def items_with_list_price(
    items_df: DataFrame, product_history_df: DataFrame
) -> DataFrame:
    """Join each item to its list price as of order time and compute the markdown.

    Both are null if the product is unknown or has no version as of that time.
    """
    prices_df = deduplicate_versions(product_history_df, PRODUCTS).select(
        "product_id",
        col("price").alias("list_price"),
        col("updated_at").alias("price_updated_at"),
    )
    return as_of_join(
        items_df, prices_df, "product_id", "created_at", "price_updated_at"
    ).select(
        "order_item_id",
        "product_id",
        "unit_price",
        "list_price",
        "price_updated_at",
        (col("list_price") - col("unit_price")).alias("unit_markdown"),
    )
