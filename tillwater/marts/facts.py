"""Denormalized fact tables for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tillwater.functions.money import to_money
from tillwater.functions.times import HOUR, elapsed, utc_date
from tillwater.operators.joins import lookup
from tillwater.operators.versions import latest_per_key

ORDER_LINE_FACTS = "order_line_facts"


def order_lines(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Inner join items to orders and products, adding the category name and customer country."""
    # Enrich orders and products first, so the largest table goes through only two joins.
    countries = customers.select("customer_id", "country")
    order_date = utc_date("created_at").alias("order_date")
    enriched_orders = lookup(orders, countries, "customer_id", "left").select(
        "order_id", order_date, "order_status", "customer_id", "country"
    )
    category_names = categories.select(
        "category_id", col("name").alias("category_name")
    )
    enriched_products = lookup(products, category_names, "category_id", "left").select(
        "product_id", col("name").alias("product_name"), "category_name"
    )
    return lookup(
        lookup(items, enriched_orders, "order_id"), enriched_products, "product_id"
    ).select(
        "order_item_id",
        *enriched_orders.columns,
        *enriched_products.columns,
        "quantity",
        "total_price"
    )


def order_fulfilment(
    orders: DataFrame, items: DataFrame, payments: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Summarize each order's items, payments, shipment, and hours to payment and delivery.

    Each child table is reduced to one row per order before joining to avoid fan-out.
    If an order has multiple shipments, the most recently updated one is used.
    """
    is_completed = col("payment_status") == "COMPLETED"
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"), F.sum("quantity").alias("units")
    )
    payment_totals = payments.groupBy("order_id").agg(
        count("*").alias("payment_attempts"),
        F.sum(when(is_completed, col("amount"))).alias("paid_amount"),
        F.min(when(is_completed, col("payment_date"))).alias("paid_at"),
    )
    shipments = latest_per_key(shipping, ["order_id"], ["updated_at", "shipping_id"])
    return (
        orders.join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .join(
            shipments.select("order_id", "shipping_status", "delivered_at"),
            "order_id",
            "left",
        )
        .select(
            "order_id",
            "order_status",
            zeroifnull("item_count").alias("item_count"),
            zeroifnull("units").alias("units"),
            zeroifnull("payment_attempts").alias("payment_attempts"),
            to_money("paid_amount", 22).alias("paid_amount"),
            "shipping_status",
            elapsed("created_at", "paid_at", HOUR).alias("hours_to_pay"),
            elapsed("created_at", "delivered_at", HOUR).alias("hours_to_deliver"),
        )
    )
