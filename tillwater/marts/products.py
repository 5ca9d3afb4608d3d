"""Product and supplier reports.

Order items are aggregated per product before joining to products to avoid skew from best sellers.
"""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillwater.functions.money import to_money
from tillwater.functions.rules import out_of_range
from tillwater.functions.text import first_matching_condition
from tillwater.functions.times import utc_month
from tillwater.model.shop import REVIEWS
from tillwater.operators.joins import lookup
from tillwater.operators.ranking import running_totals
from tillwater.operators.versions import latest_per_key, top_per_key
from tillwater.plans.gold import (
    revenue_sort_order,
    delivered_items,
    product_sales,
    product_totals,
)

# A product gets the first class whose threshold exceeds the revenue share of all higher ranks.
ABC_SHARES = {"A": Decimal("0.80"), "B": Decimal("0.95")}
DEMAND_DAYS = 30


def best_per_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return the top products by revenue per category and month, with total category revenue."""
    group_keys = ["order_month", "category_id"]
    monthly_revenue = (
        delivered_items(orders, items, utc_month("created_at").alias("order_month"))
        .groupBy("product_id", "order_month")
        .agg(F.sum("total_price").alias("revenue"))
        .join(products.select("product_id", "category_id"), "product_id")
    )
    totals = monthly_revenue.groupBy(group_keys).agg(
        to_money(F.sum("revenue"), 20).alias("category_revenue")
    )
    top_products = top_per_key(
        monthly_revenue,
        group_keys,
        [desc("revenue"), "product_id"],
        top_n,
        "revenue_rank",
    )
    return top_products.join(totals, group_keys).select(
        *group_keys, "revenue_rank", "product_id", "revenue", "category_revenue"
    )


def abc_classes(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = col("total_revenue")
    positive_sales = product_sales(orders, items, products).where(revenue > 0)
    ranked = running_totals(
        positive_sales.select("product_id", revenue),
        revenue_sort_order(),
        {"revenue_rank": lit(1), "cumulative": revenue},
    )
    cumulative = to_money("cumulative", 22)
    total = to_money("cumulative_total", 22)
    class_conditions = {
        name: cumulative - revenue < total * share for name, share in ABC_SHARES.items()
    }
    return ranked.select(
        "product_id",
        revenue.alias("revenue"),
        "revenue_rank",
        cumulative.alias("cumulative_revenue"),
        first_matching_condition(class_conditions, "C").alias("abc_class"),
    )


def margins_by_supplier(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute supplier revenue, cost and gross margin. Margin excludes products with null cost."""
    costed_revenue = when(isnotnull("cost_price"), col("total_revenue"))
    margin = (col("costed_revenue") - col("cost")).cast("double")
    return (
        product_totals(delivered_items(orders, items))
        .join(products, "product_id")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("products_sold"),
            to_money(F.sum("total_revenue"), 20).alias("revenue"),
            to_money(F.sum(costed_revenue), 20).alias("costed_revenue"),
            to_money(F.sum(col("total_units_sold") * col("cost_price")), 30).alias(
                "cost"
            ),
        )
        .withColumn("margin_rate", try_divide(margin, "costed_revenue"))
    )


def return_rates(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Count each product's distinct orders by status and compute its return rate."""
    status = col("order_status")
    is_returned = status == "RETURNED"
    order_products = items.groupBy("order_id", "product_id").agg(
        F.sum("total_price").alias("revenue")
    )
    fulfilled_count = col("delivered_orders") + col("returned_orders")
    return (
        lookup(order_products, orders.select("order_id", "order_status"), "order_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("order_count"),
            count_if(status == "DELIVERED").alias("delivered_orders"),
            count_if(is_returned).alias("returned_orders"),
            count_if(status == "CANCELLED").alias("cancelled_orders"),
            to_money(F.sum(when(is_returned, col("revenue"))), 20).alias(
                "returned_revenue"
            ),
        )
        .join(products, "product_id", "left_semi")
        .withColumn("return_rate", try_divide("returned_orders", fulfilled_count))
    )


def ratings(reviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute overall and verified average ratings per product.

    Only each customer's latest valid review of a product counts. It is verified if the customer
    had ordered the product by the time of the review and that order is now delivered or returned.
    """
    review_keys = ["product_id", "customer_id"]
    valid_reviews = reviews.where(~out_of_range(REVIEWS["rating"], col("rating")))
    latest_reviews = latest_per_key(
        valid_reviews, review_keys, ["created_at", "review_id"]
    )
    fulfilled_orders = orders.where(
        col("order_status").isin("DELIVERED", "RETURNED")
    ).select("order_id", "customer_id", col("created_at").alias("ordered_at"))
    purchased_items = lookup(items, fulfilled_orders, "order_id")
    first_purchases = purchased_items.groupBy(review_keys).agg(
        F.min("ordered_at").alias("since")
    )
    verified_rating = when(col("since") <= col("created_at"), col("rating"))
    return (
        latest_reviews.join(first_purchases, review_keys, "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("review_count"),
            avg("rating").alias("avg_rating"),
            count(verified_rating).alias("verified_count"),
            avg(verified_rating).alias("verified_avg_rating"),
        )
    )


def reorder_list(
    inventory: DataFrame, products: DataFrame, items: DataFrame, as_of: datetime
) -> DataFrame:
    """List active products with available stock at or below reorder level, with days of cover."""
    window_start = as_of - timedelta(days=DEMAND_DAYS)
    demand = (
        items.where((col("created_at") >= window_start) & (col("created_at") < as_of))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    active_products = products.where(col("is_active") & isnull("deleted_at"))
    available = col("quantity").cast("long") - col("reserved_quantity")
    units = col("units")
    days_of_cover = when(units > 0, DEMAND_DAYS * greatest(available, lit(0)) / units)
    return (
        inventory.where(available <= col("reorder_level"))
        .join(active_products.select("product_id", "supplier_id"), "product_id")
        .join(demand, "product_id", "left")
        .select(
            "product_id",
            "supplier_id",
            available.alias("available"),
            "reorder_level",
            zeroifnull("units").alias("units_30d"),
            days_of_cover.alias("days_of_cover"),
        )
    )
