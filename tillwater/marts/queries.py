"""Entry points for running business reports against a data lake or an export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwater.marts import (
    affinity,
    carriers,
    categories,
    customers,
    estimates,
    facts,
    products,
    revenue,
)
from tillwater.model.shop import (
    CATEGORIES,
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SHIPPING,
)
from tillwater.plans.gold import GOLD_INPUTS
from tillwater.sources.export import EXPORT_TIME
from tillwater.sources.lake import current_tables, open_tables
from tillwater.sources.store import Store


def order_line_facts(spark: SparkSession, location: str) -> DataFrame:
    """Publish a fact table of order items with order, product, category and customer attributes."""
    lines = facts.order_lines(
        *current_tables(spark, location, *GOLD_INPUTS, CUSTOMERS, CATEGORIES)
    )
    published = Store.temporary(spark).publish({facts.ORDER_LINE_FACTS: lines})
    return published.read(facts.ORDER_LINE_FACTS)


def order_fulfilment_facts(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per order summarizing its items, payments and shipment."""
    tables = current_tables(spark, location, ORDERS, ORDER_ITEMS, PAYMENTS, SHIPPING)
    return facts.order_fulfilment(*tables)


def daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate delivered orders, buyers and revenue by order date, with running totals."""
    return revenue.revenue_by_day(*current_tables(spark, location, ORDERS))


def revenue_cube(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate delivered revenue by month, category and customer country, with all subtotals."""
    tables = current_tables(spark, location, *GOLD_INPUTS, CUSTOMERS)
    return revenue.revenue_by_month_category_country(*tables)


def top_products_per_category(
    spark: SparkSession, location: str, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue for each category and month."""
    return products.best_per_category(
        *current_tables(spark, location, *GOLD_INPUTS), top_n
    )


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Rank products by delivered revenue and classify them as A, B or C."""
    return products.abc_classes(*current_tables(spark, location, *GOLD_INPUTS))


def supplier_margins(spark: SparkSession, location: str) -> DataFrame:
    """Compute delivered revenue, cost and gross margin per supplier."""
    return products.margins_by_supplier(*current_tables(spark, location, *GOLD_INPUTS))


def product_return_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute the return rate and cancellation count per product."""
    return products.return_rates(*current_tables(spark, location, *GOLD_INPUTS))


def product_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Compute the average rating per product, counting one review per customer."""
    return products.ratings(
        *current_tables(spark, location, REVIEWS, ORDERS, ORDER_ITEMS)
    )


def inventory_reorder_list(
    spark: SparkSession, location: str, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """List products to reorder, with their demand over the last 30 days."""
    tables = current_tables(spark, location, INVENTORY, PRODUCTS, ORDER_ITEMS)
    return products.reorder_list(*tables, as_of)


def category_ancestors(spark: SparkSession, location: str) -> DataFrame:
    """Flatten the category hierarchy into (category, ancestor) pairs."""
    return categories.lineage(*current_tables(spark, location, CATEGORIES))


def category_revenue_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up delivered revenue through the category hierarchy."""
    return categories.revenue_by_subtree(
        *current_tables(spark, location, CATEGORIES, *GOLD_INPUTS)
    )


def customer_value_rfm(spark: SparkSession, location: str) -> DataFrame:
    """Compute lifetime spend and recency, frequency and monetary (RFM) scores per buyer."""
    return customers.rfm_scores(*current_tables(spark, location, ORDERS, CUSTOMERS))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute the share of customers who order again in each month after their first order."""
    return customers.retention_by_cohort(*current_tables(spark, location, ORDERS))


def customer_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customer accounts that belong to the same person."""
    return customers.identity_clusters(*current_tables(spark, location, CUSTOMERS))


def carrier_performance(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly volume, failures, transit time and on-time performance per carrier."""
    return carriers.performance_by_month(*current_tables(spark, location, SHIPPING))


def products_bought_together(
    spark: SparkSession, location: str, min_orders: int = 3
) -> DataFrame:
    """Find pairs of products that are frequently ordered together."""
    return affinity.frequent_pairs(
        *current_tables(spark, location, ORDER_ITEMS), min_orders
    )


def frequent_product_bundles(
    spark: SparkSession, location: str, min_orders: int = 5
) -> DataFrame:
    """Find sets of three or four products that are frequently ordered together."""
    return affinity.frequent_bundles(
        *current_tables(spark, location, ORDER_ITEMS), min_orders
    )


def product_copurchase_rank(
    spark: SparkSession, location: str, iterations: int = 10
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return affinity.centrality(
        *current_tables(spark, location, ORDER_ITEMS), iterations
    )


def approx_distinct_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate monthly and all-time distinct buyers per category."""
    return estimates.buyers_per_category(*current_tables(spark, location, *GOLD_INPUTS))


def approx_rolling_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Store a sketch per day, and estimate daily, 7-day and 30-day active customers from them."""
    sketches = estimates.daily_customer_sketches(
        open_tables(spark, location).history(ORDERS)
    )
    published = Store.temporary(spark).publish({estimates.DAILY_CUSTOMERS: sketches})
    return estimates.rolling_active_customers(published.read(estimates.DAILY_CUSTOMERS))


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and status."""
    return estimates.order_value_quantiles(*current_tables(spark, location, ORDERS))


def approx_hot_keys(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the most frequent product and customer keys in each month's Bronze records."""
    tables = open_tables(spark, location)
    return estimates.hot_keys(tables.history(ORDER_ITEMS), "product_id").unionByName(
        estimates.hot_keys(tables.history(ORDERS), "customer_id")
    )
