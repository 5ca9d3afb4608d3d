"""Delivered revenue by date, country and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    nullif,
    unix_date,
)

from tillwater.functions.money import to_money
from tillwater.functions.text import normalize_name
from tillwater.functions.times import utc_date, utc_month
from tillwater.operators.joins import lookup
from tillwater.plans.gold import is_delivered


def revenue_by_day(orders: DataFrame) -> DataFrame:
    """Aggregate delivered orders by order date, with rolling 7-day and cumulative gross revenue."""
    daily_totals = (
        orders.where(is_delivered())
        .groupBy(utc_date("created_at").alias("order_date"))
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("buyers"),
            F.sum("total_amount").alias("gross_revenue"),
            F.sum("discount_amount").alias("discounts"),
            F.sum("tax_amount").alias("tax"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy(unix_date("order_date"))
    gross_sum = F.sum("gross_revenue")
    return daily_totals.withColumns(
        {
            "gross_revenue_7d": to_money(
                gross_sum.over(date_window.rangeBetween(-6, 0)), 22
            ),
            "gross_revenue_to_date": to_money(gross_sum.over(date_window), 22),
        }
    )


def revenue_by_month_category_country(
    orders: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a revenue cube over month, category and country, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: month = 4, category = 2, country = 1.

    Each order has one month and one country, so distinct order counts are additive across both.
    Only category is rolled up per order. This doubles the rows, whereas a plain cube with a
    distinct count would multiply them by eight.
    """
    sum_exprs = [
        F.sum("units").alias("units"),
        to_money(F.sum("revenue"), 20).alias("revenue"),
    ]
    category_cols = ["category_id", "all_categories"]
    additive_cols = ["order_month", "country"]
    base_totals = (
        lookup(
            _orders_by_category(items, products),
            _delivered_orders(orders, customers),
            "order_id",
        )
        .groupBy(*category_cols, *additive_cols)
        .agg(count("*").alias("orders"), *sum_exprs)
    )
    subsets = [additive_cols, ["order_month"], ["country"], []]
    grouping_id = (
        4 * grouping("order_month") + 2 * col("all_categories") + grouping("country")
    )
    dimensions = ["order_month", "category_id", "country"]
    return (
        base_totals.groupingSets(
            [category_cols + subset for subset in subsets],
            *category_cols,
            *additive_cols
        )
        .agg(
            grouping_id.alias("rolled_up"),
            F.sum("orders").alias("order_count"),
            *sum_exprs
        )
        .select("rolled_up", *dimensions, "order_count", "units", "revenue")
    )


def _orders_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Sum units and revenue by order and category, plus order totals flagged ``all_categories``."""
    return (
        lookup(items, products.select("product_id", "category_id"), "product_id")
        .groupingSets(
            [["order_id", "category_id"], ["order_id"]], "order_id", "category_id"
        )
        .agg(
            grouping("category_id").alias("all_categories"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("revenue"),
        )
    )


def _delivered_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order month and customer country of each delivered order."""
    country = nullif(normalize_name("country"), lit(""))
    countries = customers.select("customer_id", country.alias("country"))
    return lookup(
        orders.where(is_delivered()), countries, "customer_id", "left"
    ).select(
        "order_id",
        utc_month("created_at").alias("order_month"),
        coalesce("country", lit("unknown")).alias("country"),
    )
