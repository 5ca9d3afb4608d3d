"""Approximate aggregates using fixed-size, mergeable sketches to bound memory per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from tillwater.functions.times import utc_date, utc_month
from tillwater.operators.joins import lookup
from tillwater.plans.gold import delivered_items

DAILY_CUSTOMERS = "daily_customer_sketches"

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14
ACTIVITY_WINDOWS = (1, 7, 30)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000

# Keys with 1% of the rows must be reported and keys below 0.5% must not, so use the midpoint.
# This many counters keeps the estimation error below 0.05% of the rows.
HOT_KEY_MIN_SHARE = 0.0075
HOT_KEY_COUNTERS = 6_000


def buyers_per_category(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Count delivered items and estimate distinct buyers per category and period.

    Periods are the individual months plus ``all``, the overall total.
    """
    sold_items = delivered_items(
        orders, items, "customer_id", utc_month("created_at").alias("month")
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        lookup(sold_items, products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "month")
        .agg(count("*").alias("items"), _customer_sketch())
        .withColumn("period", explode(periods))
        .groupBy("category_id", "period")
        .agg(
            F.sum("items").alias("item_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a daily HLL sketch of customers who placed an order. Duplicate rows have no effect."""
    return orders.groupBy(utc_date("created_at").alias("day")).agg(_customer_sketch())


def rolling_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate active customers in each day's trailing windows, using only the daily sketches."""
    age = col("age")

    def estimate_active(window_days: int) -> Column:
        merged = hll_union_agg(when(age < window_days, col("sketch")))
        return hll_sketch_estimate(merged).alias(f"active_{window_days}d")

    return (
        sketches.withColumn("age", explode(lit(list(range(max(ACTIVITY_WINDOWS))))))
        .withColumn("activity_date", date_add("day", age))
        .join(
            sketches.select(col("day").alias("activity_date")),
            "activity_date",
            "left_semi",
        )
        .groupBy("activity_date")
        .agg(*map(estimate_active, ACTIVITY_WINDOWS))
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate order total quantiles per month and status, without interpolating between values."""
    quantiles = percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.groupBy(utc_month("created_at").alias("order_month"), "order_status")
        .agg(count("*").alias("order_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def hot_keys(history: DataFrame, key: str) -> DataFrame:
    """Find the heavy hitters of ``key`` in each month's landed rows, using bounded memory."""
    candidates = call_function(
        "approx_top_k",
        col(key),
        lit(round(2 / HOT_KEY_MIN_SHARE)),
        lit(HOT_KEY_COUNTERS),
    )
    return (
        history.groupBy(utc_month("landed_at").alias("landed_month"))
        .agg(count("*").alias("month_rows"), candidates.alias("candidates"))
        .select(
            lit(key).alias("key_name"),
            "landed_month",
            inline("candidates").alias("key_value", "estimated_rows"),
            "month_rows",
        )
        .where(col("estimated_rows") >= HOT_KEY_MIN_SHARE * col("month_rows"))
    )


def _customer_sketch() -> Column:
    return hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
