"""Gold layer: units sold and revenue per product for delivered orders.

Revenue is the all-time sum of gross line totals, based on each order's current status. Discounts,
tax, payments and shipping are ignored. Inactive and soft-deleted products are included.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc

from tillwater.model.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from tillwater.operators.frames import union_all
from tillwater.operators.joins import lookup
from tillwater.operators.ranking import top_n
from tillwater.scratch import materialized
from tillwater.sources.lake import Lake
from tillwater.sources.store import Store

log = logging.getLogger(__name__)

PRODUCT_PERFORMANCE = "product_performance"
GOLD_INPUTS = (ORDERS, ORDER_ITEMS, PRODUCTS)
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class GoldSummary:
    input_counts: dict[str, int]
    preview: list[Row]


def is_delivered() -> Column:
    """Match delivered orders (case- and whitespace-sensitive). Returned orders are excluded."""
    return col("order_status") == "DELIVERED"


def revenue_sort_order() -> list[Column]:
    return [desc("total_revenue"), asc("product_id")]


def delivered_items(
    orders: DataFrame, items: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Return the line items of delivered orders, joined with the given order columns."""
    delivered = orders.where(is_delivered()).select("order_id", *order_columns)
    return lookup(items, delivered, "order_id")


def product_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(
        F.sum("quantity").alias("total_units_sold"),
        F.sum("total_price").alias("total_revenue"),
    )


def with_product_names(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add product names, dropping unmatched products. Joining after aggregation avoids skew."""
    return products.select("product_id", "name").join(totals, "product_id")


def product_sales(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the rows of the Gold table, unsorted."""
    return with_product_names(product_totals(delivered_items(orders, items)), products)


def best_sellers(sales: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    return top_n(sales, revenue_sort_order(), n, "revenue_rank")


def input_counts(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Count each input's rows and the delivered orders, as ``name`` and ``row_count`` columns."""
    return union_all(
        df.agg(*metrics).unpivot([], None, "name", "row_count")
        for df, metrics in zip((orders, items, products), _input_metrics())
    )


def publish_product_performance(
    gold: Store, orders: DataFrame, items: DataFrame, products: DataFrame
) -> GoldSummary:
    """Overwrite the Gold table, sorted by descending revenue, and return a summary.

    Row counts are collected as observed metrics so that each input is read once. The aggregates
    are materialized before sorting because a global sort evaluates its input twice.
    """
    observations = [Observation() for _ in GOLD_INPUTS]
    inputs = (
        df.observe(obs, *metrics)
        for df, obs, metrics in zip(
            (orders, items, products), observations, _input_metrics()
        )
    )
    with materialized(product_sales(*inputs)) as sales:
        published = gold.publish(
            {PRODUCT_PERFORMANCE: sales.orderBy(revenue_sort_order())}
        )
    if preview := best_sellers(published.read(PRODUCT_PERFORMANCE)).collect():
        counts = [metric for obs in observations for metric in obs.get.items()]
    else:
        # Recount, since Spark stops scanning join inputs once it knows the result is empty.
        counts = input_counts(orders, items, products).collect()
    log.info(
        "Gold is published from %s",
        ", ".join(f"{count} {name}" for name, count in counts),
    )
    for row in preview:
        log.info("%d. product %d, %s: %s units, revenue %s", *row)
    return GoldSummary(dict(counts), preview)


def rebuild_gold(lake: Lake) -> GoldSummary:
    """Publish Gold from the current snapshot of its three Silver input tables."""
    silver = lake.silver.snapshot()
    return publish_product_performance(
        lake.gold, *(silver.read(t.name) for t in GOLD_INPUTS)
    )


def _input_metrics() -> list[list[Column]]:
    """Return the metric expressions for each of the three inputs."""
    orders, items, products = (
        [F.count("*").alias(table.name)] for table in GOLD_INPUTS
    )
    return [
        [*orders, count_if(is_delivered()).alias("delivered_orders")],
        items,
        products,
    ]
