"""Backfill point-in-time Gold snapshots for multiple dates in a single pass over Bronze.

The dates are sorted and indexed. Each row gets the range of indexes for which it is the current
version of its key. Joins intersect these ranges, and only per-product totals are exploded by date.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    sequence,
)

from tillwater.functions.money import to_money
from tillwater.functions.times import utc_date
from tillwater.model.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from tillwater.model.spec import Table
from tillwater.operators.versions import current_rows
from tillwater.plans.gold import delivered_items
from tillwater.sources.lake import ShopTables
from tillwater.sources.store import Store

GOLD_SNAPSHOTS = "product_performance_snapshots"


def product_sales_as_of(tables: ShopTables, dates: Collection[date]) -> DataFrame:
    """Compute Gold per ``as_of`` date from rows changed before it, regardless of ingestion time."""
    dates = sorted(set(dates))
    orders_df, items_df, products_df = (
        _with_date_index_ranges(tables.history(table), table, dates)
        for table in (ORDERS, ORDER_ITEMS, PRODUCTS)
    )
    delivered_range = (
        col(bound).alias(f"delivered_{bound}") for bound in ("first", "last")
    )
    delivered_df = delivered_items(orders_df, items_df, *delivered_range)
    totals_df = (
        delivered_df.groupBy(
            "product_id",
            greatest("first", "delivered_first").alias("first"),
            least("last", "delivered_last").alias("last"),
        )
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
        .where(col("first") <= col("last"))
        .withColumn("number", _explode_date_indexes())
        .groupBy("product_id", "number")
        .agg(
            F.sum("units").alias("total_units_sold"),
            to_money(F.sum("revenue"), 20).alias("total_revenue"),
        )
    )
    product_names_df = products_df.select(
        "product_id", "name", _explode_date_indexes().alias("number")
    )
    return totals_df.join(product_names_df, ["product_id", "number"]).select(
        get(lit(dates), "number").alias("as_of"),
        "product_id",
        "name",
        "total_units_sold",
        "total_revenue",
    )


def backfill_gold(gold: Store, tables: ShopTables, dates: Collection[date]) -> None:
    """Publish one snapshot per date, leaving snapshots for other dates unchanged."""
    snapshots_df = product_sales_as_of(tables, dates).withColumn(
        "snapshot", col("as_of")
    )
    with gold.draft() as transaction:
        transaction.put_parts(
            GOLD_SNAPSHOTS, snapshots_df, "snapshot", [day.isoformat() for day in dates]
        )


def _with_date_index_ranges(
    history_df: DataFrame, table: Table, dates: Sequence[date]
) -> DataFrame:
    """Return rows current on any of ``dates``, with their ``first`` and ``last`` date indexes."""
    changed_on = col("changed_on")
    visible_df = (
        history_df.withColumn("changed_on", utc_date(table.change_time))
        .where(changed_on < dates[-1])
        .withColumn("first", sum((changed_on >= day).cast("int") for day in dates))
    )
    # Each window partition has at most one row per date.
    date_window = Window.partitionBy(table.key).orderBy("first")
    next_start_index = lead("first", default=len(dates)).over(date_window)
    return current_rows(visible_df, table, within=["first"]).withColumn(
        "last", next_start_index - 1
    )


def _explode_date_indexes() -> Column:
    return explode(sequence("first", "last"))
