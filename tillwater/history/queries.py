"""History jobs that run on a lake or an export. Jobs that write output use a temporary store."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwater.history import backfill, dimensions, erasure, orders
from tillwater.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillwater.model.spec import LANDED_AT
from tillwater.operators.frames import union_all
from tillwater.operators.joins import mark_present
from tillwater.operators.versions import current_rows
from tillwater.sources.lake import open_tables
from tillwater.sources.store import Store

LAST_FEED_TIME = datetime(2025, 6, 1, tzinfo=UTC)
MONTH_STARTS = tuple(date(2025, month, 1) for month in range(2, 8))


def customer_address_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's address history as SCD Type 2 rows with validity ranges."""
    return dimensions.build_address_scd2(
        open_tables(spark, location).history(CUSTOMERS)
    )


def price_at_order_time(spark: SparkSession, location: str) -> DataFrame:
    """Return every order item with its list price at order time and the markdown applied."""
    tables = open_tables(spark, location)
    return dimensions.items_with_list_price(
        tables.current(ORDER_ITEMS), tables.history(PRODUCTS)
    )


def order_change_feed(
    spark: SparkSession, location: str, since: datetime = LAST_FEED_TIME
) -> DataFrame:
    """Return the net changes to Silver orders from batches landed at or after ``since``."""
    history = open_tables(spark, location).history(ORDERS)
    is_new = col(LANDED_AT) >= since
    return orders.net_changes(
        *(current_rows(history.where(c), ORDERS) for c in (~is_new, is_new))
    )


def order_status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Return order status transitions and the time spent in each status."""
    return orders.status_transitions(open_tables(spark, location).history(ORDERS))


def daily_order_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return the end-of-day order count and value for each status."""
    return orders.daily_backlog(open_tables(spark, location).history(ORDERS))


def backfill_gold_snapshots(
    spark: SparkSession, location: str, dates: Collection[date] = MONTH_STARTS
) -> DataFrame:
    """Publish a Gold snapshot as of the start of each date and return all snapshots."""
    store = Store.temporary(spark)
    backfill.backfill_gold(store, open_tables(spark, location), dates)
    return store.read(backfill.GOLD_SNAPSHOTS)


def erase_deleted_customers(spark: SparkSession, location: str) -> DataFrame:
    """Write Bronze with deleted customers' PII erased and report each row's resulting value."""
    tables = open_tables(spark, location)
    redacted_store = erasure.erase_deleted_customer_pii(
        Store.temporary(spark), tables.history(CUSTOMERS), tables.history(ORDERS)
    )
    rows = union_all(
        redacted_store.read(table.name).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            LANDED_AT,
            "customer_id",
            col(pii_column).alias("personal_text"),
        )
        for table, pii_column in ((CUSTOMERS, "email"), (ORDERS, "shipping_address"))
    )
    row_counts = rows.groupBy(rows.columns).agg(count("*").alias("copies"))
    deleted_ids = erasure.get_deleted_customer_ids(redacted_store.read(CUSTOMERS.name))
    flagged_rows = mark_present(row_counts, deleted_ids, "customer_id", "erased")
    return flagged_rows.select(*rows.columns, "erased", "copies")
