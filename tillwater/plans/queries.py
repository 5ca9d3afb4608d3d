"""Silver and Gold jobs, plus each Gold stage on its own for tracing a metric to its source rows.

Jobs that write use a temporary lake and return the data read back from it.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillwater.functions.text import first_matching_condition
from tillwater.functions.times import DAY
from tillwater.ingest.first_load import has_history, land_initial_loads
from tillwater.ingest.withdrawal import QuarantineStats
from tillwater.model.shop import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SILVER_TABLES,
    TABLES,
)
from tillwater.model.spec import LANDED_AT, Table
from tillwater.operators.frames import literal_frame, union_all
from tillwater.operators.joins import lookup
from tillwater.operators.ranking import sample_keys
from tillwater.operators.versions import current_rows
from tillwater.plans import gold, repairs
from tillwater.plans.daily import RunReport, run_daily
from tillwater.plans.gold_refresh import diff_gold, refresh_gold
from tillwater.plans.silver import merge_into_silver, rebuild_silver
from tillwater.sources.export import (
    COPIED_TABLES,
    EXPORT_TIME,
    EXTRACTABLE_TABLES,
    Export,
)
from tillwater.sources.lake import Lake, current_tables, open_tables
from tillwater.sources.store import Store

# The column shown next to the primary key for each Silver table in the rebuild output.
DISPLAY_COLUMNS = {
    CUSTOMERS: "city",
    PRODUCTS: "name",
    ORDERS: "order_status",
    ORDER_ITEMS: "quantity",
}

LOAD_BOUNDARIES = (datetime(2025, 4, 1, tzinfo=UTC), datetime(2025, 6, 1, tzinfo=UTC))
LAST_REFRESH = datetime(2025, 6, 15, tzinfo=UTC)
BAD_LOAD_TIME = datetime(2025, 6, 15, tzinfo=UTC)

_TOTALS = ("total_units_sold", "total_revenue")


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the four Silver tables and list every written row with its display column."""
    lake = Lake.temporary(spark).adopt_history(Export(spark, folder), SILVER_TABLES)
    rebuild_silver(lake)
    silver = lake.silver.snapshot()
    return union_all(
        silver.read(table.name).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            table.change_time,
            LANDED_AT,
            col(display_column).cast("string").alias("shown_value"),
        )
        for table, display_column in DISPLAY_COLUMNS.items()
    )


def bootstrap_lake(
    spark: SparkSession,
    folder: str,
    run_time: datetime = EXPORT_TIME,
    lake_root: str | None = None,
) -> DataFrame:
    """Fully load tables with no history, build all ten Silver tables and report on each."""
    export = Export(spark, folder)
    lake = _init_lake_from_export(export, lake_root)
    old_cursors = _read_watermarks(lake, "old_cursor")
    statuses = {
        n: ("kept" if has_history(lake, t) else "empty", 0) for n, t in TABLES.items()
    }
    batches = repairs.bootstrap(lake, export, run_time)
    statuses |= {name: ("loaded", batch.row_count) for name, batch in batches.items()}
    silver = lake.silver.snapshot()
    silver_stats = (
        union_all(
            silver.read(n).select(lit(n).alias("table_name"), "updated_at")
            for n in TABLES
        )
        .groupBy("table_name")
        .agg(
            count("*").alias("silver_rows"), F.min("updated_at").alias("oldest_change")
        )
    )
    status_rows = ((name, *status) for name, status in statuses.items())
    return (
        literal_frame(
            spark, status_rows, "table_name string, status string, rows_landed bigint"
        )
        .join(old_cursors, "table_name", "left")
        .join(_read_watermarks(lake, "new_cursor"), "table_name", "left")
        .join(silver_stats, "table_name", "left")
        .fillna({"silver_rows": 0})
    )


def apply_hard_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove orders deleted at the source, and their items, from Silver and Gold.

    Returns every removed Silver row and the outcome for each Gold row.
    """
    export = Export(spark, folder)
    lake = Lake.temporary(spark).adopt_history(export, gold.GOLD_INPUTS)
    rebuild_silver(lake, gold.GOLD_INPUTS)
    gold.rebuild_gold(lake)
    before = _read_layers(lake, [ORDERS, ORDER_ITEMS])
    repairs.remove_deleted_orders(lake, export.order_keys())
    change_type = col("change_type")
    return (
        _diff_tables(before, _read_layers(lake, [ORDERS, ORDER_ITEMS]))
        .where(
            (change_type == "removed") | (col("table_name") == gold.PRODUCT_PERFORMANCE)
        )
        .select("table_name", "row_id", change_type.alias("outcome"), *_TOTALS)
    )


def roll_back_bad_batches(
    spark: SparkSession,
    folder: str,
    start: datetime = BAD_LOAD_TIME,
    end: datetime = BAD_LOAD_TIME + DAY,
    run_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Roll back the data that landed in ``[start, end)`` and return the rows that changed."""
    lake = _init_lake_from_export(Export(spark, folder))
    rebuild_silver(lake)
    gold.rebuild_gold(lake)
    before = _read_layers(lake, SILVER_TABLES)
    stats = repairs.roll_back_load(lake, SILVER_TABLES, start, end, run_time)
    after = _read_layers(lake, SILVER_TABLES)
    diff = _diff_tables(
        _filter_affected_rows(before, stats), _filter_affected_rows(after, stats)
    )
    changes = diff.where(col("change_type") != "kept")
    return lookup(
        changes, _read_watermarks(lake, "new_cursor"), "table_name", "left"
    ).select(
        "table_name",
        "row_id",
        "change_type",
        "updated_at",
        LANDED_AT,
        *_TOTALS,
        "new_cursor"
    )


def latest_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest Bronze row for each order."""
    return current_rows(open_tables(spark, location).history(ORDERS), ORDERS)


def merge_silver_customers(
    spark: SparkSession,
    location: str,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
    load_numbers: Sequence[int] = (1, 2, 3, 2),
) -> DataFrame:
    """Merge loads into Silver customers in sequence, recording which load inserted each customer.

    ``boundaries`` split Bronze by landing time into loads numbered from 1. A load may be replayed.
    """
    history = open_tables(spark, location).history(CUSTOMERS)
    store = Store.temporary(spark)
    for load_number in load_numbers:
        batch_df = history.withColumn("first_load", lit(load_number))
        if load_number > 1:
            batch_df = batch_df.where(col(LANDED_AT) >= boundaries[load_number - 2])
        if load_number <= len(boundaries):
            batch_df = batch_df.where(col(LANDED_AT) < boundaries[load_number - 1])
        with store.draft() as draft:
            merge_into_silver(draft, CUSTOMERS, batch_df, set_on_insert=["first_load"])
    return store.read(CUSTOMERS.name)


def product_performance(spark: SparkSession, location: str) -> DataFrame:
    """Publish units sold and revenue per product for delivered orders and return the Gold table."""
    store = Store.temporary(spark)
    gold.publish_product_performance(store, *_gold_inputs(spark, location))
    return store.read(gold.PRODUCT_PERFORMANCE)


def refresh_gold_incrementally(
    spark: SparkSession, location: str, last_refresh: datetime = LAST_REFRESH
) -> DataFrame:
    """Build Gold as of the last refresh, apply the rows landed since, and return the diff."""
    tables = open_tables(spark, location)
    store = Store.temporary(spark)
    snapshots = []
    for in_batch in (col(LANDED_AT) < last_refresh, col(LANDED_AT) >= last_refresh):
        with store.draft() as draft:
            refresh_gold(
                draft, {t: tables.history(t).where(in_batch) for t in gold.GOLD_INPUTS}
            )
        snapshots.append(store.read(gold.PRODUCT_PERFORMANCE))
    return diff_gold(*snapshots)


def top_products(
    spark: SparkSession, location: str, limit: int = gold.PREVIEW_ROWS
) -> DataFrame:
    """Return the products with the highest revenue from delivered orders."""
    return gold.best_sellers(gold.product_sales(*_gold_inputs(spark, location)), limit)


def row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return row counts for Gold's three inputs and the number of delivered orders."""
    return gold.input_counts(*_gold_inputs(spark, location))


def item_measures(spark: SparkSession, location: str) -> DataFrame:
    """Select the keys and measures that Gold needs from the current order items."""
    return (
        open_tables(spark, location)
        .current(ORDER_ITEMS)
        .drop("unit_price", "created_at", "updated_at")
        .withColumnsRenamed({"quantity": "units", "total_price": "revenue"})
    )


def delivered_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return delivered orders, the only ones that count as sales."""
    return open_tables(spark, location).current(ORDERS).where(gold.is_delivered())


def delivered_items(spark: SparkSession, location: str) -> DataFrame:
    """Return the items of delivered orders."""
    orders, items, _ = _gold_inputs(spark, location)
    return gold.delivered_items(orders, items).select(ORDER_ITEMS.columns)


def product_totals(spark: SparkSession, location: str) -> DataFrame:
    """Sum delivered units and revenue by product id, including ids with no matching product."""
    return gold.product_totals(delivered_items(spark, location))


def product_sales(spark: SparkSession, location: str) -> DataFrame:
    """Compute sales totals for known products, with their current names, without publishing."""
    return gold.product_sales(*_gold_inputs(spark, location))


def sort_by_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Sort product sales by descending revenue, breaking ties by product id."""
    return product_sales(spark, location).orderBy(gold.revenue_sort_order())


def sample_products(
    spark: SparkSession, location: str, size: int = 30, seed: int = 42
) -> DataFrame:
    """Sample products for a stock count deterministically, so an auditor can reproduce it."""
    history = open_tables(spark, location).history(PRODUCTS)
    sampled_df = history.join(
        sample_keys(history, PRODUCTS.key, size, seed), PRODUCTS.key
    )
    return current_rows(sampled_df, PRODUCTS).select(
        "draw_number", "product_id", "sku", "draw"
    )


def sample_orders(
    spark: SparkSession, location: str, size: int = 30, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of order ids for a spot check."""
    return sample_keys(
        open_tables(spark, location).history(ORDERS), ORDERS.key, size, seed
    )


def _gold_inputs(spark: SparkSession, location: str) -> list[DataFrame]:
    return current_tables(spark, location, *gold.GOLD_INPUTS)


def _init_lake_from_export(export: Export, root: str | None = None) -> Lake:
    lake = Lake(export.spark, root) if root else Lake.temporary(export.spark)
    return lake.adopt_cursors(export).adopt_history(export, SILVER_TABLES)


def _read_layers(lake: Lake, tables: Sequence[Table]) -> dict[str, DataFrame]:
    """Read the current state of the given Silver tables and Gold, keyed by table name."""
    silver = {table.name: lake.silver.read(table.name) for table in tables}
    return silver | {gold.PRODUCT_PERFORMANCE: lake.gold.read(gold.PRODUCT_PERFORMANCE)}


def _filter_affected_rows(
    layers: dict[str, DataFrame], stats_by_table: dict[Table, QuarantineStats]
) -> dict[str, DataFrame]:
    """Filter the Silver tables in ``layers`` to the rows that a rollback could have changed.

    Ids outside the quarantined range keep their history, so their rows are unchanged. Null ids
    fall in no range and are always included.
    """

    def prune(table: Table, stats: QuarantineStats) -> DataFrame:
        key = col(table.key)
        in_range = key.between(stats.least_id, stats.greatest_id)
        return layers[table.name].where(in_range | key.isNull())

    return layers | {
        table.name: prune(table, stats) for table, stats in stats_by_table.items()
    }


def _diff_tables(
    before: dict[str, DataFrame], after: dict[str, DataFrame]
) -> DataFrame:
    """Return each row's ``change_type`` and new values, joining each table on its first column."""
    old, new = col("old"), col("new")
    conditions = {"added": old.isNull(), "removed": new.isNull(), "changed": old != new}

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(df[0].alias("row_id"), struct("*").alias(alias))

    changes = (
        to_keyed_struct(before[name], "old")
        .join(to_keyed_struct(after[name], "new"), "row_id", "full")
        .withColumns(
            {
                "table_name": lit(name),
                "change_type": first_matching_condition(conditions, "kept"),
            }
        )
        .select("table_name", "row_id", "change_type", "new.*")
        for name in before
    )
    return union_all(changes, fill_missing=True)


def _read_watermarks(lake: Lake, alias: str) -> DataFrame:
    return lake.cursors.read().select("table_name", col("watermark_value").alias(alias))
