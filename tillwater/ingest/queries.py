"""Ingestion jobs that run on an export. Each writes to a temporary lake and returns the result."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from tillwater.functions.times import EPOCH, batch_label
from tillwater.ingest.foreign_files import ingest_files
from tillwater.ingest.recovery import late_rows, recover_late_rows, repair_cursors
from tillwater.ingest.upkeep import build_batch_manifest, compact
from tillwater.model.shop import ORDER_ITEMS, ORDERS, PAYMENTS, SHIPPING, SILVER_TABLES
from tillwater.model.spec import LANDED_AT
from tillwater.operators.frames import literal_frame, union_all
from tillwater.operators.joins import lookup, mark_present
from tillwater.sources.export import EXPORT_TIME, EXTRACTABLE_TABLES, Export
from tillwater.sources.lake import Lake, open_tables
from tillwater.sources.store import Store

# Cursor column for each table. write_requests has no declared schema.
CHANGE_TIME_COLUMNS = {
    "payments": "payment_date",
    "shipping": "delivered_at",
    "suppliers": "updated_at",
    "write_requests": "issued_at",
}

_EXTRACTABLE_NAMES = [table.name for table in EXTRACTABLE_TABLES]
_LANDED_ROW_SCHEMA = (
    "table_name string, run_number int, row_id bigint, changed_at timestamp"
)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source orders that are older than the cursor and missing from Bronze."""
    export = Export(spark, folder)
    cursor = Lake.temporary(spark).adopt_cursors(export).cursors.position(ORDERS)
    return late_rows(export.scan(ORDERS), export.history(ORDERS), ORDERS, cursor)


def recover_late_orders(
    spark: SparkSession, folder: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Land late-arriving orders and report whether each is new, with its item count in Bronze."""
    export = Export(spark, folder)
    lake = Lake.temporary(spark).adopt_cursors(export).adopt_history(export, [ORDERS])
    batch = recover_late_rows(lake, ORDERS, export.scan(ORDERS), run_time)
    empty_orders = literal_frame(spark, [], ORDERS.schema)
    recovered = lake.bronze.read(ORDERS, batch.name) if batch else empty_orders
    item_counts = (
        lookup(export.history(ORDER_ITEMS), recovered, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(count_distinct("order_item_id").alias("items"))
    )
    return (
        mark_present(recovered, export.history(ORDERS), "order_id", "known")
        .join(item_counts, "order_id", "left")
        .select(
            "order_id",
            when(col("known"), "missed_update").otherwise("never_landed").alias("kind"),
            "order_status",
            "total_amount",
            "updated_at",
            zeroifnull("items").alias("items_in_bronze"),
        )
    )


def repair_watermarks(
    spark: SparkSession,
    folder: str,
    run_time: datetime = EXPORT_TIME + timedelta(hours=6),
) -> DataFrame:
    """Reset the cursors to match Bronze and return the state table with their previous values."""
    export = Export(spark, folder)
    lake = (
        Lake.temporary(spark).adopt_cursors(export).adopt_history(export, SILVER_TABLES)
    )
    repair_cursors(lake, SILVER_TABLES, run_time)
    previous = export.cursors().withColumnRenamed("watermark_value", "previous_value")
    return lake.cursors.read().join(previous.drop("last_run"), "table_name", "left")


def watermark_get(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source table's cursor (the Unix epoch if unset) and its pending row count."""
    export = Export(spark, folder)
    cursors = (
        Lake.temporary(spark).adopt_cursors(export).cursors.get(_EXTRACTABLE_NAMES)
    )
    positions = {table: cursors[table.name].position for table in EXTRACTABLE_TABLES}
    return union_all(
        export.scan(table)
        .where(col(table.change_time) >= position)
        .select(
            lit(table.name).alias("table_name"),
            lit(position).alias("watermark_value"),
            lit(position == EPOCH).alias("first_run"),
            count("*").alias("rows_due"),
        )
        for table, position in positions.items()
    )


def max_change_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source table's latest change time, which becomes its next cursor position."""
    export = Export(spark, folder)
    return union_all(
        export.scan(table).select(
            lit(table.name).alias("table_name"),
            F.max(table.change_time).alias("max_updated_at"),
        )
        for table in EXTRACTABLE_TABLES
    )


def sort_by_change_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sort source orders by ascending change time, for consumers that replay changes in order."""
    return Export(spark, folder).scan(ORDERS).orderBy(ORDERS.change_time, ORDERS.key)


def bronze_append(
    spark: SparkSession, folder: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Land all payments as one Bronze batch and read it back."""
    bronze = Lake.temporary(spark).bronze
    bronze.append(PAYMENTS, "full-load", Export(spark, folder).scan(PAYMENTS), run_time)
    return bronze.read(PAYMENTS)


def file_ingest(
    spark: SparkSession, folder: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Ingest the exported shipping file into Bronze and read it back."""
    bronze = Lake.temporary(spark).bronze
    ingest_files(bronze, SHIPPING, Export(spark, folder).copy_path(SHIPPING), run_time)
    return bronze.read(SHIPPING)


def parquet_scan(spark: SparkSession, location: str) -> DataFrame:
    """Read all Bronze order items with the declared schema."""
    return open_tables(spark, location).history(ORDER_ITEMS)


def batch_labels(spark: SparkSession, location: str) -> DataFrame:
    """Return the label of every Bronze batch."""
    tables = open_tables(spark, location)
    batches = union_all(
        tables.history(table).select(lit(table.name).alias("table_name"), LANDED_AT)
        for table in SILVER_TABLES
    )
    return batches.distinct().withColumn(
        "batch_label", batch_label(col("table_name"), LANDED_AT)
    )


def bronze_batch_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return each Bronze batch's change time range and its total, replayed and late row counts."""
    tables = open_tables(spark, location)
    return build_batch_manifest(
        {table: tables.history(table) for table in SILVER_TABLES}
    )


def compact_bronze(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate replayed Bronze order items and return the compacted table."""
    history = open_tables(spark, location).history(ORDER_ITEMS)
    return compact(history, ORDER_ITEMS, Store.temporary(spark))
