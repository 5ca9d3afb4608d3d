"""Data quality queries over an export. Those that take a ``location`` also accept a lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tillwater.model.requests import STATUS_UPDATE
from tillwater.model.shop import (
    CATEGORIES,
    EXTRACTED_TABLES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPPING,
    SILVER_TABLES,
)
from tillwater.model.spec import Table
from tillwater.operators.frames import union_all
from tillwater.quality import constraints, reconcile
from tillwater.quality.gate import gate_report, key_counts
from tillwater.quality.profile import profile_columns
from tillwater.quality.quarantine import QUARANTINED_ITEMS, quarantine_items
from tillwater.sources.export import Export
from tillwater.sources.lake import open_tables
from tillwater.sources.store import Store
from tillwater.writes.statements import is_kind

CHECKED_TABLES = (*EXTRACTED_TABLES, CATEGORIES)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality gate on Silver orders, raw Bronze orders and pending status updates."""
    return union_all(
        gate_report(df, ORDERS.key).select(lit(name).alias("candidate"), "*")
        for name, df in _gate_candidates(Export(spark, folder)).items()
    )


def check_key_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count null order ids in each quality gate candidate."""
    return (
        quality_gate(spark, folder)
        .where("rule = 'key_not_null'")
        .drop("rule", "gate_passed")
    )


def check_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate order ids in each quality gate candidate."""
    return (
        quality_gate(spark, folder)
        .where("rule = 'key_unique'")
        .drop("rule", "gate_passed")
    )


def distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact distinct order id count per gate candidate, counting null as one value."""
    return union_all(
        key_counts(df, ORDERS.key).select(lit(name).alias("candidate"), "*")
        for name, df in _gate_candidates(Export(spark, folder)).items()
    )


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls in every required column of the stored tables."""
    return constraints.check_not_null(
        _read_current_tables(spark, location, CHECKED_TABLES)
    )


def check_lengths(spark: SparkSession, location: str) -> DataFrame:
    """Count strings that exceed their column's maximum length."""
    return constraints.check_lengths(
        _read_current_tables(spark, location, CHECKED_TABLES)
    )


def check_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count duplicates in every primary and alternate key."""
    return constraints.check_unique_keys(
        _read_current_tables(spark, location, CHECKED_TABLES)
    )


def check_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Count out-of-range monetary amounts, stock levels, quantities and ratings."""
    return constraints.check_ranges(
        _read_current_tables(spark, location, CHECKED_TABLES)
    )


def check_allowed_values(spark: SparkSession, location: str) -> DataFrame:
    """Check order, payment and shipping codes against their allowed values."""
    return constraints.check_allowed_values(
        _read_current_tables(spark, location, (ORDERS, PAYMENTS, SHIPPING))
    )


def check_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count orphan rows for every foreign key between the tables."""
    return constraints.check_foreign_keys(
        _read_current_tables(spark, location, CHECKED_TABLES)
    )


def untracked_shipments(spark: SparkSession, location: str) -> DataFrame:
    """Return shipments with a null tracking number."""
    return (
        open_tables(spark, location).current(SHIPPING).where(isnull("tracking_number"))
    )


def profile_silver_columns(spark: SparkSession, location: str) -> DataFrame:
    """Profile nulls, distinct values and string length per column of the four Silver tables."""
    # An export is deduplicated by id on read, whereas a lake's stored Silver might be corrupt.
    assume_unique_ids = isinstance(open_tables(spark, location), Export)
    return profile_columns(
        _read_current_tables(spark, location, SILVER_TABLES), assume_unique_ids
    )


def quarantine_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Validate the current order items and return the quarantined ones with failure reasons."""
    tables = open_tables(spark, location)
    snapshot = quarantine_items(
        Store.temporary(spark),
        tables.current(ORDER_ITEMS),
        tables.history(ORDERS),
        tables.history(PRODUCTS),
    )
    return snapshot.read(QUARANTINED_ITEMS).drop("created_at", "updated_at")


def order_totals(spark: SparkSession, location: str) -> DataFrame:
    """Compute each order's total from its items."""
    return reconcile.order_totals(open_tables(spark, location).current(ORDER_ITEMS))


def reconcile_order_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return orders whose stored total or tax does not match their items and the tax rule."""
    tables = open_tables(spark, location)
    return reconcile.totals_against_items(
        tables.current(ORDERS), tables.current(ORDER_ITEMS)
    )


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that are unpaid, underpaid, overpaid or still owed a refund."""
    export = Export(spark, folder)
    return reconcile.payments_against_orders(export.scan(ORDERS), export.scan(PAYMENTS))


def reconcile_source_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that differ between the source database and the lake."""
    export = Export(spark, folder)
    return reconcile.source_against_lake(
        export.scan(ORDERS), export.current(ORDERS), ORDERS
    )


def _read_current_tables(
    spark: SparkSession, location: str, tables: Sequence[Table]
) -> constraints.Tables:
    source = open_tables(spark, location)
    return {table: source.current(table) for table in tables}


def _gate_candidates(export: Export) -> dict[str, DataFrame]:
    return {
        "silver": export.current(ORDERS),
        "bronze": export.history(ORDERS),
        "updates": export.write_requests().where(is_kind(STATUS_UPDATE)),
    }
