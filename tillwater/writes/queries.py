"""Write jobs that process the pending statements of an export.

Jobs that modify tables publish them to a temporary store; the export itself is never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from tillwater.functions.money import line_total, order_tax
from tillwater.functions.text import to_single_line
from tillwater.functions.times import shift
from tillwater.model.requests import (
    CHECKOUT_KINDS,
    DELETES,
    NEW_CUSTOMER,
    NEW_ITEM,
    NEW_ORDER,
    NEW_REVIEW,
    NEW_SHIPMENT,
    STATUS_UPDATE,
)
from tillwater.model.shop import (
    CATEGORIES,
    CUSTOMERS,
    INVENTORY,
    LARGE_MONEY,
    MONEY,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SUPPLIERS,
)
from tillwater.model.spec import Table
from tillwater.operators.changes import (
    CHANGES_APPLIED,
    OUTCOME,
    greatest_id,
    insert_if_absent,
)
from tillwater.operators.frames import union_all
from tillwater.operators.joins import mark_present
from tillwater.sources.export import EXPORT_TIME, Export
from tillwater.sources.store import Store
from tillwater.writes import checkout, deletes, input_checks, inserts, seeds, updates
from tillwater.writes.log import apply_log
from tillwater.writes.statements import NEW_ID, is_kind, new_id, read_statements, valid


def apply_write_log(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending statements with constraints and transactions, and return their outcomes."""
    export = Export(spark, folder)
    return apply_log(Store.temporary(spark), export.write_requests(), export.stored)


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing values in the required inputs of incoming rows."""
    return input_checks.find_missing_inputs(Export(spark, folder).write_requests())


def check_type_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Find text inputs that violate their column's type or length limit."""
    return input_checks.find_type_violations(Export(spark, folder).write_requests())


def seed_reference_tables(
    spark: SparkSession, folder: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Seed categories and suppliers, and return their rows with each table's next id.

    The seed rows are loaded twice to exercise idempotency.
    """
    store = _create_temp_store(Export(spark, folder), CATEGORIES)
    initial = store.snapshot()
    for _ in range(2):
        seeds.load_seed_rows(store, now)

    def build_table_report(table: Table) -> DataFrame:
        df = store.read(table.name)
        return (
            mark_present(
                df, initial.read_or_empty(table.name, table.schema), table.key, "old"
            )
            .withColumnsRenamed({table.key: "row_id", "company_name": "name"})
            .withColumn("table_name", lit(table.name))
            .withColumn("next_id", greatest_id(df, table.key) + 1)
        )

    return union_all(
        [build_table_report(CATEGORIES), build_table_report(SUPPLIERS)],
        fill_missing=True,
    ).select(
        "table_name",
        "row_id",
        "name",
        "parent_id",
        (~col("old")).alias("inserted"),
        "next_id",
    )


def count_seed_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count the products that reference each seed category and supplier."""
    products = Export(spark, folder).current(PRODUCTS)
    return union_all(
        seed_rows.withColumnRenamed("company_name", "name")
        .join(products.groupBy(table.key).count(), table.key, "left")
        .select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            "name",
            zeroifnull("count").alias("products"),
        )
        for table, seed_rows in seeds.build_seed_rows(spark, EXPORT_TIME).items()
    )


def build_initial_inventory(
    spark: SparkSession, folder: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Build an inventory row with default values for each product that has none."""
    export = Export(spark, folder)
    return seeds.opening_stock(export.history(PRODUCTS), export.scan(INVENTORY), now)


def insert_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Register new customers and return the outcome of each request."""
    export = Export(spark, folder)
    outcomes = inserts.register_customers(
        Store.temporary(spark), export.stored(CUSTOMERS), export.write_requests()
    )
    return outcomes.select(
        "write_id", "email", OUTCOME, col(NEW_ID).alias("customer_id")
    )


def preview_customer_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run registration: return all customers plus the first valid request per new email."""
    export = Export(spark, folder)
    customers = export.stored(CUSTOMERS)
    statements = inserts.prepare_insert_statements(
        export.write_requests(), NEW_CUSTOMER, customers
    )
    candidates = inserts.build_insert_rows(valid(statements), NEW_CUSTOMER)
    return insert_if_absent(customers, candidates, "email", sequence=CUSTOMERS.key)


def parse_incoming_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid review statements, conformed to the reviews table schema."""
    export = Export(spark, folder)
    reviews = export.scan(REVIEWS)
    statements = inserts.prepare_insert_statements(
        export.write_requests(), NEW_REVIEW, reviews
    )
    return inserts.build_insert_rows(valid(statements), NEW_REVIEW)


def insert_new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the product feed and return the inserted products, typed and with defaults applied."""
    export = Export(spark, folder)
    store = Store.temporary(spark)
    products = export.stored(PRODUCTS)
    categories = export.stored(CATEGORIES)
    outcomes = inserts.load_products(
        store, products, categories, export.write_requests()
    )
    issued_at = col("issued_at")
    return (
        valid(outcomes)
        .withColumns(
            {
                "product_id": col(NEW_ID),
                "created_at": issued_at,
                "updated_at": issued_at,
            }
        )
        .select(
            "write_id",
            *(column for column in PRODUCTS.columns if column != "deleted_at")
        )
    )


def upsert_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stock updates and return the resulting inventory with each row's outcome."""
    export = Export(spark, folder)
    store = _create_temp_store(export, INVENTORY)
    updates.apply_stock_updates(
        store, export.history(PRODUCTS), export.write_requests()
    )
    other_columns = (column for column in INVENTORY.columns if column != "product_id")
    return updates.with_audit(store, INVENTORY).select(
        "product_id", *other_columns, OUTCOME
    )


def preview_stock_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the stock updates: return the inventory rows they would insert or overwrite."""
    export = Export(spark, folder)
    inventory = export.scan(INVENTORY)
    requests = export.write_requests()
    merged = updates.with_stock_updates(
        inventory,
        valid(updates.read_stock_statements(requests, export.history(PRODUCTS))),
        new_id(INVENTORY, inventory, requests),
    )
    return merged.where(col(OUTCOME) != "kept").select(*INVENTORY.columns, OUTCOME)


def update_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the status updates and return the resulting orders with their update counts."""
    export = Export(spark, folder)
    store = _create_temp_store(export, ORDERS)
    updates.apply_status_updates(store, export.write_requests())
    update_count = col(CHANGES_APPLIED).alias("updates_applied")
    return updates.with_audit(store, ORDERS).select(*ORDERS.columns, update_count)


def preview_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the status updates: return every order's resulting state and outcome."""
    export = Export(spark, folder)
    statements = valid(read_statements(export.write_requests(), STATUS_UPDATE))
    updated = updates.with_status_updates(export.scan(ORDERS), statements)
    return updated.select(*ORDERS.columns, OUTCOME)


def get_orders_to_reextract(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that would be re-extracted because a status update sets ``updated_at``."""
    updated = preview_status_updates(spark, folder).where(col(OUTCOME) == "updated")
    return updated.select("order_id", "updated_at")


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every checkout statement, valid or not, a serial id and the id of its new order."""
    export = Export(spark, folder)
    header_columns = ["write_id", "txn_id", "table_name"]
    statements = (
        export.write_requests()
        .where(is_kind(*CHECKOUT_KINDS))
        .select(header_columns)
        .distinct()
    )
    tables = [kind.table for kind in CHECKOUT_KINDS]
    max_ids = {table: greatest_id(export.known(table), table.key) for table in tables}
    numbered = checkout.with_serial_ids(statements, max_ids)
    return checkout.with_order_ids(numbered).select(*header_columns, NEW_ID, "order_id")


def price_new_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each well-formed checkout's line count, total, discount, tax and one-line address."""
    return checkout.price_checkouts(Export(spark, folder).write_requests())


def calculate_line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate the total of each valid incoming order line, or null on decimal overflow."""
    items = valid(read_statements(Export(spark, folder).write_requests(), NEW_ITEM))
    total = line_total(col("quantity"), col("unit_price")).try_cast(MONEY)
    return items.select(
        "write_id", "txn_id", "quantity", "unit_price", total.alias("total_price")
    )


def calculate_order_taxes(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate the tax due on each stored order."""
    tax = order_tax(col("total_amount"), col("discount_amount")).cast(LARGE_MONEY)
    orders = Export(spark, folder).scan(ORDERS)
    return orders.select(
        "order_id", "total_amount", "discount_amount", tax.alias("tax_due")
    )


def flatten_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Format the shipping address of each valid incoming order as a single line."""
    orders = valid(read_statements(Export(spark, folder).write_requests(), NEW_ORDER))
    address = to_single_line("shipping_address").alias("shipping_address")
    return orders.select("write_id", "txn_id", address)


def schedule_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the delivery time of each valid incoming shipment."""
    shipments = valid(
        read_statements(Export(spark, folder).write_requests(), NEW_SHIPMENT)
    )
    eta = checkout.estimated_delivery().alias("estimated_delivery")
    return shipments.select(
        "write_id", "txn_id", "carrier", "shipped_at", "transit_days", eta
    )


def calculate_delivery_windows(
    spark: SparkSession, folder: str, slack_hours: int = 6
) -> DataFrame:
    """Calculate each incoming shipment's delivery window: its ETA plus or minus ``slack_hours``."""
    transit_days = col("transit_days")
    return schedule_deliveries(spark, folder).select(
        "write_id",
        shift("shipped_at", transit_days, -slack_hours).alias("earliest_at"),
        shift("shipped_at", transit_days, slack_hours).alias("latest_at"),
    )


def accept_orders_atomically(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each checkout atomically and return the outcomes."""
    export = Export(spark, folder)
    store = Store.temporary(spark)
    return checkout.accept_checkouts(store, export.write_requests(), export.known)


def delete_restrict(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each requested delete is allowed or blocked by referencing rows."""
    export = Export(spark, folder)
    return union_all(
        deletes.validate_delete_requests(
            table, export.write_requests(), export.stored
        ).select(
            "write_id",
            lit(table.name).alias("table_name"),
            col(table.key).alias("target_id"),
            OUTCOME,
            "blocking_rows",
        )
        for table in DELETES
    )


def delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete orders and products, cascading to items and inventory, and return the deleted rows."""
    export = Export(spark, folder)
    store = Store.temporary(spark)
    deletes.apply_deletes(
        store, [ORDERS, PRODUCTS], export.write_requests(), export.stored
    )
    return store.read(deletes.REMOVED)


def delete_set_null(spark: SparkSession, folder: str) -> DataFrame:
    """Delete unused categories, null their children's ``parent_id``, and return those remaining."""
    export = Export(spark, folder)
    store = Store.temporary(spark)
    deletes.apply_deletes(store, [CATEGORIES], export.write_requests(), export.stored)
    published = store.read(CATEGORIES.name)
    old_parents = export.scan(CATEGORIES).select(
        "category_id", col("parent_id").alias("old_parent")
    )
    is_detached = (~col("parent_id").eqNullSafe(col("old_parent"))).alias("detached")
    return published.join(old_parents, "category_id").select(
        "category_id", "name", "parent_id", "updated_at", is_detached
    )


def _create_temp_store(export: Export, table: Table) -> Store:
    """Create a temporary store initialized with the export's copy of ``table``."""
    return Store.temporary(export.spark).adopt(
        table.name, export.copy_path(table), table.schema
    )
