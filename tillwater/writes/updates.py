"""Last-write-wins updates and upserts by key. Every affected row is timestamped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from tillwater.model.requests import STATUS_UPDATE, STOCK_UPDATE
from tillwater.model.shop import INVENTORY, ORDERS
from tillwater.model.spec import Table
from tillwater.operators.changes import (
    CHANGES_APPLIED,
    LAST_CHANGE,
    OUTCOME,
    set_change_time,
    update_by_key,
    upsert,
)
from tillwater.operators.joins import mark_present
from tillwater.sources.store import Snapshot, Store
from tillwater.writes.statements import (
    REJECTED,
    new_id,
    read_statements,
    get_rejected_statements,
    valid,
    with_problem,
)


def apply_stock_updates(
    store: Store, products: DataFrame, requests: DataFrame
) -> Snapshot:
    """Upsert the stock updates into the store's inventory and quarantine rejected statements."""
    inventory = store.read(INVENTORY.name)
    statements = read_stock_statements(requests, products)
    row_id = new_id(INVENTORY, inventory, requests)
    merged = with_stock_updates(inventory, valid(statements), row_id)
    return _publish_with_audit(store, INVENTORY, merged, statements)


def apply_status_updates(store: Store, requests: DataFrame) -> Snapshot:
    """Apply the status updates to the store's orders and quarantine rejected statements."""
    orders = store.read(ORDERS.name)
    statements = read_statements(requests, STATUS_UPDATE)
    return _publish_with_audit(
        store, ORDERS, with_status_updates(orders, valid(statements)), statements
    )


def read_stock_statements(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Parse the stock updates, marking those that reference an unknown product as invalid."""
    statements = mark_present(
        read_statements(requests, STOCK_UPDATE), products, "product_id", "known"
    )
    return with_problem(statements, when(~col("known"), "product_id:unknown"))


def with_stock_updates(
    inventory: DataFrame, updates: DataFrame, row_id: Column, sequence: str = "write_id"
) -> DataFrame:
    """Return the inventory with valid stock updates applied, plus the columns ``upsert`` adds.

    An update overwrites all three stock columns, so any it omits is reset to its default. A
    product with no existing row gets ``row_id``, as evaluated for its last update.
    """
    key, *value_columns = STOCK_UPDATE.columns
    changes = updates.select(
        key, *value_columns, sequence, "issued_at", row_id.alias("row_id")
    )
    merged = set_change_time(
        upsert(inventory, changes, key, sequence, value_columns), "issued_at"
    )
    return merged.withColumn(
        INVENTORY.key, coalesce(INVENTORY.key, f"{LAST_CHANGE}.row_id")
    )


def with_status_updates(
    orders: DataFrame, updates: DataFrame, sequence: str = "write_id"
) -> DataFrame:
    """Return the orders with valid status updates applied, plus the columns ``update_by_key`` adds.

    Any status transition is permitted.
    """
    changes = updates.select(*STATUS_UPDATE.columns, sequence, "issued_at")
    updated = update_by_key(orders, changes, ORDERS.key, sequence, ["order_status"])
    return set_change_time(updated, "issued_at")


def with_audit(store: Store, table: Table) -> DataFrame:
    """Read the stored table with the ``outcome`` and ``changes_applied`` of its last update run."""
    snapshot = store.snapshot()
    joined = snapshot.read(table.name).join(
        snapshot.read(_audit_table_name(table)), table.key, "left"
    )
    return joined.fillna({OUTCOME: "kept", CHANGES_APPLIED: 0})


def _audit_table_name(table: Table) -> str:
    return f"{table.name}_audit"


def _publish_with_audit(
    store: Store, table: Table, merged: DataFrame, statements: DataFrame
) -> Snapshot:
    """Publish the table, an audit of this run's affected rows, and the rejected statements."""
    audit = merged.where(isnotnull(LAST_CHANGE)).select(
        table.key, OUTCOME, CHANGES_APPLIED
    )
    tables = {table.name: merged.select(table.columns), _audit_table_name(table): audit}
    return store.publish(tables | {REJECTED: get_rejected_statements(statements)})
