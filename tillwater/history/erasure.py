"""Erase deleted customers' PII from the full Bronze history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tillwater.model.shop import CUSTOMERS, ORDERS
from tillwater.model.spec import Table
from tillwater.operators.joins import mark_present
from tillwater.operators.versions import current_rows
from tillwater.scratch import materialized
from tillwater.sources.store import Snapshot, Store

ERASED = "ERASED"

# Columns that identify a person. Country and amounts are retained so that totals still reconcile.
PII_COLUMNS = {
    CUSTOMERS: (
        "first_name",
        "last_name",
        "email",
        "phone",
        "city",
        "state",
        "postal_code",
    ),
    ORDERS: ("shipping_address",),
}


def get_deleted_customer_ids(customer_history_df: DataFrame) -> DataFrame:
    """Return the IDs whose current row is soft-deleted. Reactivated customers are excluded."""
    customers_df = current_rows(customer_history_df, CUSTOMERS)
    return customers_df.where(isnotnull("deleted_at")).select("customer_id")


def redact_pii(
    history_df: DataFrame, table: Table, customer_ids_df: DataFrame
) -> DataFrame:
    """Return all rows with the given customers' PII set to null, or ``ERASED`` if non-nullable."""

    def redact_column(name: str) -> Column:
        replacement = ERASED if table[name].required else None
        return when(col("erased"), replacement).otherwise(col(name))

    return (
        mark_present(history_df, customer_ids_df, "customer_id", "erased")
        .withColumns({name: redact_column(name) for name in PII_COLUMNS[table]})
        .select(history_df.columns)
    )


def erase_deleted_customer_pii(
    store: Store, customer_history_df: DataFrame, order_history_df: DataFrame
) -> Snapshot:
    """Publish redacted copies of both histories. Deleting the originals is left to their owner."""
    # Materialize the IDs so Spark knows their size and can avoid shuffling the histories
    # when there are only a few.
    with materialized(get_deleted_customer_ids(customer_history_df)) as deleted_ids_df:
        return store.publish(
            {
                CUSTOMERS.name: redact_pii(
                    customer_history_df, CUSTOMERS, deleted_ids_df
                ),
                ORDERS.name: redact_pii(order_history_df, ORDERS, deleted_ids_df),
            }
        )
