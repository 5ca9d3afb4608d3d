"""Checkouts: the order, items, payments and shipment that one transaction inserts together."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
)

from tillwater.functions.money import line_total, order_tax
from tillwater.functions.text import first_matching_condition, to_single_line
from tillwater.functions.times import shift
from tillwater.model.requests import (
    CHECKOUT_KINDS,
    NEW_ITEM,
    NEW_ORDER,
    NEW_PAYMENT,
    NEW_SHIPMENT,
    REQUEST_SCHEMA,
    RequestKind,
)
from tillwater.model.shop import (
    CUSTOMERS,
    LARGE_MONEY,
    MONEY,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPPING,
)
from tillwater.model.spec import Table
from tillwater.operators.changes import OUTCOME
from tillwater.operators.frames import union_all
from tillwater.operators.joins import lookup
from tillwater.operators.ranking import number_rows
from tillwater.scratch import materialize, materialized
from tillwater.sources.store import Store
from tillwater.writes.statements import (
    NEW_ID,
    PROBLEM,
    TableReader,
    is_kind,
    read_statements,
)

QUARANTINE = "quarantined_checkouts"


def estimated_delivery() -> Column:
    """Return a shipment's estimated delivery time. Transit days are 24 hours, weekends included."""
    return shift("shipped_at", days=col("transit_days"))


def summarize_checkouts(statements: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per transaction with ``complete`` and ``valid`` flags and exact amounts.

    ``extra_aggs`` are additional aggregate expressions to compute per transaction.
    """
    amount = line_total(col("quantity"), col("unit_price"))
    return (
        statements.groupBy("txn_id")
        .agg(
            count("*").alias("statements"),
            count_if(is_kind(NEW_ORDER)).alias("order_count"),
            count_if(is_kind(NEW_ITEM)).alias("line_count"),
            (count(PROBLEM) == 0).alias("valid"),
            F.sum(amount).alias("total_amount"),
            F.max("discount_amount").alias("discount_amount"),
            *extra_aggs,
        )
        .withColumns(
            {
                "complete": (col("order_count") == 1) & (col("line_count") > 0),
                "tax_amount": order_tax(col("total_amount"), col("discount_amount")),
            }
        )
    )


def price_checkouts(requests: DataFrame) -> DataFrame:
    """Return the total, tax and one-line address of checkouts whose order and items are all valid.

    Amounts that overflow their column type are null.
    """
    statements = read_statements(requests, NEW_ORDER, NEW_ITEM)
    address = to_single_line(F.max("shipping_address")).alias("shipping_address")
    return (
        summarize_checkouts(statements, address)
        .where(col("complete") & col("valid"))
        .select(
            "txn_id",
            "line_count",
            col("total_amount").try_cast(LARGE_MONEY),
            "discount_amount",
            col("tax_amount").try_cast(MONEY),
            "shipping_address",
        )
    )


def validate_checkouts(statements: DataFrame, read_table: TableReader) -> DataFrame:
    """Return each checkout's statement count and ``outcome``: accepted, or its first failed check.

    Checkouts are validated against existing rows, not against each other.
    """

    def find_violations(
        kind: RequestKind, table: Table, column: str, how: str, flag_column: str
    ) -> DataFrame:
        candidates = statements.where(is_kind(kind) & isnotnull(column))
        violating_rows = lookup(
            candidates, read_table(table).select(column).distinct(), column, how
        )
        return violating_rows.select("txn_id", lit(True).alias(flag_column))

    violations = (
        union_all(
            [
                find_violations(
                    NEW_ORDER, CUSTOMERS, "customer_id", "left_anti", "unknown"
                ),
                find_violations(
                    NEW_ITEM, PRODUCTS, "product_id", "left_anti", "unknown"
                ),
                find_violations(
                    NEW_PAYMENT, PAYMENTS, "transaction_reference", "left_semi", "taken"
                ),
                find_violations(
                    NEW_SHIPMENT, SHIPPING, "tracking_number", "left_semi", "taken"
                ),
            ],
            fill_missing=True,
        )
        .groupBy("txn_id")
        .agg(bool_or("unknown").alias("unknown"), bool_or("taken").alias("taken"))
    )
    outcome = first_matching_condition(
        {
            "incomplete": ~col("complete"),
            "invalid": ~col("valid"),
            "unknown_reference": col("unknown"),
            "duplicate": col("taken"),
            "negative_tax": col("tax_amount") < 0,
        },
        "accepted",
    )
    checkouts = summarize_checkouts(statements).join(violations, "txn_id", "left")
    return checkouts.select("txn_id", "statements", outcome.alias(OUTCOME))


def accept_checkouts(
    store: Store, requests: DataFrame, read_table: TableReader
) -> DataFrame:
    """Publish accepted checkouts in four tables linked by ``txn_id``, and quarantine the rest.

    Each checkout is accepted or quarantined as a whole, and the tables are published atomically.
    Returns the outcomes.
    """
    with materialized(read_statements(requests, *CHECKOUT_KINDS)) as statements:
        outcomes = materialize(validate_checkouts(statements, read_table))
        rejected_txns = outcomes.where(col(OUTCOME) != "accepted").select(
            "txn_id", OUTCOME
        )
        accepted = lookup(statements, rejected_txns, "txn_id", "left_anti")
        tables = {
            kind.table.name: accepted.where(is_kind(kind)).select(
                "txn_id", "write_id", "issued_at", *kind.columns
            )
            for kind in CHECKOUT_KINDS
        }
        rejected = lookup(statements, rejected_txns, "txn_id")
        tables[QUARANTINE] = rejected.select(*REQUEST_SCHEMA.names, OUTCOME, PROBLEM)
        store.publish(tables)
    return outcomes


def with_serial_ids(inserts: DataFrame, last_ids: Mapping[Table, Column]) -> DataFrame:
    """Add ``new_id``, continuing each table's id sequence in statement order without gaps."""
    last_id = coalesce(
        *(
            when(col("table_name") == table.name, table_last_id)
            for table, table_last_id in last_ids.items()
        )
    )
    numbered = number_rows(inserts, ["write_id"], NEW_ID, ["table_name"])
    return numbered.withColumn(NEW_ID, last_id + col(NEW_ID))


def with_order_ids(inserts: DataFrame) -> DataFrame:
    """Set ``order_id`` to ``new_id`` for orders, otherwise to the transaction's first order id."""
    is_order = col("table_name") == ORDERS.name
    first_orders = (
        inserts.where(is_order)
        .groupBy("txn_id")
        .agg(F.min(NEW_ID).alias("first_order_id"))
    )
    order_id = when(is_order, col(NEW_ID)).otherwise(col("first_order_id"))
    joined = lookup(inserts, first_orders, "txn_id", "left")
    return joined.withColumn("order_id", order_id).drop("first_order_id")
