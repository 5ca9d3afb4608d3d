"""Apply a log of mixed statements to all tables, enforcing constraints and transaction semantics.

The result is equivalent to running the transactions serially, ordered by their last statement:

- Each transaction is atomic and sees all previously committed changes.
- Inserting a customer or product with a duplicate email or SKU is a no-op, as is updating or
  deleting a row that does not exist. Such a statement is skipped; it is not an error.
- Any other constraint violation fails the statement and rolls back its transaction.
- Id inputs refer to existing rows, since the application gets new ids only after the log is applied.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from tillwater.functions.money import line_total
from tillwater.functions.text import first_matching_condition, to_single_line
from tillwater.model.requests import (
    CHECKOUT_KINDS,
    DELETES,
    NEW_CUSTOMER,
    NEW_ITEM,
    NEW_ORDER,
    NEW_PAYMENT,
    NEW_PRODUCT,
    NEW_REVIEW,
    NEW_SHIPMENT,
    REQUEST_SCHEMA,
    ROW_KINDS,
    STATUS_UPDATE,
    STOCK_UPDATE,
    RequestKind,
)
from tillwater.model.shop import INVENTORY, LARGE_MONEY, MONEY, ORDERS, children
from tillwater.model.spec import Table
from tillwater.operators.changes import OUTCOME
from tillwater.operators.frames import union_all
from tillwater.operators.joins import lookup
from tillwater.scratch import materialize
from tillwater.sources.store import Store
from tillwater.writes.checkout import estimated_delivery, summarize_checkouts
from tillwater.writes.conflicts import resolve_conflicts
from tillwater.writes.deletes import compute_tables_after_deletes
from tillwater.writes.inserts import build_insert_rows
from tillwater.writes.replay import COMMIT_ORDER
from tillwater.writes.statements import (
    NEW_ID,
    PROBLEM,
    TableReader,
    is_kind,
    new_id,
    parse_statements,
    cast_inputs,
    with_problem,
)
from tillwater.writes.updates import with_status_updates, with_stock_updates

OUTCOMES = "statement_outcomes"

# Text inputs that affect a statement's outcome. The others are cast only when rows are written.
_VALIDATION_INPUTS = (
    "email",
    "sku",
    "transaction_reference",
    "tracking_number",
    "quantity",
    "unit_price",
    "discount_amount",
)


def apply_log(store: Store, requests: DataFrame, read_table: TableReader) -> DataFrame:
    """Apply the log and publish the updated tables together with each statement's outcome.

    Returns the outcomes: applied, skipped, failed, or rolled_back for the other statements of a
    failed transaction. ``reason`` explains a skip or failure; ``new_id`` is an inserted row's id.
    """
    read_table = cache(read_table)
    parsed = parse_statements(requests.distinct())
    parsed = materialize(
        parsed.select(*REQUEST_SCHEMA.names, *_VALIDATION_INPUTS, PROBLEM)
    )
    statements = materialize(_with_transaction_summary(parsed))
    is_rolled_back = col("undone") & (col("verdict") != "failed")
    outcome = when(is_rolled_back, "rolled_back").otherwise(col("verdict"))
    resolved = resolve_conflicts(statements, read_table).withColumn(OUTCOME, outcome)
    results = materialize(_with_ids(resolved, parsed, read_table))
    tables = _compute_updated_tables(
        results.where(col(OUTCOME) == "applied"), read_table
    )
    inserted_id = when(col("verb") == "INSERT", col(NEW_ID)).alias(NEW_ID)
    outcomes = results.select(
        "write_id", "txn_id", "table_name", "verb", OUTCOME, "reason", inserted_id
    )
    tables_by_name = {table.name: df for table, df in tables.items()}
    return store.publish(tables_by_name | {OUTCOMES: outcomes}).read(OUTCOMES)


def _with_transaction_summary(statements: DataFrame) -> DataFrame:
    """Add commit order, amounts and validation errors, computed per transaction in isolation."""
    transactions = summarize_checkouts(
        statements,
        F.max("write_id").alias(COMMIT_ORDER),
        F.min(when(is_kind(NEW_ORDER), col("write_id"))).alias("order_write_id"),
        F.min(when(is_kind(NEW_SHIPMENT), col("write_id"))).alias("shipment_write_id"),
    ).select(
        "txn_id",
        COMMIT_ORDER,
        "order_write_id",
        "shipment_write_id",
        "complete",
        "valid",
        col("total_amount").try_cast(LARGE_MONEY),
        col("tax_amount").try_cast(MONEY),
    )
    is_valid_order = is_kind(NEW_ORDER) & col("valid")
    violations = {
        "incomplete_checkout": is_kind(*CHECKOUT_KINDS) & ~col("complete"),
        "second_shipment": is_kind(NEW_SHIPMENT)
        & (col("write_id") > col("shipment_write_id")),
        "total_price:overflow": is_kind(NEW_ITEM) & _line_total().isNull(),
        "total_amount:overflow": is_valid_order & isnull("total_amount"),
        "tax_amount:overflow": is_valid_order & isnull("tax_amount"),
        "tax_amount:out_of_range": is_valid_order & (col("tax_amount") < 0),
    }
    return with_problem(
        lookup(statements, transactions, "txn_id"), first_matching_condition(violations)
    )


def _with_ids(
    statements: DataFrame, parsed: DataFrame, read_table: TableReader
) -> DataFrame:
    """Add ``new_id`` to the applied statements, and set ``order_id`` on each checkout's rows.

    New ids also exceed any orphaned foreign keys, so an orphan never ends up referencing a new row.
    """

    def allocate_id(table: Table, write_id_column: str) -> Column:
        id_columns = [
            (table, table.key),
            *((child, foreign_key.name) for child, foreign_key in children(table)),
        ]
        used_ids = union_all(
            read_table(source).select(column).toDF(table.key)
            for source, column in id_columns
        )
        return new_id(table, used_ids, parsed, write_id_column)

    row_ids = (
        when(is_kind(kind), allocate_id(kind.table, "write_id")) for kind in ROW_KINDS
    )
    order_id = when(is_kind(*CHECKOUT_KINDS), allocate_id(ORDERS, "order_write_id"))
    return statements.withColumns(
        {
            NEW_ID: when(col(OUTCOME) == "applied", coalesce(*row_ids)),
            "order_id": order_id.otherwise(col("order_id")),
        }
    )


def _compute_updated_tables(
    applied: DataFrame, read_table: TableReader
) -> dict[Table, DataFrame]:
    """Return the affected tables after applying updates, deletes and inserts, in that order.

    Updates can run before deletes because statements on already deleted rows are never applied.
    """
    applied = applied.withColumn("place", struct(COMMIT_ORDER, "write_id"))

    def get_statements(kind: RequestKind) -> DataFrame:
        return cast_inputs(applied.where(is_kind(kind)), [kind])

    tables = {
        ORDERS: with_status_updates(
            read_table(ORDERS), get_statements(STATUS_UPDATE), "place"
        ),
        INVENTORY: with_stock_updates(
            read_table(INVENTORY), get_statements(STOCK_UPDATE), col(NEW_ID), "place"
        ),
    }

    def read_current(table: Table) -> DataFrame:
        return tables.get(table, read_table(table)).select(table.columns)

    tables |= compute_tables_after_deletes(
        {table: get_statements(kind) for table, kind in DELETES.items()}, read_current
    )
    for kind, derived in _derived_columns().items():
        new_rows = build_insert_rows(get_statements(kind), kind, **derived)
        tables[kind.table] = read_current(kind.table).unionByName(new_rows)
    return tables


def _derived_columns() -> dict[RequestKind, dict[str, Column]]:
    """Return the columns computed for each insert kind rather than supplied in the request."""
    return {
        NEW_CUSTOMER: {},
        NEW_PRODUCT: {},
        NEW_REVIEW: {},
        NEW_ORDER: {
            "total_amount": col("total_amount"),
            "tax_amount": col("tax_amount"),
            "shipping_address": to_single_line("shipping_address"),
        },
        NEW_ITEM: {"order_id": col("order_id"), "total_price": _line_total()},
        NEW_PAYMENT: {"order_id": col("order_id"), "amount": col("total_amount")},
        NEW_SHIPMENT: {
            "order_id": col("order_id"),
            "estimated_delivery": estimated_delivery(),
        },
    }


def _line_total() -> Column:
    return line_total(col("quantity"), col("unit_price")).try_cast(MONEY)
