"""Bulk inserts that skip rows whose natural key duplicates an existing row or earlier request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from tillwater.model.requests import NEW_CUSTOMER, NEW_PRODUCT, RequestKind
from tillwater.operators.changes import OUTCOME, classify_inserts
from tillwater.operators.conform import prepare_inserts
from tillwater.operators.joins import mark_present
from tillwater.scratch import materialize
from tillwater.sources.store import Store
from tillwater.writes.statements import (
    NEW_ID,
    PROBLEM,
    REJECTED,
    new_id,
    read_statements,
    get_rejected_statements,
    valid,
    with_problem,
)


def register_customers(
    store: Store, customers: DataFrame, requests: DataFrame
) -> DataFrame:
    """Insert customers with a new email, and publish the table along with the rejected statements.

    Returns every statement with its ``outcome`` and, if it was inserted, its ``new_id``.
    """
    statements = prepare_insert_statements(requests, NEW_CUSTOMER, customers)
    return _apply_inserts(store, NEW_CUSTOMER, "email", customers, statements)


def load_products(
    store: Store, products: DataFrame, categories: DataFrame, requests: DataFrame
) -> DataFrame:
    """Insert products with a new SKU and a known category. See ``register_customers``."""
    statements = prepare_insert_statements(requests, NEW_PRODUCT, products)
    flagged = mark_present(statements, categories, "category_id", "category_known")
    validated = with_problem(
        flagged, when(~col("category_known"), "category_id:unknown")
    )
    return _apply_inserts(store, NEW_PRODUCT, "sku", products, validated)


def prepare_insert_statements(
    requests: DataFrame, kind: RequestKind, existing: DataFrame
) -> DataFrame:
    """Return the statements of the given kind, each with the ``new_id`` its row would receive."""
    return read_statements(requests, kind).withColumn(
        NEW_ID, new_id(kind.table, existing, requests)
    )


def build_insert_rows(
    statements: DataFrame, kind: RequestKind, **derived: Column
) -> DataFrame:
    """Convert statements with a ``new_id`` into table rows, timestamped with ``issued_at``.

    ``derived`` supplies the columns that are computed rather than taken from an input.
    """
    inputs = {name: col(name) for name in kind.columns}
    values = {kind.table.key: col(NEW_ID)} | inputs | derived
    rows = statements.select(
        "issued_at", *(value.alias(name) for name, value in values.items())
    )
    return prepare_inserts(rows, kind.table, col("issued_at"))


def _apply_inserts(
    store: Store,
    kind: RequestKind,
    natural_key: str,
    existing: DataFrame,
    statements: DataFrame,
) -> DataFrame:
    is_valid = isnull(PROBLEM)
    is_inserted = col(OUTCOME) == "inserted"
    # Use a null key for invalid statements so they cannot conflict with later valid ones.
    keyed = statements.withColumn("claim", when(is_valid, col(natural_key)))
    classified = (
        classify_inserts(
            existing.select(col(natural_key).alias("claim")), keyed, "claim", "write_id"
        )
        .withColumn(OUTCOME, when(is_valid, col(OUTCOME)).otherwise("invalid"))
        .withColumn(NEW_ID, when(is_inserted, col(NEW_ID)))
    )
    conflict_reason = when(~is_inserted, concat_ws(":", lit(natural_key), OUTCOME))
    results = materialize(with_problem(classified, conflict_reason).drop("claim"))
    updated = existing.unionByName(build_insert_rows(valid(results), kind))
    store.publish(
        {kind.table.name: updated, REJECTED: get_rejected_statements(results)}
    )
    return results
