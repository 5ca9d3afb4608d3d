"""Incrementally refresh Gold from new Bronze rows without re-aggregating the full history.

The store holds the three Silver tables, running totals per product, and Gold. They are published
atomically, so they are always consistent, and reprocessing the same rows is idempotent. Totals are
also kept for unknown products, so late-arriving products appear with complete totals immediately.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from tillwater.functions.money import to_money, apply_sign
from tillwater.functions.text import first_matching_condition
from tillwater.model.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from tillwater.model.spec import LANDED_AT, Table
from tillwater.operators.frames import union_all
from tillwater.operators.joins import lookup
from tillwater.plans.gold import (
    GOLD_INPUTS,
    PRODUCT_PERFORMANCE,
    delivered_items,
    is_delivered,
    with_product_names,
)
from tillwater.plans.silver import SIGN, compute_merge_changes, merge_into_silver
from tillwater.scratch import materialized
from tillwater.session import map_concurrently, run_concurrently
from tillwater.sources.sliced import open_slices_for_tables, open_slices, filter_by_keys
from tillwater.sources.store import Draft

PRODUCT_TOTALS = "product_totals"

_ITEM_VALUES = ("order_id", "product_id", "quantity", "total_price")


def refresh_gold(draft: Draft, updates: Mapping[Table, DataFrame]) -> None:
    """Upsert newly landed orders, items and products into Silver and apply the deltas to Gold.

    Falls back to a full recompute on the first run or when another job has modified Silver.
    """
    is_in_sync = draft.notes(PRODUCT_TOTALS).get("silver") == _silver_versions(draft)
    previous_items = draft.read_or_empty(ORDER_ITEMS.name, ORDER_ITEMS.landed_schema)
    existing_orders, existing_items, _ = map_concurrently(
        draft.spark,
        lambda table: merge_into_silver(draft, table, updates[table]),
        GOLD_INPUTS,
    )
    if not is_in_sync:
        sold_items = delivered_items(
            draft.read(ORDERS.name), draft.read(ORDER_ITEMS.name)
        )
        draft.replace(
            PRODUCT_TOTALS,
            _sum_by_product(_signed_amounts(sold_items.withColumn(SIGN, lit(1)))),
        )
        gold = _to_gold_rows(draft.read(PRODUCT_TOTALS), draft.read(PRODUCTS.name))
        draft.replace(PRODUCT_PERFORMANCE, gold)
    else:
        changes = _relevant_changes(
            _select_merge_changes(
                existing_orders, updates[ORDERS], ORDERS, "order_status"
            ),
            _select_merge_changes(
                existing_items, updates[ORDER_ITEMS], ORDER_ITEMS, *_ITEM_VALUES
            ),
        )
        with materialized(changes) as stored_changes:
            amounts = _signed_amounts(
                _delivered_item_deltas(draft, stored_changes, previous_items)
            )
            updated_ids = updates[PRODUCTS].select("product_id")
            with materialized(
                _sum_by_product(union_all([amounts, updated_ids], fill_missing=True))
            ) as deltas:
                _apply_deltas(draft, deltas)
    draft.annotate(PRODUCT_TOTALS, silver=_silver_versions(draft))


def diff_gold(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the new values, change type and revenue delta for each product in either table."""
    values = struct("name", "total_units_sold", "total_revenue")
    before, after = col("old"), col("new")
    change_types = {
        "added": before.isNull(),
        "removed": after.isNull(),
        "changed": before != after,
    }
    delta = to_money(after["total_revenue"], 20) - to_money(before["total_revenue"], 20)
    return (
        old_df.select("product_id", values.alias("old"))
        .join(new_df.select("product_id", values.alias("new")), "product_id", "full")
        .select(
            "product_id",
            "new.*",
            first_matching_condition(change_types, "unchanged").alias("change_type"),
            delta.alias("revenue_delta"),
        )
    )


def _select_merge_changes(
    existing: DataFrame, updates: DataFrame, table: Table, *value_cols: str
) -> DataFrame:
    """Compute merge changes for ``value_cols``, pruning columns Spark would otherwise shuffle."""
    columns = [table.key, table.change_time, LANDED_AT, *value_cols]
    return compute_merge_changes(
        existing.select(columns), updates.select(columns), table
    )


def _relevant_changes(order_changes: DataFrame, item_changes: DataFrame) -> DataFrame:
    """Union signed item changes with orders that moved into or out of delivered status.

    The order rows have a null ``product_id``.
    """
    status_deltas = (
        order_changes.where(is_delivered())
        .groupBy("order_id")
        .agg(F.sum(SIGN).alias(SIGN))
        .where(col(SIGN) != 0)
    )
    item_deltas = item_changes.select(*_ITEM_VALUES, SIGN)
    return union_all([item_deltas, status_deltas], fill_missing=True)


def _delivered_item_deltas(
    draft: Draft, changes: DataFrame, previous_items: DataFrame
) -> DataFrame:
    """Return delivered item deltas, with a positive sign to add and a negative sign to retract.

    This is an incremental join: item changes are joined to the new state of orders, and the old
    state of items is joined to order changes.
    """
    item_deltas = changes.where(isnotnull("product_id"))
    status_deltas = changes.where(isnull("product_id")).select("order_id", SIGN)
    affected_orders = open_slices(draft, ORDERS.name, ORDERS.key, item_deltas).rows
    affected_items = filter_by_keys(previous_items, "order_id", status_deltas)
    return delivered_items(affected_orders, item_deltas).unionByName(
        lookup(affected_items, status_deltas, "order_id").select(item_deltas.columns)
    )


def _apply_deltas(draft: Draft, deltas: DataFrame) -> None:
    """Update the totals and Gold rows for only the products in ``deltas``."""
    totals, gold, products = open_slices_for_tables(
        draft,
        (PRODUCT_TOTALS, PRODUCT_PERFORMANCE, PRODUCTS.name),
        PRODUCTS.key,
        deltas,
    )
    updated_totals = _sum_by_product(totals.rows.unionByName(deltas))
    run_concurrently(
        draft.spark,
        lambda: totals.replace(updated_totals),
        lambda: gold.replace(_to_gold_rows(updated_totals, products.rows)),
    )


def _signed_amounts(signed_items: DataFrame) -> DataFrame:
    sign = col(SIGN)
    return signed_items.select(
        "product_id",
        sign.alias("items"),
        (sign * col("quantity")).alias("total_units_sold"),
        apply_sign("total_price", sign).alias("total_revenue"),
    )


def _sum_by_product(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("product_id").agg(
        F.sum("items").alias("items"),
        F.sum("total_units_sold").alias("total_units_sold"),
        to_money(F.sum("total_revenue"), 20).alias("total_revenue"),
    )


def _to_gold_rows(totals: DataFrame, products: DataFrame) -> DataFrame:
    return with_product_names(totals.where(col("items") > 0).drop("items"), products)


def _silver_versions(draft: Draft) -> list[str]:
    return [draft.version(table.name) for table in GOLD_INPUTS]
