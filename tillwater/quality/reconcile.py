"""Reconciliation checks between related datasets. Each check returns only the mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from tillwater.functions.money import to_money, order_tax
from tillwater.functions.text import first_matching_condition, matching_condition_names
from tillwater.model.spec import Table


def source_against_lake(
    source_df: DataFrame, lake_df: DataFrame, table: Table
) -> DataFrame:
    """Return the ids whose current rows differ between the source and the lake.

    This detects what cursor-based extraction misses: hard deletes, backdated rows and updates
    that did not modify the change timestamp.
    """
    key, time_col = table.key, table.change_time
    row_struct = struct(*table.columns[1:])
    lake_row = col("lake")
    source_row = col("source")
    value_cols = sorted(set(table.columns) - {key, time_col})
    diff_cols = matching_condition_names(
        {name: ~source_row[name].eqNullSafe(lake_row[name]) for name in value_cols}
    )
    mismatch_type = first_matching_condition(
        {
            "missing_in_lake": lake_row.isNull(),
            "deleted_at_source": source_row.isNull(),
            "lake_stale": source_row[time_col] > lake_row[time_col],
            "lake_ahead": source_row[time_col] < lake_row[time_col],
        },
        "silent_change",
    )
    return (
        source_df.select(key, row_struct.alias("source"))
        .join(lake_df.select(key, row_struct.alias("lake")), key, "full")
        .where(~source_row.eqNullSafe(lake_row))
        .select(
            key,
            mismatch_type.alias("finding"),
            source_row[time_col].alias(f"source_{time_col}"),
            lake_row[time_col].alias(f"lake_{time_col}"),
            when(lake_row.isNotNull() & source_row.isNotNull(), diff_cols).alias(
                "differing_columns"
            ),
        )
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Return the item count and sum of line totals per order, before discount and tax."""
    return items.groupBy("order_id").agg(
        count("*").alias("item_count"), F.sum("total_price").alias("items_total")
    )


def totals_against_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders whose total differs from the sum of their items, or whose tax is incorrect."""
    items_total = to_money("items_total", 20)
    expected_tax = to_money(order_tax(col("total_amount"), col("discount_amount")), 12)
    return (
        orders.join(order_totals(items), "order_id", "left")
        .select(
            "order_id",
            zeroifnull("item_count").alias("item_count"),
            "total_amount",
            items_total.alias("items_total"),
            "tax_amount",
            expected_tax.alias("expected_tax"),
            (col("total_amount") == items_total).alias("total_matches"),
            (col("tax_amount") == expected_tax).alias("tax_matches"),
        )
        .where(~col("total_matches") | ~col("tax_matches"))
    )


def payments_against_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose completed payments do not add up to the amount due.

    The amount due is the gross total, or zero for cancelled or returned orders.
    """
    payment_totals = (
        payments.where(col("payment_status") == "COMPLETED")
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"), count("*").alias("completed_payments"))
    )
    is_cancelled_or_returned = col("order_status").isin("CANCELLED", "RETURNED")
    mismatch_type = first_matching_condition(
        {
            "refund_owed": is_cancelled_or_returned,
            "unpaid": col("completed_payments") == 0,
            "underpaid": col("paid") < col("due"),
        },
        "overpaid",
    )
    return (
        orders.join(payment_totals, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            to_money(when(~is_cancelled_or_returned, col("total_amount")), 12).alias(
                "due"
            ),
            to_money("paid", 22).alias("paid"),
            zeroifnull("completed_payments").alias("completed_payments"),
        )
        .where(col("paid") != col("due"))
        .withColumn("finding", mismatch_type)
    )
