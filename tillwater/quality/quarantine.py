"""Validate order items and quarantine the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwater.functions.money import line_total
from tillwater.functions.rules import out_of_range
from tillwater.functions.text import matching_condition_names
from tillwater.model.shop import ORDER_ITEMS
from tillwater.operators.joins import mark_present
from tillwater.scratch import materialized
from tillwater.sources.store import Snapshot, Store

CLEAN_ITEMS = "clean_order_items"
QUARANTINED_ITEMS = "quarantined_order_items"


def validate_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the rules each item violates (empty if valid).

    ``orders`` and ``products`` are only used to look up ids and may contain duplicates.
    """
    bounded_fields = [field for field in ORDER_ITEMS.fields if field.bounded]
    violations = {
        field.name: out_of_range(field, col(field.name)) for field in bounded_fields
    }
    expected_total = line_total(col("quantity"), col("unit_price"))
    reasons = matching_condition_names(
        {
            "bad_quantity": violations["quantity"],
            "negative_price": violations["unit_price"] | violations["total_price"],
            "wrong_total": col("total_price") != expected_total,
            "unknown_order": ~col("order_known"),
            "unknown_product": ~col("product_known"),
        }
    )
    flagged_df = mark_present(items, orders, "order_id", "order_known")
    flagged_df = mark_present(flagged_df, products, "product_id", "product_known")
    return flagged_df.select(*items.columns, reasons.alias("reasons"))


def quarantine_items(
    store: Store, items: DataFrame, orders: DataFrame, products: DataFrame
) -> Snapshot:
    """Publish the clean and quarantine tables together. Each item goes to exactly one of them."""
    is_invalid = col("reasons") != ""
    with materialized(validate_items(items, orders, products)) as checked_df:
        valid_df = checked_df.where(~is_invalid).drop("reasons")
        return store.publish(
            {CLEAN_ITEMS: valid_df, QUARANTINED_ITEMS: checked_df.where(is_invalid)}
        )
