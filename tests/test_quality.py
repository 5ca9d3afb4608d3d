from decimal import Decimal

import pytest

from tests.support import (
    at,
    run_reference_query,
    make_df,
    record,
    rows,
    measure_job,
    write_export,
)
from tillwater.model.shop import (
    CATEGORIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SILVER_TABLES,
    SUPPLIERS,
)
from tillwater.model.spec import Table
from tillwater.quality import constraints, profile, reconcile
from tillwater.quality.quarantine import (
    CLEAN_ITEMS,
    QUARANTINED_ITEMS,
    quarantine_items,
)
from tillwater.quality.queries import profile_silver_columns


def make_table_with_values(spark, table, column, values):
    """Build a DataFrame with the given values in `column` and sequential IDs starting at 1."""
    records = (
        record(table, key, **{column: value}) for key, value in enumerate(values, 1)
    )
    return make_df(spark, table.schema, records)


def get_failed_checks(report_df):
    return rows(report_df.where("NOT passed").drop("passed"))


def test_range_check_is_inclusive_and_allows_nulls(spark):
    tables = {
        REVIEWS: make_table_with_values(spark, REVIEWS, "rating", [0, 1, 5, 6]),
        PRODUCTS: make_table_with_values(spark, PRODUCTS, "cost_price", [None, "0.00"]),
    }
    assert get_failed_checks(constraints.check_ranges(tables)) == [
        ("reviews", "rating", 4, 2)
    ]


def test_not_null_check_counts_nulls_in_required_columns(spark):
    suppliers_df = make_table_with_values(
        spark, SUPPLIERS, "company_name", [None, "", None]
    )
    assert get_failed_checks(constraints.check_not_null({SUPPLIERS: suppliers_df})) == [
        ("suppliers", "company_name", 3, 2)
    ]


def test_unique_key_check_is_case_sensitive_and_ignores_nulls(spark):
    payments_df = make_table_with_values(
        spark, PAYMENTS, "transaction_reference", [None, None, "a", "a", "a", "A"]
    )
    assert get_failed_checks(
        constraints.check_unique_keys({PAYMENTS: payments_df})
    ) == [("payments", "transaction_reference", 4, 2, 1)]


def test_most_frequent_invalid_value_breaks_ties_by_smallest_value(spark):
    orders_df = make_table_with_values(
        spark, ORDERS, "order_status", ["PENDING"] * 3 + ["a", "a", "Z", "Z", "A"]
    )
    assert get_failed_checks(constraints.check_allowed_values({ORDERS: orders_df})) == [
        ("orders", "order_status", 8, 5, "Z")
    ]


def test_foreign_key_check_covers_suppliers_and_self_references(spark):
    tables = {
        CATEGORIES: make_table_with_values(
            spark, CATEGORIES, "parent_id", [None, 1, 9]
        ),
        SUPPLIERS: make_table_with_values(spark, SUPPLIERS, "phone", [None]),
        PRODUCTS: make_table_with_values(
            spark, PRODUCTS, "supplier_id", [1, 2, 2, None]
        ),
    }
    assert get_failed_checks(constraints.check_foreign_keys(tables)) == [
        ("categories", "parent_id", "categories", 2, 1, 1),
        ("products", "supplier_id", "suppliers", 3, 2, 1),
    ]


def test_every_item_is_either_clean_or_quarantined(spark, store):
    items = [
        record(ORDER_ITEMS, 1),
        record(
            ORDER_ITEMS, 2, quantity=0, total_price="-1.00", order_id=9, product_id=9
        ),
        record(ORDER_ITEMS, 3, quantity=2**31 - 1, unit_price="99999999.99"),
    ]
    snapshot = quarantine_items(
        store,
        make_df(spark, ORDER_ITEMS.schema, items),
        make_df(spark, ORDERS.schema, [record(ORDERS, 1)] * 2),
        make_df(spark, PRODUCTS.schema, [record(PRODUCTS, 1)] * 2),
    )
    assert rows(snapshot.read(CLEAN_ITEMS), "order_item_id") == [(1,)]
    assert rows(snapshot.read(QUARANTINED_ITEMS), "order_item_id", "reasons") == [
        (2, "bad_quantity,negative_price,wrong_total,unknown_order,unknown_product"),
        (3, "wrong_total"),
    ]


def test_source_to_lake_reconciliation_classifies_each_mismatch(spark):
    source_records = [
        record(ORDERS, 1),
        record(ORDERS, 2, updated_at=at(1)),
        record(ORDERS, 3, updated_at=at(-1), customer_id=2),
        record(ORDERS, 4, total_amount="2.00", order_status="PENDING "),
        record(ORDERS, 6),
    ]
    lake_df = make_table_with_values(spark, ORDERS, "customer_id", [1] * 5)
    mismatches_df = reconcile.source_against_lake(
        make_df(spark, ORDERS.schema, source_records), lake_df, ORDERS
    )
    assert rows(mismatches_df, "order_id", "finding", "differing_columns") == [
        (2, "lake_stale", ""),
        (3, "lake_ahead", "customer_id"),
        (4, "silent_change", "order_status,total_amount"),
        (5, "deleted_at_source", None),
        (6, "missing_in_lake", None),
    ]


def test_reconciles_payments_against_orders(spark):
    orders_df = make_table_with_values(
        spark, ORDERS, "order_status", ["SHIPPED"] * 4 + ["RETURNED", "CANCELLED"]
    )
    paid_amounts = [
        (1, "0.50"),
        (1, "0.50"),
        (3, "0.99"),
        (4, "1"),
        (4, "1"),
        (5, "1"),
        (9, "1"),
    ]
    payments = [
        record(
            PAYMENTS, key, order_id=order_id, amount=amount, payment_status="COMPLETED"
        )
        for key, (order_id, amount) in enumerate(paid_amounts)
    ] + [record(PAYMENTS, 99, order_id=2, payment_status="FAILED")]
    mismatches_df = reconcile.payments_against_orders(
        orders_df, make_df(spark, PAYMENTS.schema, payments)
    )
    assert rows(mismatches_df, "order_id", "paid", "finding") == [
        (2, Decimal("0.00"), "unpaid"),
        (3, Decimal("0.99"), "underpaid"),
        (4, Decimal("2.00"), "overpaid"),
        (5, Decimal("1.00"), "refund_owed"),
    ]


@pytest.mark.parametrize("size", [2000, 8000])
def test_profile_shuffle_per_task_stays_bounded_as_table_grows(
    spark, monkeypatch, size
):
    monkeypatch.setattr(profile, "CELLS_PER_TASK", 1000, raising=False)
    notes_df = spark.range(size, numPartitions=size // 1000).selectExpr(
        "id", "-id AS mirror", "string(id) AS label", "nullif(id % 4, 0) AS kind"
    )
    tables = {Table.of_schema("notes", notes_df.schema): notes_df}
    actual = []
    metrics = measure_job(
        spark, lambda: actual.extend(rows(profile.profile_columns(tables)))
    )
    assert actual == [
        ("notes", "id", size, 0, size, None),
        ("notes", "kind", size, size // 4, 3, None),
        ("notes", "label", size, 0, size, 4),
        ("notes", "mirror", size, 0, size, None),
    ]
    assert metrics.shuffled_per_task <= 1000


def test_profile_shuffles_rows_twice_and_adjacent_duplicate_values_once(
    spark, tmp_path
):
    size = 8000
    items = [record(ORDER_ITEMS, key, order_id=key // 5) for key in range(size)]
    export_dir = write_export(tmp_path, bronze_order_items=items)
    actual = []
    metrics = measure_job(
        spark, lambda: actual.extend(rows(profile_silver_columns(spark, export_dir)))
    )
    assert actual == run_reference_query("column_profiles", export_dir)
    assert metrics.shuffled < 2.4 * size


def test_export_profile_counts_null_ids_and_empty_strings_but_not_duplicates(
    spark, tmp_path
):
    descriptions = {0: "", 1: None, -1: "é ", 2**63 - 1: "", None: "É"}
    products = [
        record(PRODUCTS, key, description=text) for key, text in descriptions.items()
    ]
    export_dir = write_export(tmp_path, bronze_products=products * 2)
    actual = rows(profile_silver_columns(spark, export_dir))
    assert ("products", "product_id", 5, 1, 4, None) in actual
    assert ("products", "description", 5, 1, 3, 2) in actual
    assert ("orders", "order_id", 0, 0, 0, None) in actual


def test_lake_profile_reports_duplicate_ids_in_silver(spark, lake):
    lake.bronze.declare(ORDERS)
    keys = (1, 1, 2, None, None)
    lake.silver.publish(
        {
            t.name: make_df(spark, t.schema, [record(t, key) for key in keys])
            for t in SILVER_TABLES
        }
    )
    assert ("orders", "order_id", 5, 2, 2, None) in rows(
        profile_silver_columns(spark, lake.root)
    )
