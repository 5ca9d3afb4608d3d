from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.small_shop import HISTORY, item, order, make_product
from tests.support import at, make_df, rows
from tillwater.errors import QualityGateError, TableProcessingError
from tillwater.ingest.queries import sort_by_change_time
from tillwater.model.shop import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillwater.plans.gold import (
    GOLD_INPUTS,
    PRODUCT_PERFORMANCE,
    publish_product_performance,
)
from tillwater.plans.queries import sort_by_revenue
from tillwater.plans.silver import rebuild_silver
from tillwater.quality.gate import enforce_gate, gate_report


@pytest.fixture
def database() -> dict:
    return {table: list(row_versions) for table, row_versions in HISTORY.items()}


def test_silver_processes_remaining_tables_before_raising(spark, lake):
    lake.bronze.append(
        ORDERS, "first", make_df(spark, ORDERS.schema, HISTORY[ORDERS]), at(9)
    )
    with pytest.raises(TableProcessingError) as exc_info:
        rebuild_silver(lake, [CUSTOMERS, ORDERS])
    assert (list(exc_info.value.errors), lake.silver.read("orders").count()) == (
        ["customers"],
        4,
    )


def test_gold_publish_sorts_by_revenue_and_returns_summary(spark, store):
    revenues = {1: "5.00", 2: "9.00", 3: "5.00", 4: "-1.00", 5: "7.00", 6: "6.00"}
    summary = publish_product_performance(
        store,
        make_df(
            spark, ORDERS.schema, [order(1, "DELIVERED", 1), order(2, "delivered", 1)]
        ),
        make_df(
            spark,
            ORDER_ITEMS.schema,
            (item(k, 1, k, 1, revenues[k], 1) for k in revenues),
        ),
        make_df(
            spark, PRODUCTS.schema, (make_product(key, "Lamp", 1) for key in revenues)
        ),
    )
    output_files = sorted(Path(store.root).glob("*/*/*.parquet"))
    stored_product_ids = pq.read_table(output_files, use_threads=False)[
        "product_id"
    ].to_pylist()
    assert stored_product_ids == [2, 5, 6, 1, 3, 4]
    assert [row.product_id for row in summary.preview] == stored_product_ids[:5]
    assert summary.input_counts == dict(
        orders=2, delivered_orders=1, order_items=6, products=6
    )


def test_sort_queries_return_ordered_rows(spark, exports):
    sales = sort_by_revenue(spark, exports[0]).collect()
    sort_keys = [(-row.total_revenue, row.product_id) for row in sales]
    timestamps = (
        sort_by_change_time(spark, exports[0]).toArrow()["updated_at"].to_pylist()
    )
    assert sort_keys == sorted(sort_keys) and timestamps == sorted(timestamps)


def orders_with_keys(spark, *keys):
    return make_df(spark, ORDERS.schema, (order(key, "PENDING", 1) for key in keys))


def test_quality_gate_treats_repeated_null_keys_as_duplicates(spark):
    assert rows(gate_report(orders_with_keys(spark, 1, None, None), "order_id")) == [
        ("key_not_null", 3, 2, False, False),
        ("key_unique", 3, 1, False, False),
    ]


def test_quality_gate_accepts_empty_table_and_rejects_missing_table_or_duplicates(
    spark, store
):
    with pytest.raises(QualityGateError, match="readable"):
        enforce_gate(store)
    store.publish({"orders": orders_with_keys(spark)})
    enforce_gate(store)
    store.publish({"orders": orders_with_keys(spark, 1, 1, 2)})
    with pytest.raises(QualityGateError, match="key_unique: 1 violations in 3 rows"):
        enforce_gate(store)
