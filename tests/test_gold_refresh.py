from decimal import Decimal

from tests.small_shop import GOLD_ROWS, HISTORY, item, order, make_product
from tests.support import make_df, rows
from tillwater.model.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from tillwater.plans.gold import GOLD_INPUTS, PRODUCT_PERFORMANCE
from tillwater.plans.gold_refresh import PRODUCT_TOTALS, diff_gold, refresh_gold
from tillwater.plans.silver import SIGN, compute_merge_changes, merge_into_silver


def refresh_and_read_gold(store, batch):
    input_dfs = {
        t: make_df(store.spark, t.landed_schema, batch.get(t, [])) for t in GOLD_INPUTS
    }
    with store.draft() as draft:
        refresh_gold(draft, input_dfs)
    return store.read(PRODUCT_PERFORMANCE)


def test_items_are_aggregated_only_after_order_and_product_arrive(store):
    assert refresh_and_read_gold(store, {ORDER_ITEMS: HISTORY[ORDER_ITEMS]}).isEmpty()
    assert refresh_and_read_gold(store, {ORDERS: HISTORY[ORDERS]}).isEmpty()
    assert (
        rows(refresh_and_read_gold(store, {PRODUCTS: HISTORY[PRODUCTS]})) == GOLD_ROWS
    )


def test_refresh_applies_returns_and_corrections_idempotently(store):
    initial_gold_df = refresh_and_read_gold(store, HISTORY)
    updates = {
        ORDERS: [
            order(1, "RETURNED", 5),
            order(4, "DELIVERED", 5),
            order(3, "PENDING", 0),
        ],
        ORDER_ITEMS: [item(5, 4, 12, 2, "14.00", 5), item(1, 3, 10, 1, "1.00", 5)],
        PRODUCTS: [make_product(77, "Vase", 5)],
    }
    expected = [
        (10, "Desk lamp", 4, Decimal("31.00"), "changed", Decimal("-19.00")),
        (11, None, None, None, "removed", Decimal("-5.50")),
        (12, "Rug", 2, Decimal("14.00"), "added", Decimal("14.00")),
        (77, "Vase", 1, Decimal("3.00"), "added", Decimal("3.00")),
    ]
    for batch in (updates, updates, HISTORY):
        assert (
            rows(diff_gold(initial_gold_df, refresh_and_read_gold(store, batch)))
            == expected
        )
    totals = rows(store.read(PRODUCT_TOTALS), "product_id", "items")
    assert totals == [(10, 2), (11, 0), (12, 1), (77, 1)]


def test_gold_is_correct_after_another_job_overwrites_silver(spark, store):
    refresh_and_read_gold(store, HISTORY)
    store.publish(
        {"orders": make_df(spark, ORDERS.landed_schema, [order(4, "DELIVERED", 5)])}
    )
    assert rows(refresh_and_read_gold(store, {})) == [(12, "Rug", 1, Decimal("7.00"))]


def test_merge_reports_only_inserted_and_retracted_rows(spark, store):
    def merge(*records):
        batch_df = make_df(spark, ORDERS.landed_schema, records)
        with store.draft() as draft:
            comparison = merge_into_silver(draft, ORDERS, batch_df)
        return rows(
            compute_merge_changes(comparison, batch_df, ORDERS),
            "order_id",
            SIGN,
            "order_status",
        )

    initial_orders = [
        order(1, "PENDING", 1),
        order(2, "SHIPPED", 2),
        order(2**40, "PENDING", 1),
    ]
    assert [sign for _, sign, _ in merge(*initial_orders, *initial_orders)] == [1, 1, 1]
    assert merge(order(1, "SHIPPED", 2), order(2, "PENDING", 1), initial_orders[2]) == [
        (1, -1, "PENDING"),
        (1, 1, "SHIPPED"),
    ]
