"""Tests for the output of the write jobs. All names and emails are synthetic."""

from decimal import Decimal

import pytest

from tests.support import at, make_df, record, make_write_request, rows
from tillwater.model import requests as kinds
from tillwater.model.shop import (
    CATEGORIES,
    CUSTOMERS,
    INVENTORY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from tillwater.writes import checkout, deletes, inserts, seeds, updates
from tillwater.writes.statements import REJECTED, parse_statements


@pytest.fixture
def requests(spark):
    """Return a DataFrame factory that duplicates each request to simulate redelivery."""
    return lambda *records: make_df(spark, kinds.REQUEST_SCHEMA, records * 2)


@pytest.fixture
def stored(spark):
    tables = {
        CATEGORIES: [
            record(CATEGORIES, key, name=f"old {key}", parent_id=parent)
            for key, parent in {1: None, 20: 1, 21: 20, 22: 21}.items()
        ],
        CUSTOMERS: [record(CUSTOMERS, 1, email="old@example.test", deleted_at=at(0))],
        PRODUCTS: [record(PRODUCTS, key, sku=f"S{key}") for key in (1, 2)],
        INVENTORY: [
            record(INVENTORY, 50, product_id=2, quantity=7, reserved_quantity=3)
        ],
        ORDERS: [record(ORDERS, key) for key in (1, 2)],
        ORDER_ITEMS: [record(ORDER_ITEMS, key, order_id=key) for key in (1, 2)],
        PAYMENTS: [record(PAYMENTS, 1, order_id=1, transaction_reference="T1")],
    }
    return lambda table: make_df(spark, table.schema, tables.get(table, []))


def test_defaults_apply_to_omitted_inputs_of_new_rows_only(requests):
    duplicate_params_request = make_write_request(
        4, kinds.STOCK_UPDATE, product_id=1, quantity="1"
    )
    duplicate_params_request["params"] += [
        {"col": "quantity", "val": "many"},
        {"col": "rating", "val": "9"},
        None,
    ]
    requests_df = requests(
        make_write_request(1, kinds.STOCK_UPDATE, product_id=1) | {"params": None},
        make_write_request(2, kinds.STOCK_UPDATE, product_id=1, quantity=None),
        make_write_request(3, kinds.NEW_ITEM, product_id=1, unit_price="1"),
        duplicate_params_request,
        make_write_request(5, kinds.STATUS_UPDATE, order_id=1),
        make_write_request(6, kinds.STOCK_UPDATE, product_id=1) | {"verb": "upsert"},
    )
    assert rows(
        parse_statements(requests_df.distinct()),
        "write_id",
        "quantity",
        "rating",
        "problem",
    ) == [
        (1, 0, None, None),
        (2, None, None, "quantity:missing"),
        (3, None, None, "quantity:missing"),
        (4, 1, None, None),
        (5, None, None, "order_status:missing"),
        (6, None, None, "unknown_kind"),
    ]


def test_customer_registration_is_idempotent(store, stored, requests):
    def make_registration_request(write_id, email, first_name="Ana"):
        customer_fields = {"first_name": first_name, "last_name": "Ng", "email": email}
        return make_write_request(write_id, kinds.NEW_CUSTOMER, **customer_fields)

    requests_df = requests(
        make_registration_request(1, "new@example.test", first_name=None),
        make_registration_request(2, "new@example.test"),
        make_registration_request(3, "new@example.test"),
        make_registration_request(4, "old@example.test"),
        make_registration_request(5, "OLD@example.test"),
    )
    inserts.register_customers(store, stored(CUSTOMERS), requests_df)
    customers_df = store.read("customers")
    assert rows(customers_df, "customer_id", "email", "created_at") == [
        (1, "old@example.test", at(0)),
        (3, "new@example.test", at(2)),
        (6, "OLD@example.test", at(5)),
    ]
    assert rows(store.read(REJECTED), "write_id", "reason") == [
        (1, "first_name:missing"),
        (3, "email:repeat"),
        (4, "email:exists"),
    ]
    inserts.register_customers(store, customers_df, requests_df)
    assert rows(store.read("customers")) == rows(customers_df)


def test_product_with_unknown_category_does_not_reserve_sku(store, stored, requests):
    requests_df = requests(
        make_write_request(
            1, kinds.NEW_PRODUCT, category_id=404, sku="S9", name="Lamp", price="1"
        ),
        make_write_request(
            2, kinds.NEW_PRODUCT, category_id=1, sku="S9", name="Lamp", price=" 2.005 "
        ),
    )
    inserts.load_products(store, stored(PRODUCTS), stored(CATEGORIES), requests_df)
    products = rows(store.read("products"), "sku", "price", "is_active")
    assert products == [("S1", 1, True), ("S2", 1, True), ("S9", Decimal("2.01"), True)]
    assert rows(store.read(REJECTED), "reason") == [("category_id:unknown",)]


def test_stock_upsert_resets_omitted_columns_and_preserves_id(store, stored, requests):
    requests_df = requests(
        make_write_request(
            1, kinds.STOCK_UPDATE, product_id=2, quantity="99", issued_at=at(9)
        ),
        make_write_request(
            2, kinds.STOCK_UPDATE, product_id=2, quantity="5", reorder_level=None
        ),
        make_write_request(3, kinds.STOCK_UPDATE, product_id=2, quantity="-1"),
        make_write_request(4, kinds.STOCK_UPDATE, product_id=1),
        make_write_request(5, kinds.STOCK_UPDATE, product_id=404),
    )
    store.publish({"inventory": stored(INVENTORY)})
    published = updates.apply_stock_updates(store, stored(PRODUCTS), requests_df)
    assert rows(published.read("inventory"), *INVENTORY.columns) == [
        (50, 2, 5, 0, None, at(2)),
        (54, 1, 0, 0, 10, at(4)),
    ]
    assert rows(published.read(REJECTED), "write_id", "reason") == [
        (3, "quantity:out_of_range"),
        (5, "product_id:unknown"),
    ]


def test_status_update_sets_updated_at_even_if_status_is_unchanged(
    store, stored, requests
):
    requests_df = requests(
        make_write_request(3, kinds.STATUS_UPDATE, order_id=1, order_status="PENDING"),
        make_write_request(4, kinds.STATUS_UPDATE, order_id=2, order_status="shipped"),
        make_write_request(
            5, kinds.STATUS_UPDATE, order_id=404, order_status="SHIPPED"
        ),
    )
    store.publish({"orders": stored(ORDERS)})
    published = updates.apply_status_updates(store, requests_df)
    assert rows(published.read("orders"), "order_id", "updated_at") == [
        (1, at(3)),
        (2, at(0)),
    ]
    assert rows(published.read(REJECTED), "reason") == [("order_status:not_allowed",)]


def test_checkout_is_accepted_or_quarantined_atomically(store, stored, requests):
    def make_checkout_requests(txn_id, quantity="1", reference=None):
        base_id = 10 * txn_id
        item = {"product_id": 1, "unit_price": "2"}
        shipment = {"carrier": "Post", "shipping_status": "PREPARING"}
        payment = {"payment_method": "PAYPAL", "payment_status": "PENDING"}
        return [
            make_write_request(
                base_id, kinds.NEW_ORDER, txn_id, customer_id=1, shipping_address="Oslo"
            ),
            make_write_request(
                base_id + 1, kinds.NEW_ITEM, txn_id, quantity="1", **item
            ),
            make_write_request(
                base_id + 2, kinds.NEW_ITEM, txn_id, quantity=quantity, **item
            ),
            make_write_request(
                base_id + 3,
                kinds.NEW_PAYMENT,
                txn_id,
                transaction_reference=reference,
                **payment,
            ),
            make_write_request(base_id + 4, kinds.NEW_SHIPMENT, txn_id, **shipment),
        ]

    requests_df = requests(
        *make_checkout_requests(1),
        *make_checkout_requests(2, quantity="0"),
        *make_checkout_requests(3, reference="T1"),
    )
    outcomes_df = checkout.accept_checkouts(store, requests_df, stored)
    assert rows(outcomes_df) == [
        (1, 5, "accepted"),
        (2, 5, "invalid"),
        (3, 5, "duplicate"),
    ]
    accepted = [
        rows(store.read(kind.table.name), "txn_id") for kind in kinds.CHECKOUT_KINDS
    ]
    assert accepted == [[(1,)], [(1,), (1,)], [(1,)], [(1,)]]
    assert rows(store.read("orders"), "order_status", "discount_amount") == [
        ("PENDING", 0)
    ]
    quarantined = rows(store.read(checkout.QUARANTINE), "outcome")
    assert quarantined == [("duplicate",)] * 5 + [("invalid",)] * 5


def test_deletes_restrict_cascade_and_set_null(stored, requests):
    targets = [(ORDERS, 1), (ORDERS, 2), (PRODUCTS, 1), (PRODUCTS, 2)]
    targets += [(CATEGORIES, 20), (CATEGORIES, 1)]
    requests_df = requests(
        *(
            make_write_request(n, kinds.DELETES[t], **{t.key: key})
            for n, (t, key) in enumerate(targets)
        )
    )
    allowed = {
        table: deletes.get_allowed_deletes(table, requests_df, stored)
        for table in kinds.DELETES
    }
    updated_tables = deletes.compute_tables_after_deletes(allowed, stored)
    remaining = {
        table.name: rows(updated_tables[table], table.key)
        for table in updated_tables.keys() - {CATEGORIES}
    }
    assert remaining == {
        "orders": [(1,)],
        "order_items": [(1,)],
        "products": [(1,)],
        "inventory": [],
        "customers": [(1,)],
    }
    assert rows(
        updated_tables[CATEGORIES], "category_id", "parent_id", "updated_at"
    ) == [
        (1, None, at(0)),
        (21, None, at(4)),
        (22, 21, at(0)),
    ]


def test_seed_load_is_idempotent_and_preserves_existing_rows(store, stored):
    store.publish({"categories": stored(CATEGORIES)})
    first = seeds.load_seed_rows(store, at(1))
    second = seeds.load_seed_rows(store, at(2))
    for name, count in (("categories", 12), ("suppliers", 3)):
        assert rows(second.read(name)) == rows(first.read(name))
        assert first.read(name).count() == count
    assert rows(first.read("categories"), "category_id", "name")[0] == (1, "old 1")
