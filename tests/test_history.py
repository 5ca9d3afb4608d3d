from datetime import date
from decimal import Decimal

from tests.small_shop import HISTORY, order
from tests.support import at, make_df, record, rows, write_export
from tillwater.history.backfill import GOLD_SNAPSHOTS, backfill_gold
from tillwater.history.erasure import erase_deleted_customer_pii
from tillwater.history.orders import daily_backlog, status_transitions
from tillwater.model.shop import CUSTOMERS, ORDERS
from tillwater.sources.export import Export


def test_status_duration_starts_at_first_version_and_median_is_exact(spark):
    versions = [order(key, "PENDING", 0) for key in (1, 2, 3, 4)] + [
        order(1, "PENDING", 0.5)
    ]
    versions += [
        order(key, "SHIPPED", hours) for key, hours in ((1, 1), (2, 2), (3, 5), (4, 40))
    ]
    assert rows(status_transitions(make_df(spark, ORDERS.landed_schema, versions))) == [
        ("PENDING", "SHIPPED", 4, 12.0, 3.5, 40.0)
    ]


def test_daily_backlog_carries_forward_unchanged_orders(spark):
    versions = [
        order(1, "PENDING", 1),
        order(2, "PENDING", 2),
        order(2, "SHIPPED", 24 * 4),
    ]
    assert rows(daily_backlog(make_df(spark, ORDERS.landed_schema, versions))) == [
        (date(2025, 3, 1), "PENDING", 2, Decimal("2.00")),
        (date(2025, 3, 5), "PENDING", 1, Decimal("1.00")),
        (date(2025, 3, 5), "SHIPPED", 1, Decimal("1.00")),
    ]


def test_backfill_rerun_overwrites_only_requested_snapshot(spark, store, tmp_path):
    first_date = date(2025, 3, 2)
    second_date = date(2025, 3, 3)
    tables = {f"bronze_{table.name}": versions for table, versions in HISTORY.items()}
    export = Export(spark, write_export(tmp_path / "before", **tables))
    backfill_gold(store, export, [second_date, first_date])
    assert (
        rows(store.read(GOLD_SNAPSHOTS), "as_of")
        == [(first_date,)] * 2 + [(second_date,)] * 2
    )

    tables["bronze_orders"] = [order(1, "RETURNED", 5)]
    backfill_gold(
        store, Export(spark, write_export(tmp_path / "after", **tables)), [second_date]
    )
    assert rows(store.read(GOLD_SNAPSHOTS), "as_of") == [(first_date,)] * 2


def test_pii_erasure_covers_all_versions_and_is_idempotent(spark, store):
    # The personal data is synthetic.
    pii = {
        "email": "ana@example.test",
        "phone": "555 0100",
        "city": "Oslo",
        "country": "Norway",
    }
    customers = [
        record(CUSTOMERS, 1, **pii),
        record(CUSTOMERS, 1, updated_at=at(1), deleted_at=at(1), **pii),
        record(CUSTOMERS, 2, deleted_at=at(0), **pii),
        record(CUSTOMERS, 2, updated_at=at(1), **pii),
    ]
    orders = [
        record(ORDERS, key, customer_id=key, total_amount="7.00")
        for key in (1, 1, 2, 404)
    ]
    first_run = erase_deleted_customer_pii(
        store,
        make_df(spark, CUSTOMERS.landed_schema, customers),
        make_df(spark, ORDERS.landed_schema, orders),
    )
    assert rows(first_run.read("customers"), "customer_id", "last_name", *pii) == (
        [(1, "ERASED", "ERASED", None, None, "Norway")] * 2
        + [(2, "x", *pii.values())] * 2
    )
    assert rows(first_run.read("orders"), "shipping_address", "total_amount") == (
        [("ERASED", Decimal("7.00"))] * 2 + [("x", Decimal("7.00"))] * 2
    )
    second_run = erase_deleted_customer_pii(
        store, first_run.read("customers"), first_run.read("orders")
    )
    assert all(
        rows(second_run.read(name)) == rows(first_run.read(name))
        for name in ("customers", "orders")
    )
