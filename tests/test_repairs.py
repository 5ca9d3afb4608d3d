"""Tests for the lake lifecycle: bootstrapping from an export, reruns and repairs."""

from decimal import Decimal

import pytest

from tests.small_shop import HISTORY, item, order
from tests.support import (
    at,
    make_df,
    record,
    make_write_request,
    rows,
    measure_job,
    write_export,
)
from tillwater.ingest.withdrawal import quarantine_table_name, quarantine_rows
from tillwater.model.requests import STATUS_UPDATE
from tillwater.model.shop import (
    CATEGORIES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SILVER_TABLES,
)
from tillwater.plans import queries, repairs
from tillwater.plans.gold import GOLD_INPUTS, PRODUCT_PERFORMANCE
from tillwater.plans.silver import merge_into_silver, rebuild_silver
from tillwater.sources.export import Export
from tillwater.writes.updates import apply_status_updates


@pytest.fixture
def export(spark, tmp_path) -> Export:
    watermarks = [
        {"table_name": name, "watermark_value": at(4), "last_run": at(5)}
        for name in ("orders", "payments")
    ]
    export_dir = write_export(
        tmp_path / "export",
        **{f"bronze_{table.name}": records for table, records in HISTORY.items()},
        src_orders=[order(1, "DELIVERED", 3), order(2, "RETURNED", 4)],
        src_payments=[
            record(PAYMENTS, 1, updated_at=at(1)),
            record(PAYMENTS, 2, updated_at=at(2)),
        ],
        src_categories=[record(CATEGORIES, 1)],
        etl_watermarks=watermarks,
        write_requests=[
            make_write_request(1, STATUS_UPDATE, order_id=1, order_status="RETURNED")
        ],
    )
    return Export(spark, export_dir)


@pytest.fixture
def adopted(lake, export):
    return lake.adopt_cursors(export).adopt_history(export, SILVER_TABLES)


def test_rebuild_and_merge_do_not_restore_deleted_orders(spark, adopted):
    rebuild_silver(adopted, GOLD_INPUTS)
    repairs.remove_deleted_orders(adopted, spark.range(2, 5).toDF("order_id"))
    assert rows(adopted.gold.read(PRODUCT_PERFORMANCE)) == [
        (10, "Desk lamp", 3, Decimal("30.00"))
    ]

    rebuild_silver(adopted, [ORDERS, ORDER_ITEMS])
    late_items_df = make_df(
        spark, ORDER_ITEMS.landed_schema, [item(8, 1, 10, 1, "1.00", 9)]
    )
    with adopted.silver.draft() as draft:
        merge_into_silver(draft, ORDER_ITEMS, late_items_df)
    assert rows(adopted.current(ORDERS), "order_id") == [(2,), (3,), (4,)]
    assert rows(adopted.current(ORDER_ITEMS), "order_id") == [(2,), (3,), (3,), (4,)]
    assert adopted.history(ORDERS).count() == len(HISTORY[ORDERS])


def test_rollback_quarantines_rows_once_and_rewinds_watermark(adopted):
    for _ in range(2):
        repairs.roll_back_load(adopted, [ORDERS], at(3), at(4), at(9))
    assert rows(
        adopted.bronze.store.read(quarantine_table_name(ORDERS)), "order_id"
    ) == [(1,)]
    assert rows(adopted.current(ORDERS), "order_id", "order_status")[0] == (
        1,
        "PENDING",
    )
    assert adopted.cursors.position(ORDERS) == at(3)


def test_quarantine_scans_batch_at_most_twice(spark, lake):
    records = [order(key, "PENDING", key % 5) for key in range(200)]
    lake.bronze.append_stamped(
        ORDERS, "mixed", make_df(spark, ORDERS.landed_schema, records)
    )
    metrics = measure_job(
        spark, lambda: quarantine_rows(lake, [ORDERS], at(3), at(4), at(9))
    )
    assert metrics.read <= 2 * len(records)
    assert lake.bronze.store.read(quarantine_table_name(ORDERS)).count() == 40
    assert lake.history(ORDERS).count() == 160


def test_quarantine_skips_clean_batches_and_is_idempotent(spark, adopted):
    undated_record = record(ORDERS, None, updated_at=None)
    for name, hours in {"bad": 5, "later": 7}.items():
        adopted.bronze.append(
            ORDERS, name, make_df(spark, ORDERS.schema, [undated_record] * 2), at(hours)
        )
    bronze = adopted.bronze.store
    clean_folders = bronze.snapshot().folders(ORDERS.name, ["later"])
    versions = []
    for _ in range(2):
        quarantine_rows(adopted, SILVER_TABLES, at(3), at(6), at(9))
        snapshot = bronze.snapshot()
        versions.append({name: snapshot.version(name) for name in snapshot.tables()})
    assert (
        versions[0] == versions[1]
        and snapshot.folders(ORDERS.name, ["later"]) == clean_folders
    )
    quarantined_ids = rows(bronze.read(quarantine_table_name(ORDERS)), "order_id")
    assert quarantined_ids == [(1,), (2,), (4,), (None,), (None,)]
    assert adopted.cursors.position(ORDERS) == at(3)


def test_rollback_diff_compares_only_affected_id_range(spark, tmp_path):
    orders = [order(key, "PENDING", 1) for key in range(1000)]
    orders += [order(995, "SHIPPED", 3), order(1000, "PENDING", 3)]
    export_dir = write_export(tmp_path / "export", bronze_orders=orders)
    diff_df = queries.roll_back_bad_batches(spark, export_dir, at(3), at(4))
    assert measure_job(spark, diff_df.collect).shuffled < 20
    assert rows(diff_df, "row_id", "change_type") == [
        (995, "changed"),
        (1000, "removed"),
    ]


def test_rollback_diff_includes_replays_and_null_ids_but_not_stale_rows(
    spark, tmp_path
):
    def make_version(
        key: int | None, updated_hours: float | None, landed_hours: float | None
    ) -> dict:
        timestamps = (
            None if hours is None else at(hours)
            for hours in (updated_hours, landed_hours)
        )
        return record(
            ORDER_ITEMS, key, **dict(zip(("updated_at", "landed_at"), timestamps))
        )

    valid_rows = [
        make_version(1, 1, 1),
        make_version(2, 2, 2),
        make_version(3, None, None),
        make_version(5, 1, 5),
        make_version(None, 1, 1),
    ]
    bad_rows = [
        make_version(1, 1, 3),
        make_version(2, 1, 3),
        make_version(3, None, 3),
        make_version(4, 3, 3),
        make_version(5, 1, 3),
    ]
    export_dir = write_export(
        tmp_path / "export", bronze_order_items=[*valid_rows, *bad_rows] * 2
    )
    diff_df = queries.roll_back_bad_batches(spark, export_dir, at(3), at(4))
    assert rows(diff_df, "row_id", "change_type", "updated_at", "landed_at") == [
        (1, "changed", at(1), at(1)),
        (3, "changed", None, None),
        (4, "removed", None, None),
        (None, "added", at(1), at(1)),
        (None, "removed", None, None),
    ]


def test_status_updates_are_logged_in_separate_audit_table(store, export):
    store.publish({ORDERS.name: export.scan(ORDERS)})
    snapshot = apply_status_updates(store, export.write_requests())
    assert snapshot.read(ORDERS.name).columns == ORDERS.columns
    assert rows(snapshot.read("orders_audit")) == [(1, "updated", 1)]
