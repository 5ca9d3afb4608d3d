"""Tests for streaming jobs, which restart from their checkpoint after each file delivery."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.small_shop import GOLD_ROWS, HISTORY, item, order, make_product
from tests.support import at, make_df, record, make_write_request, rows, write_parquet
from tillwater.model import requests as kinds
from tillwater.model.shop import ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tillwater.plans.silver import rebuild_silver
from tillwater.sources.store import Store
from tillwater.streaming import orders, validation
from tillwater.streaming.layers import gold_stream, silver_stream
from tillwater.writes.statements import REJECTED


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that adds a file per named input, runs the job and returns its output."""
    file_ids = count()

    def run(job, **records_by_input):
        for name, schema in job.inputs.items():
            (tmp_path / "inbox" / name).mkdir(parents=True, exist_ok=True)
            if name in records_by_input:
                path = tmp_path / "inbox" / name / f"{next(file_ids)}.parquet"
                write_parquet(path, schema, records_by_input[name])
        job.catch_up(Store(spark, store.root), str(tmp_path / "inbox"))
        return store.read(job.output)

    return run


def delete_last_checkpoint_commit(store) -> None:
    """Simulate a crash between publishing a batch and checkpointing it, so Spark replays it."""
    (commits_dir,) = Path(store.root).glob("_progress/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in [
        *commits_dir.glob(f"{last_commit.name}*"),
        *commits_dir.glob(f".{last_commit.name}.*"),
    ]:
        path.unlink()


def placed(key: int, minutes: float, status: str = "PENDING", **overrides) -> dict:
    return order(key, status, 99, created_at=at(minutes=minutes), **overrides)


def test_late_arriving_version_does_not_overwrite_newer_version(deliver):
    job = silver_stream(ORDERS)
    deliver(job, orders=[order(1, "SHIPPED", 5), order(2, "PENDING", 1)])
    manual_correction = order(2, "CANCELLED", 1, landed_at=at(9))
    silver_df = deliver(job, orders=[order(1, "PENDING", 1), manual_correction])
    assert rows(silver_df, "order_id", "order_status") == [
        (1, "SHIPPED"),
        (2, "CANCELLED"),
    ]


def test_silver_streamed_from_bronze_matches_full_rebuild(spark, lake):
    for batch_id, records in enumerate([HISTORY[ORDERS][1::2], HISTORY[ORDERS][::2]]):
        lake.bronze.append(
            ORDERS, f"load-{batch_id}", make_df(spark, ORDERS.schema, records), at(9)
        )
        silver_stream(ORDERS).catch_up(lake.silver, lake.bronze.store.root)
    streamed_rows = rows(lake.silver.read("orders"))
    rebuild_silver(lake, [ORDERS])
    assert streamed_rows == rows(lake.silver.read("orders")) and len(streamed_rows) == 4


def test_polling_stream_picks_up_new_files(store, tmp_path):
    (tmp_path / "orders").mkdir()
    query = silver_stream(ORDERS).start(
        store, str(tmp_path), every=timedelta(seconds=0.2)
    )
    try:
        write_parquet(
            tmp_path / "new.parquet", ORDERS.landed_schema, [order(1, "PENDING", 1)]
        )
        (tmp_path / "new.parquet").rename(tmp_path / "orders" / "new.parquet")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.read("orders").count() == 1


def test_gold_handles_out_of_order_changes(deliver, store):
    assert deliver(gold_stream(), order_items=HISTORY[ORDER_ITEMS]).isEmpty()
    gold_df = deliver(gold_stream(), orders=HISTORY[ORDERS], products=HISTORY[PRODUCTS])
    assert rows(gold_df) == GOLD_ROWS
    delete_last_checkpoint_commit(store)
    after_return_df = deliver(gold_stream(), orders=[order(1, "RETURNED", 9)])
    assert rows(after_return_df) == [(10, "Desk lamp", 3, Decimal("30.00"))]


def test_gold_ignores_duplicates_and_null_join_keys(deliver):
    deliver(
        gold_stream(), **{table.name: records for table, records in HISTORY.items()}
    )
    gold_df = deliver(
        gold_stream(),
        orders=[order(None, "DELIVERED", 5), order(1, None, 5)] * 2,
        order_items=[item(8, None, 10, 1, "1.00", 5), item(9, 3, 12, 2, "14.00", 5)]
        * 2,
        products=[
            make_product(None, "Vase", 5),
            make_product(10, "", 5),
            make_product(12, None, 5),
        ]
        * 2,
    )
    assert rows(gold_df) == [
        (10, "", 3, Decimal("30.00")),
        (12, None, 2, Decimal("14.00")),
    ]


def test_order_counts_once_per_sliding_window_even_when_late(deliver):
    deliver(orders.build_order_rate_job(), orders=[placed(1, 0), placed(2, 500_000)])
    rates_df = deliver(
        orders.build_order_rate_job(), orders=[placed(1, 0, "SHIPPED"), placed(3, 15)]
    )
    expected_counts = zip(range(-45, 30, 15), (1, 2, 2, 2, 1), strict=True)
    assert rows(rates_df)[:-4] == [
        (at(minutes=start), at(1, minutes=start), n) for start, n in expected_counts
    ]


def test_batch_that_fails_before_publish_is_reprocessed_on_restart(deliver):
    def fail_batch(draft, batch):
        raise OSError("the lake is down")

    with pytest.raises(StreamingQueryException, match="the lake is down"):
        deliver(
            replace(orders.build_order_rate_job(), apply=fail_batch),
            orders=[placed(1, 0), placed(1, 0)],
        )
    assert rows(deliver(orders.build_order_rate_job()), "orders_placed") == [(1,)] * 4


def test_late_order_merges_sessions_and_replay_is_idempotent(deliver, store):
    isolated_orders = [
        placed(1, 0),
        placed(2, 60),
        placed(3, 90.001),
        placed(4, 30, customer_id=2),
    ]
    assert orders.filter_multi_order_sessions(
        deliver(orders.build_session_job(), orders=isolated_orders)
    ).isEmpty()
    deliver(orders.build_session_job(), orders=[placed(5, 30), placed(1, 0, "SHIPPED")])
    delete_last_checkpoint_commit(store)
    sessions_df = deliver(orders.build_session_job(), orders=[placed(5, 30)])
    assert rows(orders.filter_multi_order_sessions(sessions_df)) == [
        (1, at(0), at(1), 3)
    ]


def test_payments_match_within_24_hours_regardless_of_arrival_order(deliver):
    def make_payment(key, order_id, payment_date, status="COMPLETED"):
        return record(
            PAYMENTS,
            key,
            order_id=order_id,
            payment_date=payment_date,
            payment_status=status,
        )

    job = orders.build_payment_match_job()
    initial_df = deliver(
        job, orders=[placed(1, 0), placed(2, 0)], payments=[make_payment(10, 3, at(0))]
    )
    assert rows(initial_df, "order_id", "payment_id") == [(1, None), (2, None)]
    later_payments = [
        make_payment(11, 1, at(24)),
        make_payment(12, 1, at(1)),
        make_payment(13, 2, at(24, microseconds=1)),
        make_payment(14, 2, at(microseconds=-1)),
        make_payment(15, 2, at(1), "FAILED"),
    ]
    final_df = deliver(
        job, orders=[placed(3, 0), placed(1, 0, "SHIPPED")], payments=later_payments
    )
    assert rows(final_df, "order_id", "payment_id") == [
        (1, 11),
        (1, 12),
        (2, None),
        (3, 10),
    ]


def test_orders_stall_as_event_time_advances_and_clear_on_update(deliver):
    def get_stalled_orders(*records):
        return rows(
            deliver(orders.build_stalled_orders_job(), orders=records),
            "order_id",
            "idle_days",
        )

    assert (
        get_stalled_orders(
            order(1, "PENDING", 0), order(2, "DELIVERED", 0), order(3, "SHIPPED", 168)
        )
        == []
    )
    assert get_stalled_orders(order(4, "CANCELLED", 191), order(2, "PENDING", -1)) == [
        (1, 7)
    ]
    assert get_stalled_orders(order(1, "PROCESSING", 400)) == [(3, 9)]


def test_each_statement_is_routed_and_counted_once(deliver, store):
    def make_update(write_id, status):
        fields = {"order_id": 1, "order_status": status, "issued_at": at(0.9)}
        return make_write_request(write_id, kinds.STATUS_UPDATE, **fields)

    job = validation.build_validation_job()
    deliver(job, write_requests=[make_update(1, "SHIPPED"), make_update(2, "LOST")])
    delete_last_checkpoint_commit(store)
    unknown_kind = make_update(3, "SHIPPED") | {"verb": "SET"}
    counts_df = deliver(job, write_requests=[make_update(1, "SHIPPED"), unknown_kind])
    assert rows(counts_df) == [
        (at(0), "orders", "SET", 0, 1),
        (at(0), "orders", "UPDATE", 1, 1),
    ]
    assert rows(store.read(validation.ACCEPTED), "write_id") == [(1,)]
    assert rows(store.read(REJECTED), "write_id", "reason") == [
        (2, "order_status:not_allowed"),
        (3, "unknown_kind"),
    ]
