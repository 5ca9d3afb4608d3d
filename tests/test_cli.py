import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.small_shop import GOLD_ROWS, HISTORY, order
from tests.support import at, record, rows, write_export, write_parquet
from tillwater.cli import main, discover_queries
from tillwater.history.backfill import GOLD_SNAPSHOTS
from tillwater.model.shop import CUSTOMERS, ORDERS, PAYMENTS
from tillwater.plans.gold import PRODUCT_PERFORMANCE


@pytest.fixture
def export(tmp_path) -> str:
    return write_export(
        tmp_path / "export",
        **{
            f"bronze_{table.name}": row_versions
            for table, row_versions in HISTORY.items()
        },
        bronze_customers=[record(CUSTOMERS, 1, deleted_at=at(0)), record(CUSTOMERS, 2)],
        src_orders=[order(5, "PENDING", 6), order(6, "PENDING", -50)],
        etl_watermarks=[
            {"table_name": "orders", "watermark_value": at(4), "last_run": at(5)}
        ],
    )


@pytest.fixture
def run(spark, lake, store, export, tmp_path):
    """Load the export into the lake and provide a CLI runner that returns the exit code."""

    def run_command(command: str) -> int:
        paths = dict(
            lake=lake.root, store=store.root, export=export, inbox=tmp_path / "inbox"
        )
        return main([arg.format(**paths) for arg in command.split()], spark)

    assert run_command("adopt --lake {lake} --export {export}") == 0
    return run_command


def test_daily_run_produces_queryable_lake(run, lake, store):
    assert (
        run(
            "daily --lake {lake} --export {export} --tables orders --run-time 2025-03-02"
        )
        == 0
    )
    assert rows(lake.gold.read(PRODUCT_PERFORMANCE)) == GOLD_ROWS
    assert rows(lake.cursors.read()) == [("orders", at(6), at(24))]
    assert run("query top_products {lake} --store {store}") == 0
    assert rows(store.read("top_products"), "revenue_rank", "product_id") == [
        (1, 10),
        (2, 11),
    ]


def test_query_accepts_parameters_and_output_is_readable_by_external_tools(run, capsys):
    assert run("query top_products {export} --set colour=red") == 1
    for count in (2, 1):
        assert (
            run(f"query top_products {{export}} --store {{store}} --set count={count}")
            == 0
        )
    assert run("locate --store {store} top_products") == 0
    assert run("expired --store {store} --keep 1") == 0
    current_path, expired_path = capsys.readouterr().out.split()
    assert (
        pq.read_table(current_path).num_rows,
        pq.read_table(expired_path).num_rows,
    ) == (1, 2)


def test_pipeline_steps_run_individually(run, lake, caplog):
    assert run("gate --lake {lake}") == 1
    assert run("extract --lake {lake} --export {export} --tables products orders") == 1
    assert (
        run("silver --lake {lake} --tables orders order_items products customers:email")
        == 0
    )
    assert [lake.silver.read(name).count() for name in ("orders", "customers")] == [
        5,
        1,
    ]
    assert run("gate --lake {lake}") == 0
    assert run("gate --lake {lake} --table orders:customer_id") == 1
    assert (
        run("gate --lake {lake} --checks not_null ranges lengths allowed_values") == 0
    )
    assert run("gate --lake {lake} --checks foreign_keys") == 1
    assert (
        "order_items.order_id failed the rule foreign_keys: 1 violations" in caplog.text
    )
    assert run("gold --lake {lake}") == 0
    assert (
        "key_unique: 4 violations in 5 rows" in caplog.text
        and "Desk lamp" in caplog.text
    )


def test_daily_run_exits_nonzero_when_retry_fails(run):
    assert (
        run("daily --lake {lake} --export {export} --tables products --retry-seconds 0")
        == 1
    )


def test_maintenance_commands(run, lake, store, tmp_path):
    write_parquet(
        tmp_path / "inbox" / "a.parquet", PAYMENTS.schema, [record(PAYMENTS, 1)]
    )
    for command in (
        "recover --lake {lake} --export {export}",
        "ingest-files --lake {lake} --inbox {inbox} --table payments",
        "repair-cursors --lake {lake}",
        "replay --lake {lake} --fallback {store}",
        "compact --lake {lake} --store {store} --table products",
        "erase --lake {lake} --store {store}",
        "backfill --lake {lake} 2025-04-01",
        "seed --store {store}",
    ):
        assert run(command) == 0
    assert (6,) in rows(lake.current(ORDERS), "order_id")
    assert lake.cursors.position(PAYMENTS) == at(0)
    assert [store.read(name).count() for name in ("products", "suppliers")] == [5, 3]
    assert rows(store.read("customers"), "email") == [("ERASED",), ("x",)]
    assert lake.gold.read(GOLD_SNAPSHOTS).count() == len(GOLD_ROWS)


def test_extract_accepts_custom_table_and_watermark_column(run, lake, export):
    visits = {"visit_id": [1, 2], "seen": [at(3), None], "tags": [["a"], []]}
    pq.write_table(pa.table(visits), f"{export}/src_visits.parquet")
    initial_tables = lake.bronze.store.snapshot().tables()
    table_args = (
        "visits:seen nowhere orders:colour payments:amount ../export/src_visits"
    )
    assert (
        run(f"extract --lake {{lake}} --export {{export}} --tables {table_args}") == 1
    )
    assert lake.bronze.store.snapshot().tables() == [*initial_tables, "visits"]
    assert list(lake.bronze.batches(ORDERS)) == ["adopted"]
    assert rows(lake.bronze.store.read("visits"), *visits) == [(1, at(3), ["a"])]
    assert rows(lake.cursors.read().drop("last_run")) == [
        ("orders", at(4)),
        ("visits", at(3)),
    ]


def test_repair_commands(spark, run, lake):
    assert run("expose --lake {lake} --database shop") == 0
    assert run("bootstrap --lake {lake} --export {export}") == 0
    assert run("withdraw --lake {lake} 2025-03-01T04:00 2025-03-02") == 0
    assert rows(spark.table("shop.orders"), "order_status") == [("DELIVERED",)] * 3
    assert run("hard-deletes --lake {lake} --export {export}") == 0
    assert spark.table("shop.product_performance").isEmpty()


def test_stream_terminates_after_processing_available_files(run, store, tmp_path):
    input_path = tmp_path / "inbox" / "orders" / "a.parquet"
    write_parquet(input_path, ORDERS.landed_schema, HISTORY[ORDERS])
    assert run("stream orders --inbox {inbox} --store {store}") == 0
    assert store.read("orders").count() == 4


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())
