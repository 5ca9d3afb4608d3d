from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.small_shop import order
from tests.support import at, make_df, record, rows
from tillwater.errors import RowCountMismatchError, SchemaMismatchError
from tillwater.ingest import foreign_files, upkeep
from tillwater.ingest.foreign_files import group_files_by_schema, ingest_files
from tillwater.model.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from tillwater.operators.versions import current_rows
from tillwater.sources import files


def write_with_inferred_schema(path, product: dict, *excluded_columns: str) -> None:
    """Write one row to Parquet, simulating a tool that infers the schema from the values."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([product]).drop_columns(list(excluded_columns)), path
    )


def test_ingestion_normalizes_schemas_and_is_idempotent(lake, tmp_path):
    inbox = tmp_path / "inbox"
    write_with_inferred_schema(inbox / "a.parquet", record(PRODUCTS, 1, price="9.99"))
    wide_decimal_row = record(PRODUCTS, 2, price="1234.50", deleted_at=at(1))
    write_with_inferred_schema(inbox / "b [2] 50%.parquet", wide_decimal_row)
    float_row = record(PRODUCTS, 3) | {
        "price": 0.1 + 0.2,
        "supplier_id": 7.0,
        "note": "extra",
    }
    write_with_inferred_schema(
        inbox / "old" / "c.parquet", float_row, "deleted_at", "landed_at"
    )

    for _ in range(2):
        ingest_files(lake.bronze, PRODUCTS, str(inbox), at(5))
    bronze_df = lake.bronze.read(PRODUCTS)
    assert bronze_df.schema == PRODUCTS.landed_schema
    assert rows(
        bronze_df, "product_id", "price", "supplier_id", "deleted_at", "landed_at"
    ) == [
        (1, Decimal("9.99"), None, None, at(0)),
        (2, Decimal("1234.50"), None, at(1), at(0)),
        (3, Decimal("0.30"), 7, None, at(5)),
    ]


def test_missing_required_column_aborts_ingestion(lake, tmp_path):
    write_with_inferred_schema(tmp_path / "inbox" / "a.parquet", record(PRODUCTS, 1))
    write_with_inferred_schema(
        tmp_path / "inbox" / "b.parquet", record(PRODUCTS, 2), "price"
    )
    with pytest.raises(SchemaMismatchError, match="price"):
        ingest_files(lake.bronze, PRODUCTS, str(tmp_path / "inbox"), at(5))
    assert lake.bronze.batches(PRODUCTS) == {}


def test_each_file_version_is_ingested_exactly_once(lake, tmp_path, monkeypatch):
    monkeypatch.setattr(foreign_files, "FILES_PER_BATCH", 1)

    def ingest(**keys_by_filename: int) -> list[int]:
        for name, key in keys_by_filename.items():
            write_with_inferred_schema(
                tmp_path / "inbox" / name, record(PRODUCTS, key), "landed_at"
            )
        batches = ingest_files(lake.bronze, PRODUCTS, str(tmp_path / "inbox"), at(5))
        return [batch.row_count for batch in batches]

    assert [ingest(daily=1), ingest(daily=2), ingest(a=3, b=4), ingest()] == [
        [1],
        [1],
        [1, 1],
        [],
    ]
    actual = rows(lake.bronze.read(PRODUCTS), "landed_at", "product_id")
    assert actual == [(at(5, microseconds=n), n + 1) for n in range(4)]


def test_files_are_grouped_by_schema_on_local_and_hadoop_filesystems(spark, tmp_path):
    for name, price in (("a", "1.00"), ("b", "2.00"), ("c", "10.00")):
        write_with_inferred_schema(tmp_path / name, record(PRODUCTS, 1, price=price))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./in", tmp_path.as_uri()
    )
    for base_uri in (f"file:{tmp_path}", "viewfs://far/in"):
        groups = group_files_by_schema(files.list_files(spark, base_uri).select("path"))
        assert sorted(groups) == [[f"{base_uri}/a", f"{base_uri}/b"], [f"{base_uri}/c"]]


def test_manifest_counts_replayed_and_late_rows(spark):
    row_versions = [
        (1, 5, 10),
        (2, 6, 10),
        (2, 6, 20),
        (2, 6, 20),
        (3, 1, 20),
        (1, 5, 30),
        (4, 25, 30),
    ]
    history_df = make_df(
        spark,
        ORDERS.landed_schema,
        (
            order(key, "PENDING", update_hour, landed_at=at(batch_hour))
            for key, update_hour, batch_hour in row_versions
        ),
    )
    manifest_df = upkeep.build_batch_manifest({ORDERS: history_df})
    count_columns = ("row_count", "distinct_ids", "replayed_rows", "late_rows")
    assert rows(manifest_df, "batch_label", *count_columns) == [
        ("orders_20250301_100000", 2, 2, 0, 0),
        ("orders_20250301_200000", 3, 2, 2, 1),
        ("orders_20250302_060000", 2, 2, 1, 1),
    ]


@pytest.fixture
def corrected_and_restored(spark):
    row_versions = [
        record(ORDER_ITEMS, 1, quantity=quantity, landed_at=at(batch_hour))
        for batch_hour, quantity in ((1, 1), (1, 1), (2, 5), (3, 1))
    ]
    return make_df(spark, ORDER_ITEMS.landed_schema, row_versions)


def test_compaction_preserves_distinct_versions_and_current_row(
    store, corrected_and_restored
):
    compacted_df = upkeep.compact(corrected_and_restored, ORDER_ITEMS, store)
    assert rows(compacted_df, "quantity", "first_landed_at", "landed_at", "copies") == [
        (1, at(1), at(3), 3),
        (5, at(2), at(2), 1),
    ]
    assert rows(current_rows(compacted_df, ORDER_ITEMS), "quantity") == [(1,)]


def test_compaction_is_not_published_on_row_count_mismatch(
    store, corrected_and_restored, monkeypatch
):
    original_fn = upkeep.distinct_images
    monkeypatch.setattr(
        upkeep, "distinct_images", lambda *args: original_fn(*args).where("copies > 1")
    )
    with pytest.raises(RowCountMismatchError, match="3 of 4"):
        upkeep.compact(corrected_and_restored, ORDER_ITEMS, store)
    assert "order_items" not in store.snapshot()
