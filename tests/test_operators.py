"""Tests for row versioning, ranking, schema conformance and keyed change operators."""

import hashlib
import math
from datetime import datetime
from decimal import Decimal
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from tests.support import HYPOTHESIS_SETTINGS, at, make_df, record, rows
from tillwater.errors import SchemaMismatchError
from tillwater.model.shop import CUSTOMERS, INVENTORY, PRODUCTS
from tillwater.operators import changes, ranking
from tillwater.operators.conform import apply_defaults, conform_to_schema
from tillwater.operators.frames import literal_frame
from tillwater.operators.versions import current_rows, deduplicate_versions


def make_customer(key, city, updated_at, landed=0):
    return record(
        CUSTOMERS, key, city=city, updated_at=updated_at, landed_at=at(landed)
    )


@pytest.fixture
def history(spark):
    versions = [
        make_customer(1, "newer", at(2), landed=3),
        make_customer(1, "restored backup", at(1), landed=9),
        make_customer(2, "before the fix", at(1), landed=2),
        make_customer(2, None, at(1), landed=3),
        make_customer(3, "undated", None, landed=9),
        make_customer(3, "dated", at(1)),
        make_customer(None, "older", at(1)),
        make_customer(None, "keyless", at(2)),
    ]
    return make_df(spark, CUSTOMERS.landed_schema, versions * 2)


def test_current_rows_selects_latest_by_update_then_ingestion_time(history):
    assert rows(current_rows(history, CUSTOMERS), "customer_id", "city") == [
        (1, "newer"),
        (2, None),
        (3, "dated"),
        (None, "keyless"),
    ]


def test_deduplicate_versions_keeps_one_row_per_key_and_update_time(history):
    assert deduplicate_versions(history, CUSTOMERS).count() == 7


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from("aaab"), st.integers(-3, 3)), min_size=20, max_size=80
    )
)
def test_running_totals_and_order_statistics(spark, many_partitions, pairs):
    indexed_rows = [(group, value, index) for index, (group, value) in enumerate(pairs)]
    df = literal_frame(spark, indexed_rows, "grp string, value int, place int")
    expected_totals, expected_medians = [], []
    for group in sorted({group for group, _ in pairs}):
        group_rows = sorted(
            (-value, index)
            for row_group, value, index in indexed_rows
            if row_group == group
        )
        sums = list(accumulate(-negated for negated, _ in group_rows))
        expected_totals += [
            (index, total, sums[-1]) for (_, index), total in zip(group_rows, sums)
        ]
        expected_medians.append(
            (group, -group_rows[-math.ceil(len(group_rows) / 2)][0])
        )

    order_by = [desc("value"), "place"]
    totals_df = ranking.running_totals(df, order_by, {"sum": col("value")}, ["grp"])
    ranked_groups = ranking.rank_values(df, "value", ["grp"]).groupBy("grp")
    assert rows(totals_df, "place", "sum", "sum_total") == sorted(expected_totals)
    assert (
        rows(ranked_groups.agg(ranking.value_at_rank("value", col("group_size") / 2)))
        == expected_medians
    )


def test_sample_is_reproducible_and_ignores_duplicates(spark):
    ids_df = spark.range(200).union(spark.range(5))
    sorted_keys = sorted(
        range(200), key=lambda key: hashlib.md5(f"7:{key}".encode()).hexdigest()
    )
    sample_df = ranking.sample_keys(ids_df, "id", 30, seed=7)
    assert rows(sample_df, "draw_number", "id") == list(enumerate(sorted_keys[:30], 1))
    assert ranking.sample_keys(spark.range(3), "id", 30, seed=7).count() == 3


def test_conform_matches_columns_by_name_and_casts_types(spark):
    drifted_df = (
        make_df(spark, PRODUCTS.schema, [record(PRODUCTS, 1)])
        .select(PRODUCTS.columns[::-1])
        .drop("description")
        .withColumns(
            {
                "price": lit(19.985),
                "deleted_at": lit(None).cast("int"),
                "updated_at": lit(str(datetime(2025, 3, 1, 5))).cast("timestamp_ntz"),
                "extra": lit(1),
            }
        )
    )
    conformed_df = conform_to_schema(drifted_df, PRODUCTS)
    assert conformed_df.dtypes == [
        (f.name, f.type.simpleString()) for f in PRODUCTS.fields
    ]
    actual = rows(conformed_df, "price", "description", "updated_at")
    assert actual == [(Decimal("19.99"), None, at(5))]


def test_conform_rejects_missing_required_columns_and_lossy_casts(spark):
    product_df = make_df(spark, PRODUCTS.schema, [record(PRODUCTS, 1)])
    with pytest.raises(SchemaMismatchError, match="sku"):
        conform_to_schema(product_df.drop("sku"), PRODUCTS)
    for column, value in (("price", 1e12), ("deleted_at", 5), ("supplier_id", 2.5)):
        with pytest.raises(Exception, match=f"a value of {column} does not fit"):
            conform_to_schema(
                product_df.withColumn(column, lit(value)), PRODUCTS
            ).collect()


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    null_value_df = literal_frame(spark, [[None]], "reorder_level int")
    columns = ("quantity", "reorder_level", "updated_at")
    assert rows(apply_defaults(null_value_df, INVENTORY, lit(at(1))), *columns) == [
        (0, None, at(1))
    ]
    missing_columns_df = spark.range(1)
    assert rows(
        apply_defaults(missing_columns_df, INVENTORY, lit(at(1))), *columns
    ) == [(0, 10, at(1))]


@pytest.fixture
def stored(spark):
    records = [("a", 1, "old"), ("b", 2, "old")]
    return literal_frame(spark, records, "key string, id int, note string")


@pytest.fixture
def edits(spark):
    records = [("a", 7, "x"), ("a", 8, None), ("c", 6, "last"), ("c", 5, "first")]
    return literal_frame(spark, records, "key string, id int, note string")


def test_insert_if_absent_prefers_existing_row_then_first_change(spark, stored, edits):
    null_keys_df = literal_frame(
        spark, [(None, 9, "one"), (None, 10, "two")], edits.schema
    )
    result_df = changes.insert_if_absent(stored, edits.union(null_keys_df), "key", "id")
    assert rows(result_df, "key", "note") == [
        ("a", "old"),
        ("b", "old"),
        ("c", "first"),
        (None, "one"),
        (None, "two"),
    ]


def test_upsert_applies_latest_change_even_if_null(stored, edits):
    assert rows(
        changes.upsert(stored, edits, "key", "id", ["note"]).drop("last_change")
    ) == [
        ("a", 1, None, "updated", 2),
        ("b", 2, "old", "kept", 0),
        ("c", None, "last", "inserted", 2),
    ]


def test_update_ignores_unknown_keys(stored, edits):
    updated_df = changes.update_by_key(stored, edits, "key", "id", ["note"])
    assert rows(updated_df, "key", "note") == [("a", None), ("b", "old")]


def test_classify_deletes_ignores_orphaned_references(spark):
    def make_keys_df(*values):
        return literal_frame(spark, ([value] for value in values), "key int")

    classified_df = changes.classify_deletes(
        make_keys_df(1, 2),
        make_keys_df(1, 2, 3, None),
        "key",
        [make_keys_df(1, 3), make_keys_df(1)],
    )
    assert rows(classified_df) == [
        (1, "blocked", 2),
        (2, "allowed", 0),
        (3, "unknown", 0),
        (None, "unknown", 0),
    ]
