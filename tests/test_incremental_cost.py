"""A small batch with sparse keys must shuffle only the stored rows that match those keys."""

import pytest
from pyspark.sql.functions import col, length, lit, randstr, timestamp_seconds

from tests.support import at, record, rows, measure_job
from tillwater.model.shop import ORDERS
from tillwater.operators.frames import literal_frame
from tillwater.scratch import materialized
from tillwater.sources import sliced
from tillwater.streaming import layers, orders
from tillwater.streaming.runner import select_stream_rows, side_by_side

STORED_ROW_COUNT = 6000
NUM_SLICES = 10
KEY_STRIDE = NUM_SLICES * 2**sliced.INITIAL_SLICE_BITS // STORED_ROW_COUNT

JOBS = (
    layers.silver_stream(ORDERS),
    layers.gold_stream(),
    orders.build_session_job(),
    orders.build_payment_match_job(),
    orders.build_stalled_orders_job(),
)


def generate_rows(ids_df, schema, hours: int):
    """Generate one row per ID, deriving its keys and creation time from the ID to span all slices."""
    scaled_id = col("id") * KEY_STRIDE
    status = "DELIVERED" if hours else "SHIPPED"
    values = record(ORDERS, 0, order_status=status, updated_at=at(hours))
    values |= {"payment_status": "COMPLETED", "quantity": 1, "total_price": 1}
    values |= dict.fromkeys(
        ("created_at", "payment_date"), timestamp_seconds(scaled_id + hours)
    )
    return ids_df.select(
        *(
            lit(scaled_id if f.name.endswith("_id") else values.get(f.name)).cast(
                f.dataType
            )
            for f in schema
        )
    ).toDF(*schema.names)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.output)
def test_sparse_batch_shuffles_small_fraction_of_stored_rows(spark, store, job):
    def process_batch(ids_df, hours: int) -> None:
        batch = {
            name: generate_rows(ids_df, schema, hours)
            for name, schema in job.inputs.items()
        }
        with store.draft() as draft:
            job.apply(draft, job.prepare(batch))

    process_batch(spark.range(STORED_ROW_COUNT, numPartitions=1), 0)
    process_batch(spark.range(0, STORED_ROW_COUNT, 2, 1), 1)
    metrics = measure_job(
        spark,
        lambda: process_batch(
            spark.range(1, STORED_ROW_COUNT, STORED_ROW_COUNT // NUM_SLICES, 1), 2
        ),
    )
    assert metrics.shuffled <= 30 * NUM_SLICES


def test_new_order_leaves_earlier_session_slices_untouched(spark, store):
    job = orders.build_session_job()
    for ids_df in (
        spark.range(STORED_ROW_COUNT),
        spark.range(STORED_ROW_COUNT - 1, STORED_ROW_COUNT),
    ):
        previous_snapshot = store.snapshot()
        with store.draft() as draft:
            job.apply(
                draft,
                job.prepare({"orders": generate_rows(ids_df, ORDERS.landed_schema, 0)}),
            )
    assert (
        len({*previous_snapshot.folders(job.output)} & {*draft.folders(job.output)})
        == NUM_SLICES - 1
    )


def test_batch_too_large_to_broadcast_returns_same_rows(
    spark, store, monkeypatch, configure
):
    monkeypatch.setattr(sliced, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(sliced, "MAX_RANGES", 2)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [1, 2, None, -5, 2**30, 2**60]
    stored_df, batch_df = (
        literal_frame(spark, zip(ids), "id long") for ids in (keys, keys[2:])
    )
    with store.draft() as draft:
        draft.replace("ids", stored_df)
        assert rows(sliced.open_slices(draft, "ids", "id", batch_df).others) == [
            (1,),
            (2,),
        ]
    assert rows(sliced.filter_by_keys(stored_df, "id", batch_df)) == [
        (-5,),
        (2**30,),
        (2**60,),
    ]


def test_large_batch_of_sequential_ids_does_not_shuffle_stored_rows(
    spark, store, monkeypatch, configure
):
    monkeypatch.setattr(sliced, "MAX_BROADCAST_KEYS", STORED_ROW_COUNT // 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def merge(batch_df) -> None:
        with store.draft() as draft:
            sliced.open_slices(draft, "ids", "id", batch_df).replace(batch_df)

    merge(spark.range(STORED_ROW_COUNT, numPartitions=1))
    metrics = measure_job(spark, lambda: merge(spark.range(0, STORED_ROW_COUNT, 3, 1)))
    assert metrics.shuffled < STORED_ROW_COUNT // 10
    assert rows(store.read("ids")) == list(zip(range(STORED_ROW_COUNT)))


@pytest.mark.parametrize("arrives", [None, 0])
def test_bitmasks_distinguish_adjacent_ids_and_null(spark, store, monkeypatch, arrives):
    monkeypatch.setattr(sliced, "MAX_BROADCAST_KEYS", 10)
    matched_ids = [arrives, 1, 63, 64, -1, -65, 2**62, 2**63 - 1, -(2**63)]
    unmatched_ids = {
        None,
        0,
        31,
        33,
        65,
        127,
        -2,
        -64,
        2**62 + 1,
        2**63 - 2,
        1 - 2**63,
    } - {arrives}
    matched_df, unmatched_df = (
        literal_frame(spark, zip(ids), "id long")
        for ids in (matched_ids * 2, unmatched_ids)
    )
    with store.draft() as draft:
        draft.replace("ids", matched_df.union(unmatched_df))
        slices = sliced.open_slices(draft, "ids", "id", matched_df)
    assert (rows(slices.rows), rows(slices.others)) == (
        rows(matched_df),
        rows(unmatched_df),
    )


def test_gold_batch_shuffles_silver_only_columns_once(spark, store):
    job = layers.gold_stream()
    batch_size = 500
    address_length = 4000

    def process_batch(hours: int) -> None:
        ids_df = spark.range(
            hours * batch_size, (hours + 1) * batch_size, numPartitions=2
        )
        batch = {
            name: generate_rows(ids_df, schema, hours)
            for name, schema in job.inputs.items()
        }
        # Use random strings as synthetic addresses so they do not compress.
        batch["orders"] = batch["orders"].withColumn(
            "shipping_address", randstr(address_length, hours)
        )
        with store.draft() as draft:
            job.apply(draft, job.prepare(batch))

    process_batch(0)
    assert (
        measure_job(spark, lambda: process_batch(1)).shuffled_bytes
        < 1.5 * batch_size * address_length
    )
    lengths_df = store.read("orders").select(length("shipping_address"))
    assert rows(lengths_df) == [(address_length,)] * 2 * batch_size


def test_selecting_stream_from_materialized_batch_reads_only_its_rows(spark):
    small_df = literal_frame(
        spark, [(1, ""), (1, ""), (2, None), (None, None)], "id long, note string"
    )
    streams = {
        "few": small_df,
        "many": spark.range(STORED_ROW_COUNT),
        "none": spark.range(0),
    }
    with materialized(side_by_side(streams)) as batch_df:
        for name, stream_df in streams.items():
            assert rows(select_stream_rows(batch_df, name)) == rows(stream_df)
        rows_read = [
            measure_job(spark, select_stream_rows(batch_df, name).collect).read
            for name in streams
        ]
    assert rows_read == [4, STORED_ROW_COUNT, 0]


def test_copartitioned_tables_share_one_batch_scan(spark, store, monkeypatch):
    monkeypatch.setattr(sliced, "MAX_SLICES", 3)
    slice_width = 2**sliced.INITIAL_SLICE_BITS
    with store.draft() as draft, materialized(
        spark.range(slice_width, slice_width + 5)
    ) as batch_df:
        for name, num_slices in {"left": 2, "right": 3, "wider": 9}.items():
            ids_df = spark.range(0, num_slices * slice_width, slice_width)
            sliced.open_slices(draft, name, "id", ids_df).replace(ids_df)
        metrics = measure_job(
            spark,
            lambda: sliced.open_slices_for_tables(
                draft, ["left", "right"], "id", batch_df
            ),
        )
        assert metrics.read == 5
        table_slices = sliced.open_slices_for_tables(
            draft, ["left", "wider", "right"], "id", batch_df
        )
        assert [slices.parts for slices in table_slices] == [["1"], ["0"], ["1"]]
        assert [rows(slices.rows) for slices in table_slices] == [[(slice_width,)]] * 3
