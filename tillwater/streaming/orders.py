"""Streaming order jobs: order rate, sessions, payment matching and stalled orders.

Bronze contains a row for every change to an order. An order placement is an order with its creation
time, and is counted once regardless of how many rows repeat it.
"""

from dataclasses import replace
from datetime import timedelta
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    lit,
    unix_micros,
)

from tillwater.functions.times import DAY, MICROSECOND, micros_between, time_bucket
from tillwater.model.shop import ORDERS, PAYMENTS
from tillwater.model.spec import LANDED_AT
from tillwater.operators.joins import mask_partitioning
from tillwater.operators.timeline import merge_sessions
from tillwater.operators.versions import current_rows
from tillwater.plans.silver import merge_into_silver
from tillwater.session import run_concurrently
from tillwater.sources.sliced import open_slices
from tillwater.sources.store import Draft
from tillwater.streaming.runner import (
    NamedDataFrames,
    StreamJob,
    deduplicate_stream,
    select_stream_rows,
    side_by_side,
)

OPEN_STATUSES = ("PENDING", "PROCESSING", "SHIPPED")

_ORDER_SCHEMAS = {ORDERS.name: ORDERS.landed_schema}


def build_order_rate_job(
    window: str = "1 hour", slide: str = "15 minutes"
) -> StreamJob:
    """Build the ``order_rate`` job, which counts order placements in sliding windows."""
    output = "order_rate"

    def deduplicate_placements(streams: NamedDataFrames) -> DataFrame:
        return deduplicate_stream(streams[ORDERS.name].select("order_id", "created_at"))

    def merge_window_counts(draft: Draft, placements: DataFrame) -> None:
        window_columns = ["window_start", "window_end"]
        counts = (
            placements.select(F.window("created_at", window, slide))
            .select("window.start", "window.end", lit(1))
            .toDF(*window_columns, "orders_placed")
        )
        slices = open_slices(draft, output, "window_start", counts)
        total = F.sum("orders_placed").alias("orders_placed")
        slices.replace(
            slices.rows.unionByName(counts).groupBy(window_columns).agg(total)
        )

    return StreamJob(
        _ORDER_SCHEMAS, output, deduplicate_placements, merge_window_counts
    )


def build_session_job(max_gap: timedelta = timedelta(minutes=30)) -> StreamJob:
    """Build the ``order_sessions`` job, which sessionizes each customer's order placements.

    Consecutive orders in a session are at most ``max_gap`` apart. Single-order sessions are stored
    because a late order may extend them; ``filter_multi_order_sessions`` excludes them. Spark's
    built-in session windows would require a watermark and send a hot customer key to a single task.
    """
    output = "order_sessions"

    def build_single_order_sessions(streams: NamedDataFrames) -> DataFrame:
        placements = streams[ORDERS.name].select(
            "order_id", "customer_id", "created_at"
        )
        created_at = col("created_at")
        return deduplicate_stream(placements).select(
            "customer_id",
            created_at.alias("first_at"),
            created_at.alias("last_at"),
            lit(1).alias("events"),
        )

    def extend_sessions(draft: Draft, new_sessions: DataFrame) -> None:
        # A batch may include any customer, but only recently ended sessions can be extended.
        slices = open_slices(
            draft, output, "customer_id", new_sessions, by_time=("last_at", max_gap)
        )
        slices.replace(
            merge_sessions(
                slices.rows.unionByName(new_sessions), "customer_id", max_gap
            )
        )

    return StreamJob(
        _ORDER_SCHEMAS, output, build_single_order_sessions, extend_sessions
    )


def filter_multi_order_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions with at least two order placements."""
    return sessions.where(col("events") > 1).withColumnsRenamed(
        {
            "first_at": "first_order_at",
            "last_at": "last_order_at",
            "events": "order_count",
        }
    )


def build_payment_match_job(deadline: timedelta = timedelta(hours=24)) -> StreamJob:
    """Build the ``payment_matches`` job, which left joins placements to payments completed in time.

    A stream-stream outer join emits an unpaid order only after the watermark has passed it. This
    job emits it immediately with null payment columns and replaces the row if a payment arrives.
    """
    output = "payment_matches"
    payments_table = "completed_payments"

    def union_placements_and_payments(streams: NamedDataFrames) -> DataFrame:
        completed = streams[PAYMENTS.name].where(col("payment_status") == "COMPLETED")
        return side_by_side(
            {
                "placed": streams[ORDERS.name].select("order_id", "created_at"),
                "paid": completed.select(
                    "order_id", "payment_id", "payment_date", "amount"
                ),
            }
        )

    def recompute_matches(draft: Draft, batch: DataFrame) -> None:
        new_placements = select_stream_rows(batch, "placed")
        new_payments = select_stream_rows(batch, "paid")
        events = new_placements.unionByName(new_payments, allowMissingColumns=True)
        match_slices = open_slices(draft, output, "order_id", events)
        payment_slices = open_slices(
            draft, payments_table, "order_id", events.drop("created_at")
        )
        placements = (
            match_slices.rows.select(new_placements.columns)
            .union(new_placements)
            .distinct()
        )
        payments = payment_slices.rows.unionByName(new_payments).distinct()
        run_concurrently(
            draft.spark,
            lambda: payment_slices.replace(payments),
            lambda: match_slices.replace(
                _join_payments_within_deadline(placements, payments, deadline)
            ),
        )

    inputs = _ORDER_SCHEMAS | {PAYMENTS.name: PAYMENTS.schema}
    return StreamJob(inputs, output, union_placements_and_payments, recompute_matches)


def build_stalled_orders_job(max_idle: timedelta = timedelta(days=7)) -> StreamJob:
    """Build the ``stalled_orders`` job, which lists open orders unchanged for over ``max_idle``.

    Idle time is measured against the latest event time seen, never the wall clock. Open orders are
    stored in a separate table so that only they are scanned as event time advances.
    """
    output = "stalled_orders"
    open_orders_table = "open_orders"
    state_table = replace(ORDERS, name="order_states")
    columns = ["order_id", "customer_id", "order_status", "updated_at"]

    def update_stalled_orders(draft: Draft, batch: DataFrame) -> None:
        changes = batch.select(*columns, LANDED_AT)
        current = current_rows(
            merge_into_silver(draft, state_table, changes).unionByName(changes),
            state_table,
        )
        open_orders = current.where(col("order_status").isin(*OPEN_STATUSES)).select(
            columns
        )
        open_slices(
            draft, open_orders_table, "order_id", changes.select(columns)
        ).replace(open_orders)

        previous_max = lit(draft.notes(output).get("clock")).cast("long")
        (max_event_time,) = batch.agg(
            greatest(previous_max, unix_micros(F.max("updated_at")))
        ).first()
        idle_micros = lit(max_event_time).cast("long") - unix_micros("updated_at")
        idle_days = call_function("div", idle_micros, lit(DAY // MICROSECOND)).cast(
            "int"
        )
        stalled = draft.read(open_orders_table).where(
            idle_micros > max_idle // MICROSECOND
        )
        draft.replace(output, stalled.withColumn("idle_days", idle_days))
        draft.annotate(output, clock=max_event_time)

    return StreamJob(
        _ORDER_SCHEMAS, output, itemgetter(ORDERS.name), update_stalled_orders
    )


def _join_payments_within_deadline(
    placements: DataFrame, payments: DataFrame, deadline: timedelta
) -> DataFrame:
    """Left join placements to payments made within ``deadline``, using a bucketed range join.

    A payment is compared only with its order's placements in the same or previous time bucket.
    """
    bucket = time_bucket("payment_date", deadline)
    bucketed_payments = payments.withColumnRenamed(
        "order_id", "paid_order_id"
    ).withColumn("period", explode(array(bucket - 1, bucket)))
    join_condition = (
        (col("order_id") == mask_partitioning("paid_order_id"))
        & (time_bucket("created_at", deadline) == col("period"))
        & micros_between("created_at", "payment_date").between(
            0, deadline // MICROSECOND
        )
    )
    return placements.join(bucketed_payments, join_condition, "left").drop(
        "paid_order_id", "period"
    )
