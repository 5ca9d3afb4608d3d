"""Skew-resistant operators for per-key time series.

A window partitioned only by key would send a hot key's entire history to one task. These operators
work within short time buckets instead, and only one summary row per bucket enters the per-key
window. Its size is therefore bounded by the time span, not the data volume. The as-of join uses
range partitioning, because both of its inputs can be dense within a single bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillwater.functions.times import HOUR, MICROSECOND, micros_between, time_bucket
from tillwater.scratch import materialize

_RANGE = "_range"
_TIME_BUCKET = "_slot"
_STATE = "_state"


def state_changes(
    df: DataFrame, key: str, ts_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose ``state_cols`` differ from the key's previous row (null-safe comparison).

    Rows must be unique by key and timestamp.
    """
    current_state = struct(*state_cols)
    bucket_window = Window.partitionBy(key, _TIME_BUCKET).orderBy(ts_col)
    full_bucket = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_window = _cross_bucket_window(key, ts_col, is_edge=isnull("_previous"))
    has_changed = ~current_state.eqNullSafe(col("_previous"))
    return (
        df.withColumn(_TIME_BUCKET, time_bucket(ts_col, HOUR))
        .withColumn("_previous", lag(current_state).over(bucket_window))
        .withColumn("_closing", last(current_state).over(full_bucket))
        .where(has_changed)
        .withColumn(
            "_previous", coalesce("_previous", lag("_closing").over(boundary_window))
        )
        .where(has_changed)
        .select(df.columns)
    )


def validity_periods(
    df: DataFrame, key: str, ts_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state_cols`` into SCD Type 2 periods.

    Returns the key, state columns, 1-based ``period_number``, ``valid_from``, exclusive
    ``valid_to`` and a ``next_state`` struct. The last two are null in a key's final period.
    """
    period_start = struct(col(ts_col).alias("time"), struct(*state_cols).alias("state"))
    bucket_window = Window.partitionBy(key, _TIME_BUCKET)
    ordered_window = bucket_window.orderBy(ts_col)
    is_last_in_bucket = isnull("_next")
    row_num = col("_place")
    boundary_window = _cross_bucket_window(key, ts_col, is_edge=is_last_in_bucket)
    bucket_cols = {
        "_place": row_number().over(ordered_window),
        "_next": lead(period_start).over(ordered_window),
        "_opening": first(period_start).over(ordered_window),
    }
    cross_bucket_cols = {
        "_next": coalesce("_next", lead("_opening").over(boundary_window)),
        "_earlier": when(
            is_last_in_bucket, F.sum(row_num).over(boundary_window) - row_num
        ),
    }
    return (
        state_changes(df.select(key, ts_col, *state_cols), key, ts_col, state_cols)
        .withColumn(_TIME_BUCKET, time_bucket(ts_col, HOUR))
        .withColumns(bucket_cols)
        .withColumns(cross_bucket_cols)
        .select(
            key,
            (F.max("_earlier").over(bucket_window) + row_num).alias("period_number"),
            *state_cols,
            col(ts_col).alias("valid_from"),
            col("_next.time").alias("valid_to"),
            col("_next.state").alias("next_state"),
        )
    )


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time.

    Unmatched events get nulls. States must be unique by key and timestamp.

    Events and states are unioned and range-partitioned, splitting rows with the same key and
    timestamp if needed. Each partition forward-fills its state, seeded with the last state of the
    preceding partitions. The partitioned data is materialized because Spark samples the boundaries.
    """
    value_cols = [column for column in states.columns if column != key]
    state, range_id = col(_STATE), col(_RANGE)
    state_struct = struct(col(key).alias("key"), struct(*value_cols).alias("values"))
    state_df = states.dropna(subset=[key, state_time]).select(
        key, col(state_time).alias("_time"), state_struct.alias(_STATE)
    )
    event_df = events.select(
        key, col(event_time).alias("_time"), struct("*").alias("_event")
    )
    order = [key, "_time", isnull(_STATE)]
    # The union holds two tables, so use twice the configured number of shuffle partitions.
    num_partitions = 2 * int(
        events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitioned_df = materialize(
        state_df.unionByName(event_df, allowMissingColumns=True)
        .repartitionByRange(num_partitions, *order, xxhash64("_event"))
        .withColumn(_RANGE, spark_partition_id())
    )

    preceding_window = Window.orderBy(range_id).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_df = (
        partitioned_df.groupBy(range_id)
        .agg(max_by(state, when(state.isNotNull(), struct(key, "_time"))).alias(_STATE))
        .select(
            range_id, last(state, ignorenulls=True).over(preceding_window).alias(_STATE)
        )
    )
    window = (
        Window.partitionBy(range_id)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        # Seed rows have a null key and timestamp, so they sort first in their partition.
        partitioned_df.unionByName(seed_df, allowMissingColumns=True)
        .repartitionById(num_partitions, range_id)
        .withColumn(_STATE, last(state, ignorenulls=True).over(window))
        .where(isnotnull("_event"))
        .withColumn(_STATE, when(state["key"] == col(key), state["values"]))
        .select("_event.*", f"{_STATE}.*")
    )


def merge_sessions(intervals: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's intervals into sessions if they overlap or are at most ``max_gap`` apart.

    Input and output both have the key, ``first_at``, ``last_at`` and ``events``, so the input can
    mix single events and existing sessions. Intervals that start in the same ``max_gap``-wide
    bucket always share a session, so they are pre-aggregated before the shuffle.
    """
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("events").alias("events"),
    ]
    key_window = Window.partitionBy(key).orderBy(_TIME_BUCKET)
    previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(key, time_bucket("first_at", max_gap).alias(_TIME_BUCKET))
        .agg(*agg_exprs)
        .withColumn(
            "_after_gap",
            micros_between(previous_end, "first_at") > max_gap // MICROSECOND,
        )
        .withColumn("_session", count_if("_after_gap").over(key_window))
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )


def _cross_bucket_window(key: str, ts_col: str, is_edge: Column) -> WindowSpec:
    """Build a window that puts a key's boundary rows, one per time bucket, in the same partition.

    All other rows stay partitioned by key and bucket.
    """
    return Window.partitionBy(key, when(~is_edge, col(_TIME_BUCKET))).orderBy(ts_col)
