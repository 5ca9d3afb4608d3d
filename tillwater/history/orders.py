"""Order history analysis: net changes, status transitions and daily backlog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    floor,
    isnull,
    lead,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from tillwater.functions.money import to_money, apply_sign
from tillwater.functions.times import HOUR, MICROSECOND, micros_between, utc_date
from tillwater.model.shop import ORDERS
from tillwater.operators.ranking import rank_values, value_at_rank
from tillwater.operators.timeline import validity_periods
from tillwater.operators.versions import current_rows, deduplicate_versions
from tillwater.scratch import materialize


def net_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the net inserts and updates between two Silver snapshots of orders.

    ``new_df`` may be limited to the current rows of the batches ingested between the snapshots.
    Replays, no-op updates and reverted changes produce no rows.
    """
    values = struct(*(name for name in ORDERS.columns if name != ORDERS.change_time))
    old_values_df = old_df.select(
        "order_id", values.alias("old"), col("updated_at").alias("old_time")
    )
    is_insert = isnull("old")
    is_update = (col("updated_at") >= col("old_time")) & ~values.eqNullSafe(col("old"))
    return (
        new_df.join(old_values_df, "order_id", "left")
        .where(is_insert | is_update)
        .select(
            "order_id",
            when(is_insert, "insert").otherwise("update").alias("change_type"),
            col("old.order_status").alias("old_status"),
            col("order_status").alias("new_status"),
            col("old.total_amount").alias("old_total"),
            col("total_amount").alias("new_total"),
            "updated_at",
        )
    )


def status_transitions(history_df: DataFrame) -> DataFrame:
    """Count transitions per status pair and summarize the hours spent in the previous status."""
    periods_df = validity_periods(
        deduplicate_versions(history_df, ORDERS),
        "order_id",
        "updated_at",
        ["order_status"],
    )
    transitions_df = periods_df.dropna(subset="valid_to").select(
        col("order_status").alias("from_status"),
        col("next_state.order_status").alias("to_status"),
        micros_between("valid_from", "valid_to").alias("micros"),
    )
    # Transitions are heavily skewed toward a few status pairs, so find the exact median by ranking.
    group_keys = ["from_status", "to_status"]
    midpoint = col("group_size") / 2
    middle_values_sum = value_at_rank("micros", midpoint) + value_at_rank(
        "micros", floor(midpoint) + 1
    )
    micros_per_hour = HOUR / MICROSECOND
    total_hours = F.sum(col("micros") / micros_per_hour * col("frequency"))
    return (
        rank_values(transitions_df, "micros", group_keys)
        .groupBy(group_keys)
        .agg(
            F.sum("frequency").alias("transitions"),
            (total_hours / F.sum("frequency")).alias("avg_hours"),
            (middle_values_sum / 2 / micros_per_hour).alias("median_hours"),
            (F.max("micros") / micros_per_hour).alias("max_hours"),
        )
    )


def daily_backlog(history_df: DataFrame) -> DataFrame:
    """Return the end-of-day order count and value per status for each day with a change.

    To avoid exploding orders by day, each change decrements the old status and increments the
    new one. Only the running totals of these daily deltas are forward-filled.
    """
    deltas_df = materialize(_daily_status_deltas(history_df))
    status_window = Window.partitionBy("order_status").orderBy("day")
    last_day = deltas_df.select(F.max("day")).scalar()
    return (
        deltas_df.withColumn("order_count", F.sum("orders").over(status_window))
        .withColumn("total_amount", to_money(F.sum("amount").over(status_window), 22))
        .withColumn("until", date_sub(lead("day").over(status_window), 1))
        .where(col("order_count") > 0)
        .withColumn("until", coalesce("until", last_day))
        .withColumn("status_date", explode(sequence("day", "until")))
        .join(
            deltas_df.select(col("day").alias("status_date")),
            "status_date",
            "left_semi",
        )
        .select("status_date", "order_status", "order_count", "total_amount")
    )


def _daily_status_deltas(history_df: DataFrame) -> DataFrame:
    """Return the net change in order count and amount per status and day."""
    dated_df = history_df.withColumn("since", utc_date("updated_at"))
    # Each window partition has at most one row per day.
    next_change_date = lead("since").over(
        Window.partitionBy("order_id").orderBy("since")
    )
    sign = col("sign")
    return (
        current_rows(dated_df, ORDERS, within=["since"])
        .withColumn("until", next_change_date)
        .select(
            "*", stack(lit(2), "since", lit(1), "until", lit(-1)).alias("day", "sign")
        )
        .dropna(subset="day")
        .groupBy("order_status", "day")
        .agg(
            F.sum(sign).alias("orders"),
            F.sum(apply_sign("total_amount", sign)).alias("amount"),
        )
    )
