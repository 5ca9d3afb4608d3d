"""Exact ranks, running totals and order statistics over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    md5,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillwater.operators.joins import lookup
from tillwater.scratch import materialize

_RANGE = "_range"


def top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task keeps only its local top ``n``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias(rank_col), "*")


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum of each amount per group, in ``order`` and including the current row.

    For each entry in ``amounts``, ``name`` holds the running sum and ``name_total`` the group total.
    Group columns must not be null.

    Rows are range-partitioned. Each partition is summed independently and offset by the total of
    the preceding partitions, so only partition totals are combined in one task. The partitioned
    data is materialized because Spark would resample the range boundaries on each evaluation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            _RANGE, spark_partition_id()
        )
    )
    keys = [*group_cols, _RANGE]
    group_window = Window.partitionBy(*group_cols).orderBy(_RANGE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                for name in amounts
            ),
            *(F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts),
        )
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: col(name) + F.sum(amount).over(window) for name, amount in amounts.items()
    }
    return lookup(partitioned_df, offsets_df, keys).withColumns(sums).drop(_RANGE)


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    rank_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers within each group, starting at 1."""
    return running_totals(df, order, {rank_col: lit(1)}, group_cols).drop(
        f"{rank_col}_total"
    )


def rank_values(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct value, for use with ``value_at_rank``.

    ``frequency`` is the value's row count, ``last_rank`` is its cumulative frequency in
    ascending order, and ``group_size`` is the group's row count.
    """
    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("frequency"))
    ranked = running_totals(
        counts, [value_col], {"last_rank": col("frequency")}, group_cols
    )
    return ranked.withColumnRenamed("last_rank_total", "group_size")


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate the output of ``rank_values`` to the group's ``rank``-th smallest value.

    A fractional rank is rounded up.
    """
    return F.min(when(col("last_rank") >= rank, col(value_col)))


def sample_keys(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` distinct keys without replacement, as ``draw_number``, the key and ``draw``.

    Selects the keys with the smallest MD5 of ``seed:key``, which is reproducible without Spark.
    """
    key_hash = md5(concat_ws(":", lit(seed), key)).alias("draw")
    return top_n(
        df.select(key).distinct().select(key, key_hash), ["draw", key], n, "draw_number"
    )
