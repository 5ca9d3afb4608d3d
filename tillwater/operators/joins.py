"""Joins that keep partitions balanced when join keys are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit


def mask_partitioning(key: str) -> Column:
    """Wrap the key in an identity expression that hides its partitioning from the planner.

    Adaptive query execution (AQE) splits skewed join partitions only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. Deduplicating or
    aggregating by the key just before the join breaks the first condition, and aggregating by it
    afterwards breaks the second. Recomputing the key preserves both.
    """
    return greatest(key, key)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Spark broadcasts ``table`` if it is small at runtime, and otherwise splits skewed partitions.
    """
    join_keys = [on] if isinstance(on, str) else on
    masked_keys = {key: mask_partitioning(key) for key in join_keys}
    return rows.join(table.withColumns(masked_keys), join_keys, how).withColumns(
        masked_keys
    )


def mark_present(
    rows: DataFrame, table: DataFrame, on: str | list[str], flag: str
) -> DataFrame:
    """Add a ``flag`` column indicating whether the key is in ``table``. Null keys never match."""
    distinct_keys = table.select(on).distinct().withColumn(flag, lit(True))
    return lookup(rows, distinct_keys, on, "left").withColumn(
        flag, col(flag).isNotNull()
    )
