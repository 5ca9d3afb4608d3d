"""Per-key deduplication and record version selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from tillwater.model.spec import LANDED_AT, Table


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1 in ``rank_col``.

    Spark applies the limit both before and after the shuffle, so a hot key contributes at most
    ``n`` rows from each input partition.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_num).where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all its columns. Null keys are grouped together."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``recency_cols`` descending with nulls last."""
    return first_per_key(df, keys, [desc(column) for column in recency_cols])


def current_rows(
    history: DataFrame, table: Table, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per primary key by change time, breaking ties by latest ``landed_at``.

    Columns in ``within`` are added to the deduplication key.
    """
    return latest_per_key(history, [table.key, *within], [table.change_time, LANDED_AT])


def deduplicate_versions(history: DataFrame, table: Table) -> DataFrame:
    """Deduplicate by primary key and change time, keeping the most recently landed row."""
    return latest_per_key(history, [table.key, table.change_time], [LANDED_AT])
