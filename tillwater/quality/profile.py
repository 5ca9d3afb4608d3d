"""Column profiling: null counts, exact distinct counts and maximum string length."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    shiftright,
    stack,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, StringType, TimestampType

from tillwater.model.spec import Field, Table
from tillwater.operators.frames import literal_frame, union_all
from tillwater.session import map_concurrently

# Approximate cap on cells per task, since a task holds all of its distinct values in memory.
CELLS_PER_TASK = 2_000_000
# Sample one in this many ids to estimate table size. The estimate only affects the task count.
SIZE_SAMPLING_FACTOR = 64
# Ids that differ only in this many low-order bits go to the same partition.
ID_LOCALITY_BITS = 8

_CELL_COLUMNS = ("position", "number", "text")


def profile_columns(
    tables: Mapping[Table, DataFrame], assume_unique_ids: bool = False
) -> DataFrame:
    """Return one profile row per declared column of each table.

    Cells are counted by column and value in two stages: within each partition, which collapses
    duplicates before the shuffle, and then across partitions. Both stages get more tasks as tables
    grow, so per-task memory is independent of table size and the session's shuffle partitions.

    With ``assume_unique_ids``, the caller guarantees unique ids, so they are not deduplicated.
    """
    spark = next(iter(tables.values())).sparkSession
    sizes = map_concurrently(
        spark, lambda table: _estimate_cell_count(tables[table], table), tables
    )
    columns = [(table, field) for table in tables for field in table.fields]
    unique_positions = [
        position
        for position, (table, field) in enumerate(columns)
        if assume_unique_ids and field.name == table.key
    ]
    partial_counts = union_all(
        _count_in_chunks(
            tables[table],
            table[table.key],
            {
                position: field
                for position, (owner, field) in enumerate(columns)
                if owner is table
            },
            unique_positions,
            _num_tasks(spark, size),
        )
        for table, size in zip(tables, sizes, strict=True)
    )
    is_null = isnull("number") & isnull("text")
    num_distinct = when(col("position").isin(unique_positions), col("count")).otherwise(
        1
    )
    profiles = (
        partial_counts.repartition(_num_tasks(spark, sum(sizes)), *_CELL_COLUMNS)
        .groupBy(*_CELL_COLUMNS)
        .agg(F.sum("count").alias("count"))
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            F.sum(when(~is_null, num_distinct)).alias("distinct_count"),
            F.max(length("text")).alias("max_length"),
        )
    )
    columns_df = literal_frame(
        spark,
        (
            (position, table.name, field.name)
            for position, (table, field) in enumerate(columns)
        ),
        "position int, table_name string, column_name string",
    )
    return (
        columns_df.join(profiles, "position", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .drop("position")
    )


def _num_tasks(spark: SparkSession, cells: int) -> int:
    return max(math.ceil(cells / CELLS_PER_TASK), spark.sparkContext.defaultParallelism)


def _estimate_cell_count(df: DataFrame, table: Table) -> int:
    """Estimate from sampled ids. The filter is pushed down, avoiding a full history shuffle."""
    sample_count = df.where(
        pmod(xxhash64(table.key), SIZE_SAMPLING_FACTOR) == 0
    ).count()
    return sample_count * SIZE_SAMPLING_FACTOR * len(table.fields)


def _count_in_chunks(
    df: DataFrame,
    key: Field,
    fields: Mapping[int, Field],
    unique: list[int],
    num_partitions: int,
) -> DataFrame:
    """Count each value of ``fields`` per chunk, where a chunk is one partition (one task).

    Rows with adjacent ids are co-located because they were written together, like the items of an
    order, and tend to share values. Non-null numbers at the ``unique`` positions are mapped to 0.
    """
    column_names = [field.name for field in fields.values()]
    stack_args = (
        arg
        for position, field in fields.items()
        for arg in (lit(position), *_encode_value(field))
    )
    numeric_id, _ = _encode_value(key)
    locality_key = coalesce(
        shiftright(numeric_id, ID_LOCALITY_BITS), xxhash64(*column_names)
    )
    partition_id = pmod(F.hash(locality_key), num_partitions)
    is_unique_id = col("position").isin(unique) & isnotnull("number")
    return (
        df.select(column_names)
        .repartitionById(num_partitions, partition_id)
        .withColumn("_chunk", partition_id)
        .select("_chunk", stack(lit(len(fields)), *stack_args).alias(*_CELL_COLUMNS))
        .withColumn("number", when(is_unique_id, 0).otherwise(col("number")))
        .groupBy("_chunk", *_CELL_COLUMNS)
        .count()
        .drop("_chunk")
    )


def _encode_value(field: Field) -> tuple[Column, Column]:
    """Encode a field as a (long, string) pair with one side null, preserving distinctness."""
    value = col(field.name)
    if isinstance(field.type, StringType):
        return lit(None).cast("long"), value
    if isinstance(field.type, TimestampType):
        value = unix_micros(value)
    elif isinstance(field.type, DecimalType):
        value = value * 10**field.type.scale
    return value.cast("long"), lit(None).cast("string")
