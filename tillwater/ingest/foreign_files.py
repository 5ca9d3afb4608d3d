"""Exactly-once ingestion of externally written Parquet files into Bronze.

A file is identified by its path, size and modification time. Bronze tracks landed files in a
ledger table that is committed atomically with each batch, so ingesting an inbox is idempotent.

Writers that infer types from the data produce files that differ in column order, decimal precision
and even data type. Spark cannot read such files together, so each schema is read separately.
"""

import hashlib
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    conv,
    lit,
    sort_array,
    substring,
)

from tillwater.model.spec import LANDED_AT, Table
from tillwater.operators.conform import conform_to_schema
from tillwater.operators.frames import union_all
from tillwater.scratch import materialized
from tillwater.session import map_concurrently
from tillwater.sources import files
from tillwater.sources.bronze import Batch, Bronze, put_batch

# Caps the list of paths that Spark plans a read from. A larger inbox lands as several batches.
FILES_PER_BATCH = 20_000

_FILE_KEY_COLUMNS = ["path", "length", "modificationTime"]


def landed_files_table_name(table: Table) -> str:
    """Return the name of the Bronze store table that tracks the files landed in ``table``."""
    return f"{table.name}_landed_files"


def ingest_files(
    bronze: Bronze, table: Table, inbox: str, run_time: datetime
) -> list[Batch]:
    """Land new or modified files under ``inbox``, conformed to the declared schema.

    Existing ``landed_at`` values are preserved. Earlier batches are not modified.
    """
    spark = bronze.store.spark
    ledger = landed_files_table_name(table)
    batches = []
    inbox_files = files.list_files(spark, inbox).select(_FILE_KEY_COLUMNS)
    while True:
        with bronze.store.draft() as draft:
            new_files = inbox_files.join(
                draft.read_or_empty(ledger, inbox_files.schema),
                _FILE_KEY_COLUMNS,
                "left_anti",
            )
            oldest_files = new_files.orderBy("modificationTime", "path").limit(
                FILES_PER_BATCH
            )
            with materialized(oldest_files) as batch_files:
                if batch_files.isEmpty():
                    return batches
                batch_name = f"files-{len(draft.parts(ledger)) + 1:06d}"
                rows = _read(
                    batch_files, table, bronze.landing_time(table, batch_name, run_time)
                )
                batches.append(put_batch(draft, table, batch_name, rows))
                draft.put_part(ledger, batch_name, batch_files)


def group_files_by_schema(listing: DataFrame) -> list[list[str]]:
    """Group the files in the ``path`` column by the schema in their Parquet footers.

    Footers are read on the executors. File systems that Arrow does not support fall back to
    Spark's own connector, which has to fetch the whole file.
    """

    def group_paths(df: DataFrame, source: Column | str) -> dict[str | None, list[str]]:
        by_schema = df.select(
            "path", _schema_fingerprint(source).alias("layout")
        ).groupBy("layout")
        return dict(by_schema.agg(sort_array(collect_list("path"))).collect())

    groups = group_paths(
        listing.repartition(listing.sparkSession.sparkContext.defaultParallelism),
        "path",
    )
    if unreadable_paths := groups.pop(None, None):
        binary_files = files.list_files(
            listing.sparkSession, *map(files.without_wildcards, unreadable_paths)
        )
        for fingerprint, paths in group_paths(
            binary_files, _extract_footer(col("content"))
        ).items():
            groups[fingerprint] = groups.get(fingerprint, []) + paths
    return list(groups.values())


def _read(listing: DataFrame, table: Table, landed_at: datetime) -> DataFrame:
    spark = listing.sparkSession

    def read_group(paths: Iterable[str]) -> DataFrame:
        df = spark.read.parquet(*map(files.without_wildcards, paths))
        if LANDED_AT not in df.columns:
            df = df.withColumn(LANDED_AT, lit(landed_at))
        return conform_to_schema(df, table, landed=True)

    return union_all(
        map_concurrently(spark, read_group, group_files_by_schema(listing))
    )


def _schema_fingerprint(source: Column | str) -> Column:
    """Hash a file's schema, given its path or footer bytes. Returns null if it is unreadable."""

    def hash_schema(file: str | bytes) -> str | None:
        try:
            schema = pq.read_schema(
                file if isinstance(file, str) else pa.BufferReader(file)
            )
        except (OSError, pa.ArrowException):
            return None
        return hashlib.sha256(schema.remove_metadata().serialize()).hexdigest()

    @arrow_udf("string")
    def hash_schema_udf(batch: pa.Array) -> pa.Array:
        return pa.array(map(hash_schema, batch.to_pylist()), pa.string())

    return hash_schema_udf(source)


def _extract_footer(content: Column) -> Column:
    """Return the end of a Parquet file: the footer, its little-endian length and 4 magic bytes."""
    hex_bytes = (F.hex(substring(content, offset, 1)) for offset in (-5, -6, -7, -8))
    size = conv(concat(*hex_bytes), 16, 10).try_cast("int") + 8
    return substring(content, -size, size)
