"""Data lake with the Bronze, Silver and Gold layers and the extraction state under one root."""

import posixpath
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillwater import scratch
from tillwater.errors import TableNotFoundError
from tillwater.model.spec import Table
from tillwater.operators.versions import current_rows
from tillwater.session import map_concurrently
from tillwater.sources import files
from tillwater.sources.bronze import Bronze
from tillwater.sources.cursors import STATE_TABLE, WatermarkStore
from tillwater.sources.export import Export
from tillwater.sources.store import Store


class Lake:
    """A data lake rooted at any location Spark can access, such as ``s3a://bucket/lake``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.bronze = Bronze(Store(spark, posixpath.join(root, "bronze")))
        self.silver = Store(spark, posixpath.join(root, "silver"))
        self.gold = Store(spark, posixpath.join(root, "gold"))
        self.cursors = WatermarkStore(Store(spark, posixpath.join(root, "state")))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake on shared storage that is deleted on application exit."""
        return cls(spark, scratch.create_scratch_dir(spark))

    def adopt_history(self, export: Export, tables: Sequence[Table]) -> "Lake":
        """Bootstrap Bronze tables that have no batches from an export, without copying files."""
        missing = [table for table in tables if not self.bronze.batches(table)]
        map_concurrently(
            self.spark,
            lambda table: self.bronze.adopt(table, export.history_path(table)),
            missing,
        )
        return self

    def adopt_cursors(self, export: Export) -> "Lake":
        """Bootstrap the watermarks from an export, unless the lake already has its own."""
        if STATE_TABLE not in self.cursors.store.snapshot():
            self.cursors.adopt(export.cursors_path())
        return self

    def expose(self, database: str) -> "Lake":
        """Expose Silver and Gold as ``database.table`` views that are updated on each commit."""
        for layer in (self.silver, self.gold):
            layer.expose(database)
        return self

    def history(self, table: Table) -> DataFrame:
        """Return all ingested rows. A table never ingested raises rather than appearing empty."""
        if table.name not in self.bronze.store.snapshot():
            raise TableNotFoundError(
                f"no batch of {table.name} has landed in {self.root}"
            )
        return self.bronze.read(table)

    def current(self, table: Table) -> DataFrame:
        """Return one row per id, from Silver if available, otherwise by deduplicating Bronze."""
        silver = self.silver.snapshot()
        if table.name in silver:
            return silver.read(table.name).select(table.columns)
        return current_rows(self.history(table), table).select(table.columns)


class ShopTables(Protocol):
    """Read interface for reports and models, implemented by ``Lake`` and ``Export``."""

    def history(self, table: Table) -> DataFrame:
        """Return all ingested rows, including ``landed_at``."""

    def current(self, table: Table) -> DataFrame:
        """Return the current row for each id."""


def open_tables(spark: SparkSession, location: str) -> ShopTables:
    """Open the tables at a lake root or an export directory."""
    lake = Lake(spark, location)
    return (
        lake if files.exists(spark, lake.bronze.store.root) else Export(spark, location)
    )


def current_tables(
    spark: SparkSession, location: str, *tables: Table
) -> list[DataFrame]:
    """Return the current rows of each table at a location, in the order of ``tables``."""
    return list(map(open_tables(spark, location).current, tables))
