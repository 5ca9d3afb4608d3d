"""Reader for a point-in-time export of the shop's tables, as Parquet files or directories.

============================  ===========================================================
``bronze_<table>.parquet``    Bronze history of customers, products, orders and items
``src_<table>.parquet``       snapshot of a source table, one row per id
``src_order_keys.parquet``    ids of all orders still in the source database
``etl_watermarks.parquet``    extraction watermarks
``write_requests.parquet``    application statements that have not been applied yet
============================  ===========================================================
"""

import posixpath
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwater.errors import TableNotFoundError
from tillwater.model.requests import REQUEST_SCHEMA
from tillwater.model.shop import (
    CATEGORIES,
    INVENTORY,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SHIPPING,
    SILVER_TABLES,
    SUPPLIERS,
    TABLES,
)
from tillwater.model.spec import LANDED_AT, Table
from tillwater.operators.versions import current_rows
from tillwater.sources import files
from tillwater.sources.changes import DataFrameSource
from tillwater.sources.cursors import STATE_SCHEMA, STATE_TABLE

EXTRACTABLE_TABLES = (ORDERS, PAYMENTS, SHIPPING, INVENTORY, REVIEWS)
COPIED_TABLES = (*EXTRACTABLE_TABLES, CATEGORIES, SUPPLIERS)

# Default as-of time of an export, used unless a job overrides it.
EXPORT_TIME = datetime(2025, 7, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Export:
    spark: SparkSession
    folder: str

    def history_path(self, table: Table) -> str:
        return self._path(f"bronze_{table.name}")

    def copy_path(self, table: Table) -> str:
        return self._path(f"src_{table.name}")

    def cursors_path(self) -> str:
        return self._path(STATE_TABLE)

    def history(self, table: Table) -> DataFrame:
        """Return all ingested rows, including ``landed_at``."""
        return self.spark.read.schema(table.landed_schema).parquet(
            self.history_path(table)
        )

    def current(self, table: Table) -> DataFrame:
        """Return the lake's state, one row per id, preferring the Bronze history."""
        if table in SILVER_TABLES:
            return current_rows(self.history(table), table).drop(LANDED_AT)
        return self.scan(table)

    def stored(self, table: Table) -> DataFrame:
        """Return the database's state, one row per id, preferring the source snapshot."""
        return self.scan(table) if table in COPIED_TABLES else self.current(table)

    def known(self, table: Table) -> DataFrame:
        """Like ``stored``, but without deduplicating the history, for jobs that only need ids."""
        return self.scan(table) if table in COPIED_TABLES else self.history(table)

    def scan(self, table: Table) -> DataFrame:
        """Read a source table snapshot. The ``src_`` prefix is optional for undeclared tables."""
        is_declared = table.name in TABLES
        for path in (
            self.copy_path(table),
            *([] if is_declared else [self._path(table.name)]),
        ):
            if files.exists(self.spark, path):
                reader = (
                    self.spark.read.schema(table.schema)
                    if is_declared
                    else self.spark.read
                )
                return reader.parquet(path)
        raise TableNotFoundError(f"the export holds no copy of {table.name}")

    def describe(self, name: str) -> Table:
        return DataFrameSource(self.scan).describe(name)

    def changes(self, table: Table, since: datetime) -> DataFrame | None:
        return DataFrameSource(self.scan).changes(table, since)

    def cursors(self) -> DataFrame:
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.cursors_path())

    def order_keys(self) -> DataFrame:
        return self.spark.read.schema("order_id long").parquet(
            self._path("src_order_keys")
        )

    def write_requests(self) -> DataFrame:
        return self.spark.read.schema(REQUEST_SCHEMA).parquet(
            self._path("write_requests")
        )

    def _path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")
